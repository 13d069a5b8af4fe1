"""Corpus-level jobs for each operator. A corpus is a directory of `documents`, `labels`, `benchmark` and `pages`."""

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm import corpus, pii_patterns, secret_scan, spans
from nightrate.llm.arrays import count_where
from nightrate.llm.corpus import read_corpus_table
from nightrate.llm.decontamination import compute_benchmark_overlap
from nightrate.llm.license_scan import scan_licenses
from nightrate.llm.metric_join import MetricJoin
from nightrate.llm.near_duplicates import find_near_duplicate_components
from nightrate.llm.piece_codec import encode_pieces
from nightrate.llm.pii import find_personal_data, fit_span_model
from nightrate.llm.pii_examples import generate_synthetic_examples
from nightrate.llm.quality_ranker import rank_by_labels
from nightrate.llm.quality_rules import evaluate_quality, compute_ngram_log_ratios
from nightrate.llm.token_counts import length_histogram, token_count
from nightrate.llm.url_templates import classify_urls


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def url_verdicts(
    spark: SparkSession, data_dir: str, max_symbol_ratio: float = 0.05
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its path template's statistics.

    Labels are derived from the pages: a page is bad if the symbol ratio of its text, with HTML tags stripped, exceeds
    `max_symbol_ratio`.
    """
    text = F.regexp_replace("html", "<[^<>]*+>", "")
    symbol_ratio = F.try_divide(
        F.regexp_count(text, F.lit("[#*$%&|!]")), F.length(text)
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url", (symbol_ratio > max_symbol_ratio).alias("bad")),
        corpus.URL_RULES,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, flagging 5% overlap or more as contaminated."""
    return compute_benchmark_overlap(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in each document, and count live secrets and copied examples.

    Uses `source` as the owner and treats each document as a separate repository.
    """
    scanned = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), "source", "doc_id"
    )
    return scanned.select(
        "doc_id",
        *spans.report_columns(F.col("spans"), secret_scan.BASE_PATTERNS),
        count_where(F.col("findings.status"), lambda status: status == "live").alias(
            "n_live"
        ),
        count_where(F.col("findings.status"), lambda status: status == "example").alias(
            "n_examples"
        ),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, score_threshold: float = 0.3
) -> DataFrame:
    """Score each document from 0 to 1, training on 80% of the labels and marking the other 20% as `held_out`.

    The odds of outranking a document at the quantile cutoff are scaled so that such a document scores
    `score_threshold`.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    ranked = rank_by_labels(
        _read_texts(spark, data_dir),
        train_labels.select("doc_id", (F.col("quality") == 1).alias("good")),
    )
    score = 1 / (
        1 + F.exp(-F.col("margin") - log(score_threshold / (1 - score_threshold)))
    )
    predicted = (score >= score_threshold).cast("int").alias("predicted")
    return ranked.select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        predicted,
        "strength",
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with the quantile and the total tokens after truncation at each length."""
    n_tokens = token_count(ranks_path or corpus.get_tokenizer_path(corpus.BYTE_RANKS))
    return length_histogram(_read_texts(spark, data_dir), n_tokens)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and its highest template containment score."""
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to the original text."""
    return encode_pieces(
        _read_texts(spark, data_dir),
        model_path or corpus.get_tokenizer_path(corpus.PIECE_MODEL),
    ).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans in each document. The corpus has no PII labels, so the model is trained on synthetic examples."""
    detections = find_personal_data(
        _read_texts(spark, data_dir), fit_span_model(generate_synthetic_examples(spark))
    )
    return detections.select(
        "doc_id", *spans.report_columns(F.col("spans"), pii_patterns.BASE_PATTERNS)
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 90% Jaccard similarity of three-word shingles, and count each document's links."""
    return find_near_duplicate_components(
        _read_texts(spark, data_dir), shingle_words=3, join=MetricJoin(percent=90)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` if they pass length and diversity checks and their n-grams resemble the trusted set."""
    docs = _read_texts(spark, data_dir)
    evaluated = evaluate_quality(
        docs, compute_ngram_log_ratios(docs, corpus.read_trusted_ids(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )
