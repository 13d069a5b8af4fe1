"""Convert a document corpus into token ids for language model training.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, and every stage accepts an empty DataFrame. See the operators in `nightrate.llm` for
how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.llm import corpus
from nightrate.llm.decontamination import remove_contaminated
from nightrate.llm.near_duplicates import remove_near_duplicates
from nightrate.llm.piece_codec import encode_pieces
from nightrate.llm.pii import fit_span_model, redact_personal_data
from nightrate.llm.pii_examples import generate_synthetic_examples
from nightrate.llm.quality_rules import compute_ngram_log_ratios, remove_low_quality
from nightrate.session import resolve_work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted set, including null and empty texts."""
    return remove_low_quality(
        docs, compute_ngram_log_ratios(docs, corpus.read_trusted_ids(spark, data_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's lowest id and all texts without words."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Texts without words are kept."""
    return remove_contaminated(
        docs, corpus.read_corpus_table(spark, data_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Null texts stay null."""
    redacted = redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's SentencePiece `token_ids`, `n_tokens` and `round_trips`. A null text has no tokens."""
    return encode_pieces(docs, corpus.get_tokenizer_path(corpus.PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage is written to a Parquet directory named after it and read back, so losing an executor recomputes at most
    part of one stage. Outputs go to `output_dir`, which must not already contain them, or by default to a new
    directory under `spark.checkpoint.dir`.
    """
    work_dir = resolve_work_folder(spark, output_dir)
    docs = corpus.read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
