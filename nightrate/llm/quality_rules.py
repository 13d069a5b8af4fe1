"""Filter low-quality documents by heuristic rules and n-gram similarity to a trusted sample, using only SQL functions.

Tokens (words and runs of punctuation) and their bigrams are hashed into buckets. Bucket counts over the trusted
documents and the whole corpus define two multinomials, and a document's score is their mean log ratio over its n-grams.
The corpus is scanned twice, and only the bucket counts are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.arrays import let, array_sum
from nightrate.llm.frames import (
    with_column_evaluated_once,
    join_texts,
    json_literal,
    flatten_struct,
    unique_column_name,
    text_or_empty,
)

# In Java, `\s` matches the space and ASCII characters 9 to 13.
_WORD_PATTERN = r"\S+"
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds that a document must meet. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25

    def base_failed(self, metrics: Column) -> Column:
        """Return whether a text is too short or too repetitive."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def kept(self, metrics: Column) -> Column:
        """Return whether a text meets all thresholds."""
        return ~self.base_failed(metrics) & (metrics["log_ratio"] >= self.min_log_ratio)


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add columns with each document's quality metrics and pass/fail flags.

    - `n_words`: word count. `word_chars`: code points in those words. `n_symbols`: characters among `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `log_ratio`: the mean of `log_ratios`, as fitted by `compute_ngram_log_ratios`, over the text's n-grams.
    - `base_failed`: the text is too short or too repetitive. `kept`: the text meets all `thresholds`.

    Each row is evaluated on its own text, regardless of its id, so duplicate rows get the same result. Null or empty
    text gets 0 for all metrics and is rejected, long text is not truncated, and an empty input returns no rows.
    Input columns with the names above are replaced.
    """
    metrics_col = unique_column_name(docs, "measures")
    metrics = F.col(metrics_col)
    metrics_with_flags = metrics.withField(
        "base_failed", thresholds.base_failed(metrics)
    ).withField("kept", thresholds.kept(metrics))
    return flatten_struct(
        with_column_evaluated_once(
            docs, metrics_col, _quality_metrics(log_ratios)
        ).withColumn(metrics_col, metrics_with_flags),
        metrics_col,
    )


def remove_low_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that `evaluate_quality` marks as `kept`, with their columns unchanged."""
    metrics_col = unique_column_name(docs, "measures")
    return (
        with_column_evaluated_once(docs, metrics_col, _quality_metrics(log_ratios))
        .filter(thresholds.kept(F.col(metrics_col)))
        .drop(metrics_col)
    )


def compute_ngram_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 1 << 14,
    smoothing: float = 5.0,
) -> list[float]:
    """Return the log ratio of each bucket's probability in the trusted documents to its probability in the corpus.

    `trusted_ids` lists the trusted documents by `doc_id`; null, duplicate and unknown ids have no effect. `smoothing`
    is added to both a bucket's trusted count and the count expected from the corpus, so sparse buckets get a log ratio
    near 0. Without any trusted text, all log ratios are 0 and only the base rules reject documents.
    """
    ids_df = trusted_ids.select(
        F.col("doc_id").try_cast(docs.schema["doc_id"].dataType)
    ).distinct()
    texts_df = join_texts(
        docs.select("doc_id", "text"),
        ids_df.withColumn("trusted", F.lit(True)),
        "doc_id",
        "left",
    )
    tokens_df = texts_df.select("trusted", _tokenize().alias("token"))
    with_next_df = tokens_df.withColumn(
        "following", F.slice("token", 2, F.size("token"))
    )
    bigrams_df = with_next_df.select(
        "trusted", F.inline(F.arrays_zip("token", "following"))
    )
    bucket = F.stack(
        F.lit(2), *_ngram_buckets(F.col("token"), F.col("following"), n_buckets)
    ).alias("bucket")
    counts = (
        bigrams_df.select("trusted", bucket)
        .groupBy("bucket")
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )

    trusted_share = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    log_ratios = [0.0] * n_buckets
    for bucket_id, n_trusted, n_total in counts:
        log_ratios[bucket_id] = round(
            log((n_trusted + smoothing) / (n_total * trusted_share + smoothing)), 4
        )
    return log_ratios


def _tokenize() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(
    token: Column, next_token: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a token's unigram and bigram hash buckets. The last token is paired with an empty string."""
    return F.pmod(F.xxhash64(token), n_buckets), F.pmod(
        F.xxhash64(token, F.coalesce(next_token, F.lit(""))), n_buckets
    )


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[float]) -> Column:
    weights = json_literal(list(log_ratios), "array<double>")

    def score_token(token: Column, i: Column) -> Column:
        unigram_bucket, bigram_bucket = _ngram_buckets(
            token, F.get(tokens, i + 1), len(log_ratios)
        )
        return weights[unigram_bucket] + weights[bigram_bucket]

    return array_sum(F.transform(tokens, score_token)) / F.greatest(
        2.0 * F.size(tokens), F.lit(1.0)
    )


def _quality_metrics(log_ratios: Sequence[float]) -> Column:
    non_blank_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    log_ratio = let(
        _tokenize(), lambda tokens: _mean_log_ratio(tokens, log_ratios)
    ).alias("log_ratio")

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
            log_ratio
        )

    return let(
        F.regexp_extract_all(text_or_empty(), F.lit(_WORD_PATTERN), 0), build_metrics
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are first sorted by a short hash, which is cheap, and only those that share a hash are then sorted by their
    words. The last two trigrams extend past the end of the text, so they never match another.
    """
    position_mask = (1 << _POSITION_BITS) - 1

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(start)), _POSITION_BITS) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    candidates = _keep_duplicates(
        F.transform(words, pack_hash_and_start),
        lambda packed: F.shiftright(packed, _POSITION_BITS),
    )
    repeated_trigrams = _keep_duplicates(
        F.transform(candidates, unpack_trigram), lambda candidate: candidate["words"]
    )
    covered_positions = F.flatten(
        F.transform(
            repeated_trigrams["start"],
            lambda start: F.array(start, start + 1, start + 2),
        )
    )
    return F.size(F.array_distinct(covered_positions))


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their keys first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(F.get(sorted_values, i - 1)))
            | (key(x) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
