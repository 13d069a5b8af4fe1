"""Detect and redact PII with gradient-boosted trees over candidate spans, using only SQL functions.

High-recall generators produce candidate spans, and the trees score each by its format and context. A threshold per
kind, calibrated on held-out examples, selects which to redact in addition to the strict base matches. The trees are
trained with MLlib and compiled to one SQL expression, so inference is a single pass without a shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.literals import double_sql
from nightrate.llm import spans
from nightrate.llm.arrays import let
from nightrate.llm.frames import (
    with_column_evaluated_once,
    unique_column_name,
    text_or_empty,
)
from nightrate.llm.pii_patterns import KINDS, find_base_spans, candidates
from nightrate.session import checkpoint_dataframe


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as SQL over `candidate.features`, with the minimum score to redact for each of the `KINDS`."""

    score_sql: str
    thresholds: Sequence[float]

    def selection_sql(self, candidates_col: str) -> str:
        """Return SQL for the spans that the model accepts from a column of candidates."""
        threshold = f"array({', '.join(map(double_sql, self.thresholds))})[candidate.span.kind_no]"
        return f"filter({candidates_col}, candidate -> {self.score_sql} >= {threshold}).span"


def find_personal_data(
    docs: DataFrame, model: SpanModel, output_col: str = "spans"
) -> DataFrame:
    """Add or replace `output_col` with the detected PII spans, sorted by start and then by kind.

    A span has `kind`, `start`, `end`, and `base`, which is true for base pattern matches. Base matches are always
    included; a candidate is added if its score meets its threshold and no other span contains it. Each row is scanned
    independently and in full, regardless of its id, so duplicate rows get the same spans. Null or empty text has no
    spans, an empty input returns no rows, and all other columns are unchanged.
    """
    candidates_col = unique_column_name(docs, f"{output_col.lower()}_proposed")
    accepted_spans = F.expr(model.selection_sql(candidates_col))
    merged_spans = let(
        find_base_spans(text_or_empty()),
        lambda base_spans: spans.merge_spans(base_spans, accepted_spans),
    )
    return with_column_evaluated_once(
        docs.withColumn(candidates_col, candidates(text_or_empty())),
        output_col,
        merged_spans,
    ).drop(candidates_col)


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace detected PII in `text` with placeholders such as `[EMAIL]`, preserving nulls and all other data."""
    spans_col = unique_column_name(docs, "spans")
    annotated_df = find_personal_data(docs, model, spans_col)
    return annotated_df.withColumn(
        "text", spans.redact_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


def fit_span_model(
    examples: DataFrame,
    min_precision: float = 0.95,
    n_trees: int = 12,
    max_candidates: int = 100_000,
) -> SpanModel:
    """Train a span model on texts whose PII is labelled in `spans` (`kind`, `start`, `end`; null for none).

    A candidate is positive if it exactly matches a labelled span. At most `max_candidates` are sampled by hash.
    Candidates from two thirds of the texts train the trees. The rest calibrate each kind's threshold to minimise
    errors subject to `min_precision`. Candidates of a kind that cannot reach this precision are never accepted.
    """
    candidate = F.explode(candidates(text_or_empty())).alias("candidate")
    candidates_df = examples.select(
        "spans", F.xxhash64("text").alias("draw"), candidate
    )
    candidate_span = F.struct(
        *[F.col(f"candidate.span.{field}") for field in ("kind", "start", "end")]
    )
    is_positive = F.exists(
        "spans",
        lambda span: F.struct(span["kind"], span["start"], span["end"])
        == candidate_span,
    )
    labelled_df = candidates_df.select(
        "draw",
        "candidate",
        F.coalesce(is_positive, F.lit(False)).cast("double").alias("label"),
    )
    sample_df = checkpoint_dataframe(
        labelled_df.orderBy("draw", "candidate.span").limit(max_candidates)
    )
    is_held_out = F.pmod("draw", F.lit(3)) == 0
    train_df = sample_df.filter(~is_held_out).select(
        "label", array_to_vector(F.col("candidate.features")).alias("features")
    )
    if train_df.isEmpty():
        return SpanModel("0D", [inf] * len(KINDS))

    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=4, stepSize=0.5, minInstancesPerNode=3, seed=1
    ).fit(train_df)
    score_sql = " + ".join(
        _tree_to_sql(tree._java_obj.rootNode(), weight)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    scored_rows = (
        sample_df.filter(is_held_out)
        .selectExpr("candidate.span.kind", f"{score_sql} AS score", "label")
        .collect()
    )
    scores_by_kind = [
        [(row.score, row.label == 1) for row in scored_rows if row.kind == kind]
        for kind in KINDS
    ]
    return SpanModel(
        score_sql,
        [
            calibrate_threshold(labelled_scores, min_precision)
            for labelled_scores in scores_by_kind
        ],
    )


def calibrate_threshold(
    labelled_scores: Sequence[tuple[float, bool]], min_precision: float
) -> float:
    """Return the most accurate threshold that meets `min_precision` on held-out (score, label) pairs."""
    counts = Counter(labelled_scores)
    scores = sorted({score for score, _ in labelled_scores}, reverse=True)
    threshold = inf
    best_gain = 0
    true_positives = 0
    false_positives = 0
    for score, next_lower in zip(scores, [*scores[1:], min([0.0, *scores])]):
        true_positives = true_positives + counts[score, True]
        false_positives = false_positives + counts[score, False]
        if (
            true_positives - false_positives > best_gain
            and true_positives >= min_precision * (true_positives + false_positives)
        ):
            threshold = (score + next_lower) / 2
            best_gain = true_positives - false_positives
    return threshold


def _tree_to_sql(node, weight: float) -> str:
    """Convert a fitted tree node, which only MLlib's JVM API exposes, to nested SQL conditionals."""
    if not node.numDescendants():
        return double_sql(weight * node.prediction())
    split = node.split()
    left_sql = _tree_to_sql(node.leftChild(), weight)
    right_sql = _tree_to_sql(node.rightChild(), weight)
    return f"if(candidate.features[{split.featureIndex()}] <= {double_sql(split.threshold())}, {left_sql}, {right_sql})"
