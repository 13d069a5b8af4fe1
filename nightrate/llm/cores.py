"""Link the sets near the centre of a dense cell without pairwise comparisons.

By the triangle inequality, the distance between two sets is at most the sum of their distances from the centre.
Substituting this bound into the similarity condition gives one term per set, its slack: two sets are guaranteed to
match if their slacks sum to at least 0. Sets with non-negative slack therefore form a clique (the core), whose link
counts come from a single sum. When only cluster membership is needed, the core also includes every set guaranteed to
match its highest-slack member.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.llm.frames import prepare_lookup
from nightrate.session import checkpoint_dataframe


def with_cores(cells: DataFrame, threshold_pct: int, count_links: bool) -> DataFrame:
    """Add an `in_core` flag to each member, plus the set count (`n_core`) and `core_volume` of its cell's core.

    These columns are null for cells without a core. Guest members (`guest_at` != 0) are excluded from the core because
    some of their pairs belong to other cells.
    """
    members = checkpoint_dataframe(
        cells.withColumn(
            "slack", F.when(F.col("guest_at") == 0, _similarity_slack(threshold_pct))
        )
    )
    sum_exprs = {
        "n_core": F.lit(1),
        "core_copies": F.col("n_copies"),
        "core_volume": F.size("shingles"),
    }
    slack_groups = members.groupBy("region", "slack").agg(
        F.min("set_id").alias("root"),
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    partner_slack = (
        F.lit(0) if count_links else F.max("slack").over(Window.partitionBy("region"))
    )
    core_groups = slack_groups.withColumn("partner_slack", partner_slack).filter(
        "slack + partner_slack >= 0"
    )
    cores = core_groups.groupBy("region").agg(
        F.min("slack").alias("least_slack"),
        F.min("root").alias("root"),
        *[F.sum(name).alias(name) for name in sum_exprs]
    )
    return members.join(prepare_lookup(cores), "region", "left").withColumn(
        "in_core", F.col("slack") >= F.col("least_slack")
    )


def build_core_links(members: DataFrame) -> DataFrame:
    """Link each core set to its core's `root`, with `n_links` as the total copy count of the core's other sets."""
    return members.filter("in_core AND n_core > 1").selectExpr(
        "set_id", "root", "core_copies - n_copies AS n_links"
    )


def _similarity_slack(threshold_pct: int) -> Column:
    size, n_different, n_own = (
        count.cast("bigint")
        for count in (F.col("size"), F.size("shingles"), F.col("n_own"))
    )
    return (
        (100 - threshold_pct) * size
        - (100 + threshold_pct) * n_different
        - 2 * threshold_pct * n_own
    )
