"""Daily metrics for the feed and deployed models, updated as late rows arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import MODEL_COLUMNS
from nightrate.functions.times import utc_day
from nightrate.operators.evaluation import compute_grouped_metrics
from nightrate.operators.profiling import count_cell_states
from nightrate.streaming.job import StreamJob, deduplicate_events
from nightrate.streaming.keyed_table import KeyedTable


class _Monitor(StreamJob):
    """A streaming aggregation that upserts each batch's updated groups into a table."""

    output_mode = "update"
    key: Sequence[str]
    schema: str

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.figures = KeyedTable(
            self.table("daily", f"{self.schema}, revision bigint"),
            self.key,
            ["revision"],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.figures.merge(
            batch_df.withColumn("revision", F.lit(batch_id).cast("bigint")).hint(
                "rebalance"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the latest metrics for each day."""
        return self.figures.read().drop("revision")


class MissingValueMonitor(_Monitor):
    """Count each type of missing value in the listing feed, per UTC day and model column."""

    key = ("scrape_day", "column_name")
    schema = (
        "scrape_day date, column_name string, "
        "n_events bigint, n_null bigint, n_empty bigint, n_unreadable bigint, n_nan bigint"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.select(
            "event_id", utc_day(F.col("scraped_at")).alias("scrape_day"), *MODEL_COLUMNS
        )
        counts_df = count_cell_states(
            deduplicate_events(events_df), ["scrape_day"], MODEL_COLUMNS
        )
        return counts_df.withColumnRenamed("n_rows", "n_events").drop(
            "n_infinite", "n_finite"
        )


class AccuracyMonitor(_Monitor):
    """Track each model's metrics per UTC day from the prediction log."""

    key = ("model_name", "score_day")
    schema = "model_name string, score_day date, n_pairs bigint, n_skipped bigint, rmse double, mae double, r2 double"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        predictions_df = stream_df.withColumn("score_day", utc_day(F.col("scored_at")))
        return compute_grouped_metrics(predictions_df, self.key).drop(
            "mse", "explained_var"
        )
