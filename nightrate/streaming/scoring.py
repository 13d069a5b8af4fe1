"""Predict prices for listings as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from nightrate.models.scoring import score
from nightrate.models.store import load_model
from nightrate.operators.cleaning import parse_columns
from nightrate.sources.outputs import OutputTable
from nightrate.streaming.job import ResumableStream, deduplicate_events

_SCORES_SCHEMA = "event_id bigint, listing_id bigint, label double, prediction double"


class FeedScorer(ResumableStream):
    """Score the listing feed with the model in `model_dir` and append each event to `scores` exactly once.

    `scores` is written by Spark's Parquet file sink, so `spark.read.parquet` sees only committed batches.
    """

    def __init__(self, spark: SparkSession, job_dir: str, model_dir: str):
        super().__init__(spark, job_dir)
        self.scores = f"{job_dir}/scores"
        if OutputTable(spark, self.scores).exists():
            raise FileExistsError(
                f"{self.scores} is an output table, which a file sink would hide. Use a new folder."
            )
        self.model = load_model(spark, model_dir)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scored_df = score(self.model, parse_columns(stream_df))
        return deduplicate_events(
            scored_df.select("event_id", "listing_id", "label", "prediction")
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.scores)

    def result(self) -> DataFrame:
        """Return the actual and predicted price for each event; either may be null."""
        return self.spark.read.schema(_SCORES_SCHEMA).parquet(self.scores)
