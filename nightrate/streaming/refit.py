"""Incrementally fit a ridge model on all feed events received so far, reading each event only once."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.columns import FEATURES, MODEL_COLUMNS
from nightrate.models.linear import LinearModel, solve
from nightrate.models.moments import Moments, merge_moments, total_moments
from nightrate.operators.cleaning import filter_finite_rows, prepare
from nightrate.session import create_small_dataframe
from nightrate.streaming.job import StreamJob, deduplicate_events

_FIT_SCHEMA = "moments array<double>, n_events bigint, coefficients array<struct<term: string, coefficient: double>>"


class IncrementalFit(StreamJob):
    """Refit after each batch of the listing feed, storing the cumulative moments and coefficients as one row in `fit`.

    Both are committed atomically, so a restart cannot leave them out of sync or double-count a batch in the moments.
    """

    def __init__(self, spark: SparkSession, job_dir: str, penalty: float = 0.5):
        super().__init__(spark, job_dir)
        self.penalty = penalty
        self.fit = self.table("fit", _FIT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_events(
            filter_finite_rows(prepare(stream_df.select("event_id", *MODEL_COLUMNS)))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_fit = self.fit.read().first()
        moments = merge_moments(
            [
                previous_fit and Moments.unpack(previous_fit.moments),
                total_moments(batch_df, MODEL_COLUMNS),
            ]
        )
        if moments:
            coefficients = LinearModel(
                FEATURES, solve(moments, self.penalty)
            ).coefficients()
            row = (moments.pack(), moments.n, list(coefficients.items()))
            self.fit.replace(
                create_small_dataframe(self.spark, [row], _FIT_SCHEMA), batch_id
            )

    def result(self) -> DataFrame:
        """Return each term's current coefficient and the number of events used to fit it."""
        return self.fit.read().selectExpr("inline(coefficients)", "n_events")
