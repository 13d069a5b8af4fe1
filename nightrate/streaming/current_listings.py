"""Maintain each listing's current price and features from snapshots and a feed with late and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import MODEL_COLUMNS, TYPED_MODEL_FIELDS
from nightrate.functions.times import utc_midnight
from nightrate.operators.cleaning import passes_rules, parse_columns
from nightrate.operators.ranking import latest_per_key
from nightrate.session import cached
from nightrate.streaming.job import StreamJob
from nightrate.streaming.keyed_table import KeyedTable

# Snapshots have a null event ID, which sorts lowest, so events take precedence when timestamps tie.
_RECENCY_COLUMNS = ("observed_at", "event_id")
_OBSERVATIONS_SCHEMA = f"listing_id bigint, observed_at timestamp, event_id bigint, {TYPED_MODEL_FIELDS}, is_listed boolean"


class CurrentListings(StreamJob):
    """Upsert the latest observation of each listing from the listing feed, regardless of arrival order.

    An observation that fails the cleaning rules soft-deletes the listing. It is kept as a tombstone (`is_listed` is
    false) so that an older, late-arriving observation cannot restore the listing.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.observations = KeyedTable(
            self.table("listings", _OBSERVATIONS_SCHEMA),
            ["listing_id"],
            _RECENCY_COLUMNS,
        )
        self.quarantine = self.table("quarantine")

    def seed(self, listings_df: DataFrame) -> None:
        """Initialize the table from each listing's latest snapshot, unless the table already exists."""
        if not self.observations.stored.exists():
            recency_exprs = {
                "observed_at": utc_midnight(F.col("snapshot_date")),
                "event_id": F.lit(None).cast("bigint"),
            }
            self.observations.stored.replace(
                _parse_latest_observations(listings_df.withColumns(recency_exprs))
            )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_required_fields = F.isnotnull("listing_id") & F.isnotnull("scraped_at")
        with cached(batch_df) as cached_df:
            self.quarantine.append(cached_df.filter(~has_required_fields), batch_id)
            events_df = cached_df.filter(has_required_fields).withColumnRenamed(
                "scraped_at", "observed_at"
            )
            self.observations.merge(_parse_latest_observations(events_df), batch_id)

    def result(self) -> DataFrame:
        """Return the listings whose latest observation passes the cleaning rules. `event_id` is null for a snapshot."""
        return (
            self.observations.read()
            .filter("is_listed")
            .select("listing_id", "event_id", *MODEL_COLUMNS)
        )


def _parse_latest_observations(observations_df: DataFrame) -> DataFrame:
    """Parse and validate each listing's latest observation. Deduplicating first avoids parsing superseded rows."""
    latest_df = latest_per_key(
        observations_df.select("listing_id", *_RECENCY_COLUMNS, *MODEL_COLUMNS),
        ["listing_id"],
        _RECENCY_COLUMNS,
    )
    return parse_columns(latest_df).withColumn("is_listed", passes_rules())
