"""Base classes and helpers for streaming jobs: directory layout, triggers and event deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightrate.session import (
    default_settings,
    limit_file_listing_tasks,
    get_parallelism,
)
from nightrate.sources.outputs import OutputTable

# Late rows are never dropped, so there is no watermark and state grows with the number of keys. Unless the session
# overrides these settings, keep state on disk in RocksDB and checkpoint only the changelog for each batch.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class ResumableStream(ABC):
    """A streaming job that stores its checkpoint and output in one directory, and resumes from it on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before it is written to the sink."""
        return stream_df

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer's output sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the data processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If None, process the available data and stop."""
        writer = (
            self.sink(self.transform(stream_df).writeStream)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        state_partition_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        # A query copies the session config when it starts, so the original settings can be restored immediately.
        with default_settings(self.spark, _STATE_STORE_CONF | state_partition_conf):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        with limit_file_listing_tasks(self.spark):
            self.start(stream_df).awaitTermination()
        return self.result()


class StreamJob(ResumableStream):
    """A `foreachBatch` job that updates rows or writes multiple tables per batch, which Spark's file sink cannot do."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write_batch)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, because the last batch may be replayed after a restart."""

    def table(self, name: str, schema: str | None = None) -> OutputTable:
        """Return the named output table in this job's directory."""
        return OutputTable(self.spark, f"{self.folder}/{name}", schema)


def deduplicate_events(events_df: DataFrame, event_id: str = "event_id") -> DataFrame:
    """Deduplicate a stream by event ID, regardless of how late duplicates arrive.

    Streaming `dropDuplicates` shuffles every row. Deduplicating each Arrow batch before the shuffle keeps a burst
    of redeliveries from skewing the partition that holds their ID.
    """
    return events_df.mapInArrow(
        partial(_deduplicate_arrow_batches, event_id), events_df.schema
    ).dropDuplicates([event_id])


def _deduplicate_arrow_batches(
    event_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch[event_id].to_numpy(), return_index=True)[1])
