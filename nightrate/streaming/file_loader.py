"""Load listing files into the prepared table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.columns import TYPED_MODEL_FIELDS
from nightrate.operators.cleaning import prepare
from nightrate.operators.listing_files import (
    validate_files,
    build_file_report,
    read_valid_records,
)
from nightrate.sources.csv_files import list_ignored_files
from nightrate.streaming.job import StreamJob

_REPORT_SCHEMA = (
    "file_id bigint, status string, n_records bigint, n_columns int, missing_columns string, "
    "path string, problem string"
)


class FileLoader(StreamJob):
    """Load each file exactly once from a `watch_files` stream on `input_dir`.

    Valid files are recorded in `accepted` and their rows appended to `prepared`; the rest are recorded in `quarantine`.
    """

    def __init__(self, spark: SparkSession, job_dir: str, input_dir: str):
        super().__init__(spark, job_dir)
        self.watched = input_dir
        self.prepared = self.table(
            "prepared", f"file_id bigint, listing_id string, {TYPED_MODEL_FIELDS}"
        )
        self.accepted = self.table("accepted", _REPORT_SCHEMA)
        self.quarantine = self.table("quarantine", _REPORT_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ignored_files_df = list_ignored_files(self.spark, self.watched).join(
            self.quarantine.read(), "path", "anti"
        )
        validated_df = validate_files(batch_df.unionByName(ignored_files_df))
        report_df = build_file_report(validated_df).hint("rebalance")
        self.prepared.append(prepare(read_valid_records(validated_df)), batch_id)
        self.accepted.append(report_df.filter("status = 'ok'"), batch_id)
        self.quarantine.append(report_df.filter("status <> 'ok'"), batch_id)

    def result(self) -> DataFrame:
        """Return each file's status, with its row count and total price in the prepared table."""
        files_df = self.accepted.read().unionByName(self.quarantine.read())
        grouped_by_file = self.prepared.read().groupBy("file_id")
        load_stats_df = grouped_by_file.agg(
            F.count("*").alias("n"), F.sum("price").alias("price_total")
        )
        return files_df.join(load_stats_df, "file_id", "left").select(
            "file_id", "status", F.zeroifnull("n").alias("n_loaded"), "price_total"
        )
