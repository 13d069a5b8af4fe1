"""Helpers for the Spark session, shared working directory, caching and checkpointing."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Enough tasks for several waves on 1,000 executors, but few enough for one task to merge their partial aggregates.
MAX_SUMMARY_TASKS = 32_768


def get_session(
    app_name: str = "nightrate", log_level: str = "WARN", web_ui: bool = False
) -> SparkSession:
    """Return the active session, or create one named `app_name`. Cluster settings come from spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", web_ui)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel(log_level)
    # CSV columns are deliberately read by position, so suppress Spark's header mismatch warning for every file.
    log4j = spark._jvm.org.apache.logging.log4j
    log4j.core.config.Configurator.setLevel(
        "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker", log4j.Level.ERROR
    )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors: `spark.checkpoint.dir`.

    It may be left unset only in local mode, where a temporary directory is used instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="nightrate-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_work_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return a job's working directory: `output_dir` if given, otherwise a unique path in the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/nightrate-{uuid.uuid4().hex}"
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target partition count: the larger of the default parallelism and the shuffle partition count.

    Spark's default of 200 shuffle partitions is only used on a cluster, which may still scale up.
    """
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local_mode(spark) else "200"
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def limit_file_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism so Spark does not launch a task per file just to get its size."""
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_parallelism(spark)
            )
        },
    )


def cap_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_SUMMARY_TASKS` partitions, combining a large scan's input splits without a shuffle.

    Each task emits one sketch or matrix per group, so this bounds their number regardless of table size.
    """
    return df.coalesce(MAX_SUMMARY_TASKS)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as coefficients. Uses Arrow so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
