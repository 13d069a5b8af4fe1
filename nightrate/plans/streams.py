"""Streaming jobs that process all available input and return the output table they maintain.

Rerunning a job with the same `output_dir` processes only the data that has arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from nightrate.models.linear import fit_linear_model
from nightrate.models.store import has_model, save_model
from nightrate.operators.splitting import filter_train_rows
from nightrate.plans.inputs import model_rows
from nightrate.session import resolve_work_folder
from nightrate.sources.csv_files import watch_files
from nightrate.sources.landing import land_files
from nightrate.sources.tables import read_table, stream_table
from nightrate.streaming.current_listings import CurrentListings
from nightrate.streaming.file_loader import FileLoader
from nightrate.streaming.monitors import AccuracyMonitor, MissingValueMonitor
from nightrate.streaming.refit import IncrementalFit
from nightrate.streaming.scoring import FeedScorer


def stream_listing_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write downloads to a watched landing directory and load each into the `prepared` table exactly once.

    Returns one row per file, with its status and the count and total price of its loaded rows. Invalid files are
    recorded in `quarantine`.
    """
    work_dir = resolve_work_folder(spark, output_dir)
    landing_dir = f"{work_dir}/landing"
    land_files(read_table(spark, data_dir, "listing_files"), landing_dir)
    return FileLoader(spark, work_dir, landing_dir).catch_up(
        watch_files(spark, landing_dir)
    )


def stream_model_table_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each listing's current price and features: seed from its latest snapshot, then upsert feed events.

    Returns one row per listing whose latest record passes the cleaning rules. Events without a listing ID or timestamp
    are written to `quarantine`.
    """
    job = CurrentListings(spark, resolve_work_folder(spark, output_dir))
    job.seed(read_table(spark, data_dir, "listings"))
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_score_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score feed events with the model saved in `<output_dir>/model`, fitting a linear model first if none exists.

    Returns one row per event, with its actual price as `label`. The prediction is null if any feature is not finite.
    """
    work_dir = resolve_work_folder(spark, output_dir)
    model_dir = f"{work_dir}/model"
    if not has_model(spark, model_dir):
        save_model(
            spark,
            fit_linear_model(filter_train_rows(model_rows(spark, data_dir))),
            model_dir,
        )
    return FeedScorer(spark, work_dir, model_dir).catch_up(
        stream_table(spark, data_dir, "listing_feed")
    )


def stream_missing_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count missing and unparseable values to detect feed format changes early.

    Returns one row per UTC scrape date and model column. Events are deduplicated, and late events update the counts
    for their scrape date.
    """
    job = MissingValueMonitor(spark, resolve_work_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track rmse, mae and r2 per UTC day to detect model drift early.

    Returns one row per model and day. Late log entries update the metrics for the day they were scored.
    """
    job = AccuracyMonitor(spark, resolve_work_folder(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_linear_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refit a ridge price model on all valid, deduplicated feed events.

    Returns one row per feature and one for 'intercept', with the number of training events.
    """
    job = IncrementalFit(spark, resolve_work_folder(spark, output_dir), penalty)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))
