"""Check that streaming jobs produce the same output regardless of batching, arrival order and restarts."""

import os

import pytest

from nightrate.plans import streams
from nightrate.plans.preparation_sql import ALL_FINITE, PASSES_RULES, parse_columns_sql
from nightrate.sources.csv_files import watch_files
from nightrate.sources.outputs import OutputTable
from nightrate.streaming.file_loader import FileLoader
from tests.support.brute_force import linear
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    MIDNIGHT,
    SNAPSHOTS,
    csv_text,
    listing,
    generate_synthetic_rows,
)
from tests.support.tables import Tables

SOURCE_TABLE_BY_JOB = {
    streams.stream_listing_files: "listing_files",
    streams.stream_model_table_upsert: "listing_feed",
    streams.stream_score_feed: "listing_feed",
    streams.stream_missing_counts: "listing_feed",
    streams.stream_linear_refit: "listing_feed",
    streams.stream_daily_metrics: "prediction_log",
}


def remove_checkpoint_commit(output_dir, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "progress" / "commits" / name).unlink()


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_output_is_independent_of_batching_order_and_restarts(
    spark, made_up, tmp_path, job
):
    rows_by_table = generate_synthetic_rows()
    output_dir = tmp_path / "out"
    source_rows = rows_by_table.pop(SOURCE_TABLE_BY_JOB[job])[::-1]
    tables = Tables.create(tmp_path, **rows_by_table)
    for batch_id in range(3):
        tables.add(SOURCE_TABLE_BY_JOB[job], source_rows[batch_id::3])
        job(spark, tables.folder, output_dir=str(output_dir))
        if batch_id == 1:
            remove_checkpoint_commit(output_dir, batch_id)
    assert_same_rows(
        job(spark, tables.folder, output_dir=str(output_dir)),
        job(spark, made_up.folder),
    )


def test_incremental_fit_matches_batch_fit(spark, tables):
    events = tables.frame(
        f"SELECT DISTINCT * FROM ({parse_columns_sql('listing_feed')}) WHERE {PASSES_RULES} AND {ALL_FINITE}"
    )
    expected = [(*term, len(events)) for term in linear(events, 0.5).terms()]
    assert_same_rows(streams.stream_linear_refit(spark, tables.folder), expected)


def test_late_event_does_not_restore_deleted_listing(spark, tmp_path):
    tables = Tables.create(
        tmp_path, listings=[listing(i, snapshot_date=SNAPSHOTS[-1]) for i in (1, 2)]
    )

    def upsert_events(*events):
        tables.add("listing_feed", list(events))
        current_df = streams.stream_model_table_upsert(
            spark, tables.folder, output_dir=f"{tmp_path}/out"
        )
        return current_df.select("listing_id", "event_id")

    delete_event = listing(1, event_id=20, scraped_at=MIDNIGHT, price="")
    assert_same_rows(
        upsert_events(delete_event, listing(3, event_id=21, scraped_at=MIDNIGHT)),
        [(2, None), (3, 21)],
    )
    late_event = listing(1, event_id=19, scraped_at=MIDNIGHT)
    null_timestamp_event = listing(2, event_id=22)
    assert_same_rows(
        upsert_events(late_event, null_timestamp_event), [(2, None), (3, 21)]
    )
    assert_same_rows(
        OutputTable(spark, f"{tmp_path}/out/quarantine").read().select("event_id"),
        [(22,)],
    )


def test_saved_model_is_reused_after_new_listings_arrive(spark, tmp_path):
    tables = Tables.create(
        tmp_path, listings=[listing(i, price="$80.00") for i in range(20)]
    )
    for event_id in (1, 2):
        tables.add("listing_feed", [listing(1, event_id=event_id)])
        scores_df = streams.stream_score_feed(
            spark, tables.folder, output_dir=f"{tmp_path}/out"
        )
        tables.add("listings", [listing(100 * event_id + i) for i in range(20)])
    assert_same_rows(scores_df.select("event_id", "prediction"), [(1, 80.0), (2, 80.0)])


def test_scores_are_plain_parquet_without_duplicates_after_replay(spark, tmp_path):
    tables = Tables.create(tmp_path, listings=[listing(i) for i in range(20)])
    output_dir = tmp_path / "out"
    tables.add("listing_feed", [listing(1, event_id=1)])
    streams.stream_score_feed(spark, tables.folder, output_dir=str(output_dir))
    remove_checkpoint_commit(output_dir, 0)
    tables.add("listing_feed", [listing(1, event_id=1), listing(1, event_id=2)])
    streams.stream_score_feed(spark, tables.folder, output_dir=str(output_dir))
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/scores").select("event_id"), [(1,), (2,)]
    )


def test_scoring_raises_if_scores_path_holds_output_table(spark, tmp_path, empty):
    OutputTable(spark, f"{tmp_path}/scores").append(spark.range(1), 0)
    with pytest.raises(FileExistsError, match="output table"):
        streams.stream_score_feed(spark, empty.folder, output_dir=str(tmp_path))


def test_running_loader_ingests_file_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    loader = FileLoader(spark, f"{tmp_path}/out", str(input_dir))
    query = loader.start(watch_files(spark, str(input_dir)), "100 milliseconds")
    try:
        for file_id, mtime in ((1, 1_700_000_000), (2, 1_600_000_000)):
            download_path = tmp_path / f"{file_id}.csv"
            download_path.write_text(
                csv_text([listing(file_id, price="$70.00")] * file_id)
            )
            os.utime(download_path, (mtime, mtime))
            download_path.rename(input_dir / download_path.name)
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        loader.result().drop("file_id"), [("ok", 1, 70.0), ("ok", 2, 140.0)]
    )


def test_zero_byte_download_is_quarantined_once(spark, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    loader = FileLoader(spark, f"{tmp_path}/out", str(input_dir))
    for file_id in (1, 2):
        (input_dir / f"{file_id}.csv.gz").touch()
        loaded_df = loader.catch_up(watch_files(spark, str(input_dir)))
    assert_same_rows(loaded_df, [(1, "malformed", 0, None), (2, "malformed", 0, None)])
