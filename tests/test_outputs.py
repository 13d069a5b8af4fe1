"""Tests for atomic writes to output tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from nightrate.session import (
    get_shared_folder,
    create_small_dataframe,
    resolve_work_folder,
)
from nightrate.sources.outputs import OutputTable
from nightrate.streaming.keyed_table import KeyedTable
from tests.support.compare import assert_same_rows


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_append_adds_rows_after_overwrite(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    table.append(spark.range(1))
    table.replace(spark.range(1, 3))
    table.append(spark.range(3, 4))
    assert ids(OutputTable(spark, str(tmp_path))) == [1, 2, 3]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(2), batch_id=0)
    assert ids(table) == [0, 1]


def test_failed_write_preserves_last_commit(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert ids(table) == [0, 1]


def test_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    OutputTable(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert ids(OutputTable(spark, str(tmp_path), "id bigint")) == []
    with pytest.raises(FileNotFoundError):
        OutputTable(spark, str(tmp_path)).read()


def test_direct_parquet_reads_never_return_overwritten_rows(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    for _ in range(2):
        table.replace(spark.range(5))
    assert pq.read_table(*table.current_folders()).num_rows == 5
    for read, path in (
        (pq.read_table, tmp_path),
        (spark.read.parquet, f"{tmp_path}/*"),
    ):
        with pytest.raises(Exception, match="(?i)parquet"):
            read(path)


def test_minor_and_major_compaction_keep_latest_row_per_key(spark, tmp_path):
    schema = "key string, version int"
    table = KeyedTable(
        OutputTable(spark, str(tmp_path), schema, fold_after=2), ["key"], ["version"]
    )
    batches = [
        [("a", 5), (None, 1), ("c", 1)],
        [("a", 2), ("b", 1)],
        [(None, 3)],
        [("b", 4), ("b", 2), ("a", 3)],
    ]
    for batch_id, batch in enumerate(batches):
        table.merge(create_small_dataframe(spark, batch, schema), batch_id)
        if batch_id == 1:
            table.compact()
            table.merge(
                create_small_dataframe(spark, [("replayed", 9)], schema), batch_id
            )
    assert_same_rows(table.read(), [("a", 5), ("b", 4), ("c", 1), (None, 3)])
    assert len(table.stored.current_folders()) == 2


def test_small_upserts_are_compacted_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(OutputTable(spark, str(tmp_path)), ["id"], ["version"])
    table.stored.replace(spark.range(1000).selectExpr("id", "-1 AS version"))
    base_folders = table.stored.current_folders()
    for batch_id in range(50):
        table.merge(
            create_small_dataframe(
                spark, [(batch_id % 20, batch_id)], "id bigint, version int"
            ),
            batch_id,
        )
    assert table.stored.current_folders()[:1] == base_folders
    assert len(table.stored.current_folders()) == 1 + 3 + 2
    assert pq.read_table(tmp_path / "_data").num_rows == 1000 + 50 + 3 * 16
    # Only the latest commit file is read, so truncating older ones must not affect the result.
    for commit in sorted((tmp_path / "commits").glob("*.json"))[:-1]:
        commit.write_text("")
    expected = dict.fromkeys(range(1000), -1) | {
        batch_id % 20: batch_id for batch_id in range(50)
    }
    assert_same_rows(table.read(), expected.items())


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_folder(spark) == checkpoint_dir
    assert resolve_work_folder(spark).startswith(checkpoint_dir)
    assert resolve_work_folder(spark) != resolve_work_folder(spark)
