"""Tests for landing and reading CSV files. The corrupted files are synthetic test data."""

import gzip
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from nightrate.columns import NUMERIC_COLUMNS
from nightrate.plans.fits import fit_linear
from nightrate.plans.ingest import (
    check_listing_files,
    clean_header_names,
    prepare_listing_files,
    read_listing_files,
    stage_listing_files,
)
from nightrate.plans.ingest_sql import FILE_CHECKS, PREPARED_RECORDS
from nightrate.plans.profiles import null_counts
from nightrate.session import create_small_dataframe, get_parallelism
from nightrate.sources.csv_checks import repartition_by_file_size, inspect_files
from nightrate.sources.csv_files import list_files, read_csv_table, read_records
from nightrate.sources.landing import land_files
from nightrate.sources.outputs import OutputTable
from tests.support.compare import assert_same_rows
from tests.support.made_up import SNAPSHOTS, csv_text, listing
from tests.support.tables import Tables

QUOTED_CSV = 'id,name x,name-x,note\r\n1,"say ""hi""","$1,250.00","two\nlines"\r\n\r\n2,,NA,back\\\r\n3\r\n'
EXPECTED_RECORDS = [
    ["1", 'say "hi"', "$1,250.00", "two\nlines"],
    ["2", "", "NA", "back\\"],
    ["3", "", "", ""],
]


def write(path: Path, text: str) -> str:
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def cells(spark, path, columns=None):
    records = read_records(
        inspect_files(list_files(spark, str(path))), columns, of_file=()
    ).collect()
    return sorted(list(row) if columns else row.cells for row in records)


@pytest.mark.parametrize(
    "name", ["plain.csv", "with space & 100%.csv.gz", "é+[1]{a,b}*#?.csv"]
)
def test_preserves_raw_cell_values(spark, tmp_path, name):
    write(tmp_path / name, "\N{BYTE ORDER MARK}" + QUOTED_CSV)
    assert cells(spark, tmp_path) == EXPECTED_RECORDS


@pytest.mark.parametrize("numbered", [False, True])
def test_random_records_round_trip_through_csv(spark, tmp_path, numbered):
    rng, expected = Random(1), []

    def make_cell():
        return "".join(
            rng.choices(
                ["a", "é", " ", "\t", "#", "\\", ",", '"', "\n", "\r\n"],
                k=rng.randrange(4),
            )
        )

    def format_line(record):
        quote_flags = [
            bool(set(text) & set(',"\n')) or record == [""] or rng.random() < 0.2
            for text in record
        ]
        fields = [
            '"' + text.replace('"', '""') + '"' if quote else text
            for text, quote in zip(record, quote_flags)
        ]
        return (
            rng.choice(["", "", "", "\n", "\r\n"])
            + ",".join(fields)
            + rng.choice(["\n", "\r\n"])
        )

    for file_id in range(150):
        n_columns = rng.randint(1, 4)
        records = [
            [make_cell() for _ in range(rng.randint(1, n_columns))]
            for _ in range(rng.randrange(20))
        ]
        header = [make_cell() for _ in range(n_columns)]
        text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + "".join(
            map(format_line, [header, *records])
        )
        write(tmp_path / f"{file_id}.csv.gz", rng.choice([text, text.rstrip("\r\n")]))
        expected += [
            (file_id, record + [""] * (n_columns - len(record)), i)
            for i, record in enumerate(records, start=1)
        ]
    files_df = inspect_files(list_files(spark, str(tmp_path)))
    assert_same_rows(
        read_records(files_df, numbered=numbered),
        [row[: 2 + numbered] for row in expected],
    )
    assert files_df.groupBy().sum("n_records").first()[0] == len(expected)


def test_reads_files_with_matching_headers_as_one_table(spark, tmp_path):
    df = read_csv_table(
        spark, [write(tmp_path / name, QUOTED_CSV) for name in ("a.csv.gz", "b.csv")]
    )
    assert df.columns == ["id", "name_x", "name_x_2", "note"]
    assert_same_rows(df, EXPECTED_RECORDS * 2)


def test_read_csv_table_rejects_mismatched_headers(spark, tmp_path):
    paths = [
        write(tmp_path / "a.csv", "x,y\n1,2\n"),
        write(tmp_path / "b.csv", "y,x\n2,1\n"),
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv_table(spark, paths).collect()


def test_same_filename_in_different_directories_gets_distinct_ids(
    spark, tmp_path_factory, empty
):
    paths = [
        write(tmp_path_factory.mktemp("month") / "1.csv.gz", "price\n")
        for _ in range(2)
    ]
    header_rows = clean_header_names(spark, empty.folder, paths=paths).collect()
    assert [row[1:] for row in header_rows] == [(1, "price", "price", False)] * 2
    assert header_rows[0].file_id != header_rows[1].file_id


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    write(tmp_path / "a.csv", "key,Min Nights\n1,2\n")
    write(tmp_path / "b.csv", "min-nights,extra,KEY,Extra\n4,x,3,y\n")
    assert cells(spark, tmp_path, ["key", "min_nights", "extra"]) == [
        ["1", "2", ""],
        ["3", "4", "x"],
    ]


def test_repartition_balances_bytes_across_partitions(spark):
    n_partitions = get_parallelism(spark)
    files = [(f"{i:04d}", 10**9 if i % 7 == 0 else 10) for i in range(7 * n_partitions)]
    repartitioned_df = repartition_by_file_size(
        create_small_dataframe(spark, files, "path string, length bigint")
    )
    partition_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task", "length")
        .groupBy("task")
        .sum("length")
        .collect()
    )
    assert [total for _, total in partition_sizes] == [10**9 + 60] * n_partitions


def test_paths_accepts_list_or_glob(spark, tmp_path, empty):
    paths = [write(tmp_path / f"{i}.csv.gz", f"n\n{i}\n") for i in range(3)]
    assert_same_rows(
        read_listing_files(spark, empty.folder, paths=paths[:2]),
        [(0, ["0"]), (1, ["1"])],
    )
    assert_same_rows(
        read_listing_files(spark, empty.folder, paths=f"{tmp_path}/[2-9]*"),
        [(2, ["2"])],
    )


def test_multi_block_file_is_read_in_full_or_rejected(spark, tmp_path):
    records = [[f"{i:05d}", "x,\n" * (900_000 if i == 7 else 300)] for i in range(3000)]
    text = "a,b\n" + "".join(f'{a},"{b}"\n' for a, b in records)
    write(tmp_path / "sound.csv.gz", text)
    write(tmp_path / "cut.csv.gz", text + '1,"cut')
    write(tmp_path / "overlong.csv", f'a,b\n1,"{records[7][1]}",3\n')
    assert cells(spark, tmp_path) == records


def test_malformed_files_are_quarantined_and_yield_no_records(spark, tmp_path, empty):
    malformed_files = {
        "truncated.csv.gz": gzip.compress(b"a\n" + b"1\n" * 1000)[:-12],
        "not_gzip.csv.gz": b"a\n1\n",
        "not_utf8.csv": b"a\n\xff\n",
        "overlong.csv": b"a\n1\n1,2\n",
        "zero_bytes.csv.gz": b"",
        "_unreadable_name.csv": b"a\n1\n",
    }
    for name, content in malformed_files.items():
        (tmp_path / name).write_bytes(content)
    assert read_listing_files(
        spark, empty.folder, paths=str(tmp_path), output_dir=f"{tmp_path}/out"
    ).isEmpty()
    quarantined_rows = OutputTable(spark, f"{tmp_path}/out/quarantine").read().collect()
    assert {Path(row.path).name for row in quarantined_rows if row.problem} == set(
        malformed_files
    )
    report = check_listing_files(spark, empty.folder, paths=str(tmp_path)).collect()
    assert [row.status for row in report] == ["malformed"] * len(malformed_files)


def test_landing_preserves_content_and_is_idempotent(spark, tmp_path):
    texts = {1: "\N{BYTE ORDER MARK}a,é\r\n", -2: "", 3: None}
    downloads_df = create_small_dataframe(
        spark, texts.items(), "file_id bigint, csv_text string"
    )
    for _ in range(2):
        landed_df = land_files(downloads_df, str(tmp_path))
    actual = {
        file.name: gzip.decompress(file.read_bytes()).decode()
        for file in tmp_path.iterdir()
    }
    assert actual == {
        f"{file_id}.csv.gz": text or "" for file_id, text in texts.items()
    }
    assert_same_rows(
        landed_df, list_files(spark, str(tmp_path)).select(*landed_df.columns)
    )


@pytest.fixture
def little_python_memory(spark, monkeypatch):
    """Fail any `mapInArrow` task that receives or returns a batch of more than 6 MB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 6 << 20:
            raise MemoryError(f"Python held a batch of {batch.nbytes} bytes.")
        return batch

    def map_with_size_limit(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: map(check_batch_size, func(map(check_batch_size, batches))),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_limit)


def test_inspecting_many_wide_headers_stays_within_memory_limit(
    spark, tmp_path, little_python_memory
):
    header = [f"a_rather_long_name_for_column_{i}" for i in range(100)]
    path = write(tmp_path / "wide.csv", ",".join(header) + "\n1\n")
    n_files = 1000 * get_parallelism(spark)
    inspected_df = inspect_files(
        spark.range(n_files).crossJoin(list_files(spark, path))
    )
    assert sorted(row.id for row in inspected_df.select("id").collect()) == list(
        range(n_files)
    )
    assert inspected_df.select("header.raw_name", "n_records").distinct().collect() == [
        (header, 1)
    ]


@pytest.mark.parametrize(
    "repeats", [[2_000_000], [20_000] * 100], ids=["one large text", "many small texts"]
)
def test_landing_stays_within_memory_limit(
    spark, tmp_path, little_python_memory, repeats
):
    texts = {
        file_id: f"{file_id}\n" + "é,€😀\n" * n for file_id, n in enumerate(repeats)
    }
    downloads_df = create_small_dataframe(
        spark, texts.items(), "file_id bigint, csv_text string"
    ).coalesce(1)
    original_conf = spark.conf.getAll
    assert land_files(downloads_df, str(tmp_path)).count() == len(texts)
    assert all(
        gzip.decompress((tmp_path / f"{i}.csv.gz").read_bytes()).decode() == text
        for i, text in texts.items()
    )
    assert spark.conf.getAll == original_conf


def test_landing_writes_large_texts_separately_and_skips_existing_files(
    spark, tmp_path
):
    sizes = [(1 << 20) - 1, 1 << 20, 0, (1 << 20) + 1, 9 << 20, 1, 9 << 20]
    texts = {
        file_id: Random(file_id).randbytes(size).hex()[:size]
        for file_id, size in enumerate(sizes)
    }
    downloads_df = create_small_dataframe(
        spark, texts.items(), "file_id bigint, csv_text string"
    ).coalesce(1)
    texts[4] = "landed before"
    write(tmp_path / "4.csv.gz", texts[4])
    landed_df = land_files(downloads_df, str(tmp_path))
    assert {file.name for file in tmp_path.iterdir()} == {
        f"{file_id}.csv.gz" for file_id in texts
    }
    assert all(
        gzip.decompress((tmp_path / f"{i}.csv.gz").read_bytes()).decode() == text
        for i, text in texts.items()
    )
    assert_same_rows(
        landed_df, list_files(spark, str(tmp_path)).select(*landed_df.columns)
    )


def test_rerun_overwrites_prepared_and_quarantine_tables(
    spark, tmp_path, made_up, caplog
):
    for _ in range(2):
        prepare_listing_files(spark, made_up.folder, output_dir=str(tmp_path))
    assert_same_rows(
        OutputTable(spark, f"{tmp_path}/prepared").read(),
        made_up.arrow(PREPARED_RECORDS),
    )
    quarantine_df = (
        OutputTable(spark, f"{tmp_path}/quarantine").read().select("file_id", "status")
    )
    assert_same_rows(
        quarantine_df,
        made_up.arrow(
            f"SELECT file_id, status FROM ({FILE_CHECKS}) WHERE status <> 'ok'"
        ),
    )
    assert "Skipped 6 file(s) with status 'malformed'" in caplog.text


def test_staged_files_are_valid_input_for_downstream_jobs(spark, tmp_path, empty):
    records = [listing(2**53 + i) for i in range(200)]
    columns = ("listing_id", "room_type", *NUMERIC_COLUMNS)
    text = csv_text(
        [*records, listing(1) | {"listing_id": "L-1"}], columns, ("ID", *columns[1:])
    )
    options = {
        "paths": write(tmp_path / "city.csv.gz", text),
        "id_column": "id",
        "output_dir": f"{tmp_path}/staged",
    }
    for overrides in ({}, {"market": "harbour", "snapshot_date": str(SNAPSHOTS[1])}):
        staged_df = stage_listing_files(spark, empty.folder, **options, **overrides)
    assert_same_rows(
        staged_df.select("market", "snapshot_date", "title").distinct(),
        [("harbour", SNAPSHOTS[1], "")],
    )
    reference_tables = Tables.create(tmp_path / "direct", listings=records)
    for job in (fit_linear, null_counts):
        assert_same_rows(
            job(spark, f"{tmp_path}/staged"), job(spark, reference_tables.folder)
        )
    assert_same_rows(
        OutputTable(spark, f"{tmp_path}/staged/unreadable_ids")
        .read()
        .select("listing_id"),
        [("L-1",)],
    )
