"""List plain or gzipped CSV files and read them with Spark's CSV source, with every cell as a string.

Use `read_csv_table` for well-formed files that share a header. Raw downloads go through `inspect_files` first;
`read_records` then reads them by position and resolves each file's columns from its own header.
"""

import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.literals import string_array
from nightrate.functions.names import name_key, quoted, make_unique_names
from nightrate.operators.lookup import lookup_join
from nightrate.session import (
    checkpoint_dataframe,
    limit_file_listing_tasks,
    create_small_dataframe,
)
from nightrate.sources.storage import UNLIMITED_FILE_AGE, StoredFile, list_stored_files

# A file path, directory or glob pattern, or a list of them.
Paths = str | Sequence[str]

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_csv_table(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files that share a header into string columns with sanitized, unique names. Empty cells are ''.

    A header mismatch between files fails the job; by default, Spark would misalign the columns instead.
    """
    reader = spark.read.options(header=True, multiLine=True, escape='"')
    df = reader.csv(_to_path_list(paths))
    if len(df.inputFiles()) > 1:
        df = reader.csv(_to_path_list(paths), df.schema, enforceSchema=False)
    return df.toDF(*make_unique_names(df.columns)).fillna("")


def _file_id(from_name: bool) -> Column:
    """Parse the file ID from a name like `17.csv.gz` if `from_name` is set, falling back to a hash of the full path."""
    parsed_id = F.regexp_extract("path", r"/(0|-?[1-9]\d*)\.csv\.gz\z", 1).try_cast(
        "bigint"
    )
    return F.coalesce(F.when(F.lit(from_name), parsed_id), F.xxhash64("path")).alias(
        "file_id"
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return `file_id`, `path`, `length` and `modified_at` for every file at these paths, including empty files.

    IDs are parsed from file names only if all files are in one directory, so files with the same name do not collide.
    """
    return _build_file_listing(
        spark,
        {
            file
            for path in _to_path_list(paths)
            for file in list_stored_files(spark, path)
        },
    )


def _build_file_listing(
    spark: SparkSession, stored_files: Collection[StoredFile]
) -> DataFrame:
    is_single_dir = len({file.path.rpartition("/")[0] for file in stored_files}) == 1
    files_df = create_small_dataframe(
        spark, sorted(stored_files), "path string, length bigint, modified_at timestamp"
    )
    return files_df.select(_file_id(is_single_dir), "*")


def watch_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Return a stream with the `file_id`, `path` and `length` of files arriving in a directory.

    Spark skips empty files and files whose names start with '_'; see `list_ignored_files`.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).load(input_dir)
    return files_df.select(_file_id(True), "path", "length")


def list_ignored_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the files in a directory that `watch_files` skips."""
    ignored_files = [
        file
        for file in list_stored_files(spark, input_dir)
        if not file.length or re.search("/_[^/]*$", file.path)
    ]
    return _build_file_listing(spark, ignored_files).drop("modified_at")


def read_records(
    files_df: DataFrame,
    columns: Sequence[str] | None = None,
    of_file: Sequence[str] = ("file_id",),
    numbered: bool = False,
) -> DataFrame:
    """Read the data records of well-formed inspected files, prefixed with the file-level columns in `of_file`.

    Each of `columns` resolves to the leftmost header with the same sanitized name, ignoring ASCII case. If `columns`
    is None, all values are returned in a `cells` array. Empty and missing cells are '', never null. If `numbered` is
    set, each record also gets its 1-based `record_no` within the file.
    """
    valid_files_df = files_df.filter(F.col("problem").isNull())
    positions, select_exprs = (
        _project_all_cells() if columns is None else _project_named_cells(columns)
    )
    layouts_df = valid_files_df.select(
        _source_file_key(F.col("path")), positions.alias("positions"), *of_file
    )

    def read_file_group(
        skip_first_line: bool,
        paths: list[str],
        n_columns: int,
        used_positions: list[int],
    ) -> DataFrame:
        lines_df = _read_by_position(
            files_df.sparkSession,
            sorted(paths),
            n_columns,
            set(used_positions),
            skip_first_line,
        )
        records_df = lookup_join(lines_df, layouts_df, "source").selectExpr(
            "source", "line_id", *of_file, *select_exprs
        )
        records_df = (
            records_df
            if skip_first_line
            else _number_records_and_drop_header(records_df)
        )
        return records_df.drop(
            "source", "line_id", *([] if numbered else ["record_no"])
        )

    # Spark's CSV source needs an explicit path for each file, so the paths are collected to the driver.
    file_groups_df = valid_files_df.groupBy(
        F.col("header_is_first_line") & F.lit(not numbered)
    ).agg(
        F.collect_list("path"),
        F.max(F.size("header")),
        F.array_distinct(F.flatten(F.collect_set(positions))),
    )
    return reduce(
        DataFrame.union,
        [
            read_file_group(*group)
            for group in file_groups_df.collect() or [(not numbered, [], 1, [0])]
        ],
    )


def _project_all_cells() -> tuple[Column, list[str]]:
    """Return all column positions of a file, and the SQL expressions that select them as a `cells` array."""
    select_expr = f"transform(positions, position -> {_restore_raw_cell_sql('cells[position]')}) AS cells"
    return F.transform("header", lambda _, position: position), [select_expr]


def _project_named_cells(columns: Sequence[str]) -> tuple[Column, list[str]]:
    positions = F.transform(
        string_array(map(name_key, columns)),
        lambda key: F.array_position("header.key", key) - 1,
    )
    select_exprs = [
        f"{_restore_raw_cell_sql(f'get(cells, positions[{i}])')} AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return positions.cast("array<int>"), select_exprs


def _restore_raw_cell_sql(cell_expr: str) -> str:
    """Build SQL that restores empty cells, which Spark reads as null, and strips the CR left by a CRLF line ending."""
    return f"nvl(trim(TRAILING '\\r' FROM {cell_expr}), '')"


def _source_file_key(uri: Column) -> Column:
    """Hash a file URI into a compact join key, treating `scheme:///path` and `scheme:/path` as equal."""
    return F.xxhash64(F.replace(uri, F.lit(":///"), F.lit(":/"))).alias("source")


def _read_by_position(
    spark: SparkSession,
    paths: list[str],
    n_columns: int,
    used_positions: set[int],
    skip_first_line: bool,
) -> DataFrame:
    """Return each record's `source` file key, a `line_id` increasing within the file, and `cells` (null if unused)."""
    column_names = [f"cell_{position}" for position in range(max(n_columns, 1))]
    # Without an explicit lineSep, Spark assumes all line endings match the first and rewrites those inside quotes.
    reader = spark.read.options(
        header=skip_first_line,
        multiLine=True,
        escape='"',
        lineSep="\n",
        maxColumns=n_columns + 1,
    )
    with limit_file_listing_tasks(spark):
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        lines_df = reader.csv(
            escaped_paths, ", ".join(f"{name} string" for name in column_names)
        )
    cells_sql = ", ".join(
        name if position in used_positions else "string(NULL)"
        for position, name in enumerate(column_names)
    )
    uri = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return lines_df.filter(~F.col(column_names[0]).eqNullSafe("\r")).select(
        _source_file_key(uri),
        F.monotonically_increasing_id().alias("line_id"),
        F.expr(f"array({cells_sql}) AS cells"),
    )


def _number_records_and_drop_header(records_df: DataFrame) -> DataFrame:
    """Number each file's records and drop the header. One task reads a whole file, so its line IDs are consecutive."""
    records_df = checkpoint_dataframe(records_df)
    headers_df = records_df.groupBy("source").agg(F.min("line_id").alias("header_id"))
    numbered_df = lookup_join(records_df, headers_df, "source").withColumn(
        "record_no", F.col("line_id") - F.col("header_id")
    )
    return numbered_df.filter("record_no > 0").drop("header_id")
