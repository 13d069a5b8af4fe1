"""Extract the header, count the records and validate the structure of each CSV file.

Spark's CSV source accepts files truncated inside a quoted field and does not expose per-file headers. Each file is
therefore first streamed in blocks, using vectorised operations to count delimiters and line endings.
"""

import codecs
import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from nightrate.functions.names import clean_name, name_key
from nightrate.session import checkpoint_dataframe, get_parallelism
from nightrate.sources.storage import arrow_location

_INSPECTION_SCHEMA = pa.schema(
    {
        "header": pa.list_(
            pa.struct(
                {"raw_name": pa.string(), "clean_name": pa.string(), "key": pa.string()}
            )
        ),
        "header_is_first_line": pa.bool_(),
        "n_records": pa.int64(),
        "problem": pa.string(),
    }
)

# A quote only opens a quoted field when it is the field's first character.
_OPENING_QUOTE = re.compile(rb'"(?<![^,\n]")')
_QUOTED_CELL = re.compile(_OPENING_QUOTE.pattern + rb'[^"]*+(?:""[^"]*+)*+"')
_BLOCK_BYTES = 1 << 20

# Headers use far more memory than paths, so output batches are smaller than input batches.
_FILES_PER_BATCH = 128


class MalformedFileError(ValueError):
    """Raised when a file has no header, ends inside a quoted field or has a record with more fields than its header."""


# Errors caused by file content. Storage errors are excluded so that they fail the task and Spark retries it.
_CONTENT_ERRORS = (
    MalformedFileError,
    csv.Error,
    UnicodeDecodeError,
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
)


def inspect_files(files: DataFrame) -> DataFrame:
    """Add `header` and `n_records` to each file row (`path`, `length`), or an error in `problem` if it is malformed."""
    schema = pa.schema([*to_arrow_schema(files.schema), *_INSPECTION_SCHEMA])

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inspector = _FileInspector()
        for batch in batches:
            for chunk in batched(batch.to_pylist(), _FILES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [file | inspector(file["path"]) for file in chunk], schema
                )

    return checkpoint_dataframe(
        repartition_by_file_size(files).mapInArrow(
            inspect_partition, from_arrow_schema(schema)
        )
    )


def repartition_by_file_size(files: DataFrame) -> DataFrame:
    """Roughly balance bytes across partitions by assigning files round-robin within power-of-two `length` buckets."""
    n_partitions = get_parallelism(files.sparkSession)
    size_bucket = F.length(F.bin("length"))
    position = (
        F.row_number().over(Window.partitionBy(size_bucket).orderBy("length", "path"))
        + size_bucket
    )
    return (
        files.withColumn("task", position % n_partitions)
        .repartitionById(n_partitions, "task")
        .drop("task")
    )


class _FileInspector:
    """Inspects the files in one partition, caching filesystem lookups and normalised column names."""

    def __init__(self):
        self.locate = lru_cache(arrow_location)
        self.describe = lru_cache(maxsize=4096)(
            lambda raw_name: (raw_name, clean_name(raw_name), name_key(raw_name))
        )

    def __call__(self, path: str) -> dict:
        parent, _, name = path.rpartition("/")
        if name.startswith(("_", ".")):
            return {"problem": "Spark reads no file whose name starts with '_' or '.'"}
        filesystem, directory = self.locate(parent + "/")
        try:
            with filesystem.open_input_stream(
                directory + name, compression=None, buffer_size=_BLOCK_BYTES
            ) as stream:
                content = (
                    gzip.GzipFile(fileobj=stream)
                    if name.endswith(".gz")
                    else io.BufferedReader(stream)
                )
                leading_text, n_records = _validate_csv(content)
            reader = csv.reader(io.StringIO(leading_text, newline="\n"))
            header = [
                self.describe(raw_name) for raw_name in next(filter(None, reader), ())
            ]
        except _CONTENT_ERRORS as error:
            return {"problem": str(error)}
        return {
            "header": header,
            "header_is_first_line": reader.line_num == 1,
            "n_records": n_records,
        }


def _validate_csv(content: BinaryIO) -> tuple[str, int]:
    """Validate a CSV stream and return its leading text, including the full header, and its data record count."""
    leading_blocks = []
    partial_record = b""
    header_commas = None
    n_records = 0
    while block := content.read(_BLOCK_BYTES) + content.readline():
        block = block if leading_blocks else block.removeprefix(codecs.BOM_UTF8)
        text = block.decode()
        comma_counts, partial_record = _count_delimiters_per_record(
            partial_record + block
        )
        if header_commas is None:
            leading_blocks.append(text)
            header_commas = comma_counts[0] if len(comma_counts) else None
        if len(comma_counts) and comma_counts.max() > header_commas:
            raise MalformedFileError(
                f"record {n_records + np.argmax(comma_counts > header_commas)} is longer than the header"
            )
        n_records += len(comma_counts)
    if partial_record:
        raise MalformedFileError("the file ends inside quotes")
    if not n_records:
        raise MalformedFileError("the file has no header")
    return "".join(leading_blocks), n_records - 1


def _count_delimiters_per_record(block: bytes) -> tuple[np.ndarray, bytes]:
    """Return delimiter counts per non-empty record, and the masked prefix of a final record with an unclosed quote."""
    masked = _QUOTED_CELL.sub(b"x", block)
    partial_record = b""
    if unclosed_quote := _OPENING_QUOTE.search(masked):
        record_start = masked.rfind(b"\n", 0, unclosed_quote.start()) + 1
        masked, partial_record = (
            masked[:record_start],
            masked[record_start : unclosed_quote.end()],
        )
    byte_values = np.frombuffer((masked + b"\n").replace(b"\r\n", b"\n"), np.uint8)
    line_ends = np.flatnonzero(byte_values == ord("\n"))
    comma_counts = np.diff(
        np.searchsorted(np.flatnonzero(byte_values == ord(",")), line_ends), prepend=0
    )
    return comma_counts[np.diff(line_ends, prepend=-1) > 1], partial_record
