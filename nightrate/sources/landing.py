"""Write downloaded CSV text to a landing directory as gzip files, the format the source serves."""

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightrate.session import checkpoint_dataframe, default_settings
from nightrate.sources.storage import arrow_location, make_folder

_CHUNK_BYTES = 1 << 20

# A Python worker holds several copies of each Arrow batch in memory, and Spark's default batch size is 64 MB.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def land_files(downloads_df: DataFrame, landing_dir: str) -> DataFrame:
    """Write each `csv_text` byte for byte to `<landing_dir>/<file_id>.csv.gz`, replacing it with `path` and `length`.

    Executors write the files; null text produces a file with no content. Each file is renamed into place once complete
    and never overwritten, so task retries and streaming readers see no partial or duplicate files. Paths are derived
    from the IDs, so reading the files back needs no directory listing, regardless of the file count.
    Text is sent to Python in chunks, so worker memory does not depend on the number or size of the files.
    """
    spark = downloads_df.sparkSession
    uri = make_folder(spark, landing_dir)
    chunks_df = downloads_df.select(
        "*", F.inline(_split_into_chunks(F.coalesce("csv_text", F.lit(""))))
    ).drop("csv_text")
    schema = StructType(list(downloads_df.drop("csv_text").schema)).add(
        "length", "long"
    )
    with default_settings(spark, _SMALL_BATCH_CONF):
        written_df = checkpoint_dataframe(
            chunks_df.mapInArrow(partial(_write_files, uri), schema)
        )
    return written_df.withColumn(
        "path", F.concat(F.lit(f"{uri}/"), "file_id", F.lit(".csv.gz"))
    )


def _split_into_chunks(text: Column) -> Column:
    """Split a string's bytes into an array of (`piece`, `is_last_piece`). An empty string yields one empty chunk."""

    def split_bytes(content: Column) -> Column:
        def get_chunk(start: Column) -> Column:
            is_last = F.length(content) - start < _CHUNK_BYTES
            return F.struct(
                F.substring(content, start, _CHUNK_BYTES).alias("piece"),
                is_last.alias("is_last_piece"),
            )

        return F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(_CHUNK_BYTES)
            ),
            get_chunk,
        )

    # Bind the bytes to a lambda argument so they are copied once. A column reference would copy them for every chunk.
    return F.flatten(F.transform(F.array(text.cast("binary")), split_bytes))


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write chunks and yield one row per completed file. With no shuffle, a file's chunks stay contiguous and ordered."""
    filesystem, directory = arrow_location(uri)
    staged_file = None
    for batch in batches:
        lengths = []
        last_chunk_mask = batch["is_last_piece"]
        for file_id, chunk, is_last in zip(
            batch["file_id"].to_pylist(), batch["piece"], last_chunk_mask.to_pylist()
        ):
            staged_file = staged_file or _StagedGzipFile(
                filesystem, directory, f"{file_id}.csv.gz"
            )
            staged_file.append(chunk.as_py())
            if is_last:
                lengths.append(staged_file.finish())
                staged_file = None
        completed_files = batch.drop_columns(["piece", "is_last_piece"]).filter(
            last_chunk_mask
        )
        yield completed_files.append_column("length", pa.array(lengths, pa.int64()))


class _StagedGzipFile:
    """A gzip file written incrementally to a hidden staging path. Writes are skipped if the target already exists."""

    def __init__(self, filesystem: fs.FileSystem, directory: str, name: str):
        self.files = filesystem
        self.target = f"{directory}/{name}"
        self.hidden = f"{directory}/.{uuid.uuid4().hex}"
        self.stream = (
            None
            if filesystem.get_file_info(self.target).is_file
            else filesystem.open_output_stream(self.hidden)
        )
        self.compressor = zlib.compressobj(level=1, wbits=_GZIP_WBITS)

    def append(self, chunk: bytes) -> None:
        if self.stream:
            self.stream.write(self.compressor.compress(chunk))

    def finish(self) -> int:
        """Move the staged file to its target path and return its size in bytes."""
        if self.stream:
            with self.stream:
                self.stream.write(self.compressor.flush())
            self.files.move(self.hidden, self.target)
        return self.files.get_file_info(self.target).size
