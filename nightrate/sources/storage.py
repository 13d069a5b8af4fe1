"""Access the cluster's file system through Hadoop during planning and through Arrow inside tasks."""

import re
import uuid
from collections import defaultdict
from contextlib import closing
from datetime import datetime
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import SparkSession

# By default, a file stream silently skips files a week older than the newest, which can drop copied or downloaded ones.
UNLIMITED_FILE_AGE = "36500d"

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified URI, which resolves the same way on every node."""
    hadoop_fs, hadoop_path = _hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    hadoop_fs, hadoop_path = _hadoop_path(spark, path)
    return hadoop_fs.isDirectory(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    hadoop_fs, hadoop_path = _hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    hadoop_fs, hadoop_path = _hadoop_path(spark, path)
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file by writing to a temporary path and renaming it once complete."""
    hadoop_fs, hadoop_path = _hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(hadoop_fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if hadoop_fs.exists(hadoop_path) or not hadoop_fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}.")


class StoredFile(NamedTuple):
    """A file's fully qualified URI, size in bytes and modification time."""

    path: str
    length: int
    modified_at: datetime


def list_stored_files(spark: SparkSession, pattern: str) -> list[StoredFile]:
    """List files matching a path or glob pattern, and files directly inside matching directories.

    Hidden files and Spark's `_SUCCESS` markers are excluded unless the path names one explicitly.
    """
    hadoop_fs, hadoop_path = _hadoop_path(spark, pattern)
    matches = hadoop_fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"Nothing matches {pattern}.")
    names_by_parent = defaultdict(list)
    for status in matches:
        parent, _, name = status.getPath().toString().rpartition("/")
        names_by_parent[parent + "/"].append(name)

    stored_files = []
    for parent, names in names_by_parent.items():
        arrow_fs, directory = arrow_location(parent)
        for match in arrow_fs.get_file_info([directory + name for name in names]):
            for entry in (
                [match]
                if match.is_file
                else arrow_fs.get_file_info(fs.FileSelector(match.path))
            ):
                is_hidden = entry.base_name.startswith(
                    (".", "_SUCCESS")
                ) and not pattern.endswith(entry.base_name)
                if entry.is_file and not is_hidden:
                    stored_files.append(
                        StoredFile(
                            parent + entry.path.removeprefix(directory),
                            entry.size,
                            entry.mtime,
                        )
                    )
    return stored_files


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI (not percent-encoded) to an Arrow file system and path for use in tasks."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return arrow_fs, root.rstrip("/") + path
