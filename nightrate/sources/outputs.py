"""Parquet output tables with atomic commits. Data files are never deleted.

Rows are written to new directories under `_data`, which plain Parquet readers skip, so they never mix old and new rows.
A commit is a small versioned file under `commits` that lists the table's current data directories. A failed rerun
therefore leaves the last committed version intact, and a micro-batch replayed after a restart is not written twice.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightrate.sources.storage import path_exists, read_text, write_text

log = logging.getLogger(__name__)


class Commit(NamedTuple):
    """The base directory from the last overwrite, if any, and each directory appended since with its batch count."""

    version: int = -1
    batch_id: int = -1
    base: Sequence[str] = ()
    added: Sequence[tuple[str, int]] = ()


class OutputTable:
    """A single-writer table. If a schema is provided, it reads as empty before the first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        fold_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold_after = fold_after

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._has_version(0)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.read_folders(self.current_folders())

    def current_folders(self) -> list[str]:
        """List the plain Parquet directories in the current version. A retention policy may expire all others."""
        base_dirs, appended_dirs = self.base_and_added_folders()
        return base_dirs + appended_dirs

    def base_and_added_folders(self) -> tuple[list[str], list[str]]:
        """Return the base directory from the last overwrite, if any, and the directories appended since."""
        head = self._head()
        return self._folders(head.base), self._folders(
            [dir_name for dir_name, _ in head.added]
        )

    def read_folders(self, data_dirs: Sequence[str]) -> DataFrame:
        """Read the given data directories of the table."""
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*data_dirs)
        if not data_dirs:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return self.spark.read.parquet(*data_dirs)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with `df`, unless this batch is already committed. Return the table's contents."""
        head = self._head()
        if not _is_replay(df, batch_id, head):
            dir_name = self._write(df)
            self._publish(head._replace(base=[dir_name], added=[]), batch_id)
            log.info(
                "The table %s is now the Parquet folder %s.",
                self.path,
                *self._folders([dir_name]),
            )
        return self.read()

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append `df` to the table, unless this batch is already committed.

        Whenever `fold_after` appended directories have the same batch count, they are compacted into one, with `fold`
        applied to their rows. The directory count and write amplification thus grow logarithmically with batch count.
        """
        head, threshold = self._head(), self.fold_after
        if _is_replay(df, batch_id, head):
            return
        added = [*head.added, (self._write(df), 1)]
        while len(added) >= threshold and added[-threshold][1] == added[-1][1]:
            dir_names, batch_counts = zip(*added[-threshold:])
            added[-threshold:] = [
                (
                    self._write(fold(self.read_folders(self._folders(dir_names)))),
                    sum(batch_counts),
                )
            ]
        self._publish(head._replace(added=added), batch_id)

    def _folders(self, dir_names: Sequence[str]) -> list[str]:
        return [f"{self.path}/_data/{dir_name}" for dir_name in dir_names]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _has_version(self, version: int) -> bool:
        return path_exists(self.spark, self._commit_path(version))

    def _head(self) -> Commit:
        """Find the latest commit by binary search. Versions are consecutive, so no directory listing is needed."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        n_commits = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self._has_version(version),
        )
        return (
            Commit(
                **json.loads(read_text(self.spark, self._commit_path(n_commits - 1)))
            )
            if n_commits
            else Commit()
        )

    def _write(self, df: DataFrame) -> str:
        self.schema, dir_name = df.schema, uuid.uuid4().hex
        df.write.parquet(*self._folders([dir_name]))
        return dir_name

    def _publish(self, pending_commit: Commit, batch_id: int | None) -> None:
        last_batch_id = pending_commit.batch_id if batch_id is None else batch_id
        commit = pending_commit._replace(
            version=pending_commit.version + 1, batch_id=last_batch_id
        )
        write_text(
            self.spark, self._commit_path(commit.version), json.dumps(commit._asdict())
        )


def _is_replay(df: DataFrame, batch_id: int | None, head: Commit) -> bool:
    """Return whether a batch is already committed. If so, consume it anyway, or the stream will not save its state."""
    if batch_id is None or batch_id > head.batch_id:
        return False
    df.write.format("noop").mode("append").save()
    return True
