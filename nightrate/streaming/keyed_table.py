"""An output table that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.operators.ranking import latest_per_key
from nightrate.sources.outputs import OutputTable


class KeyedTable:
    """A merge-on-read table that resolves each key to the row with the highest `order_by` values.

    It consists of a base with one row per key, plus appended changes. A merge writes only its batch and periodically
    compacts earlier changes, without reading or rewriting the base. Only `compact` rewrites the base.
    """

    def __init__(self, table: OutputTable, key: Sequence[str], order_by: Sequence[str]):
        self.stored = table
        self.key = key
        self.order = order_by

    def read(self) -> DataFrame:
        """Return the latest row for each key.

        Only changed keys are deduplicated. While the change files are small, Spark broadcasts those keys and joins
        the base without a shuffle.
        """
        base_dirs, change_dirs = self.stored.base_and_added_folders()
        if not change_dirs:
            return self.stored.read_folders(base_dirs)
        changes_df = self.stored.read_folders(change_dirs)
        if not base_dirs:
            return self._latest(changes_df)
        base_df = self.stored.read_folders(base_dirs)
        changed_keys_df = changes_df.select(F.struct(*self.key).alias("changed_key"))
        join_condition = F.struct(*self.key) == F.col("changed_key")
        candidates_df = base_df.join(
            changed_keys_df, join_condition, "semi"
        ).unionByName(changes_df)
        return base_df.join(changed_keys_df, join_condition, "anti").unionByName(
            self._latest(candidates_df)
        )

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, unless this batch is already committed."""
        self.stored.append(changes_df, batch_id, fold=self._latest)

    def compact(self) -> None:
        """Rewrite the whole table as a new base. Call between batches when accumulated changes slow down reads."""
        self.stored.replace(self.read())

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self.order)
