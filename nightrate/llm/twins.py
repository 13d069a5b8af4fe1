"""Collapse equivalent shingle sets before a similarity join, without changing the resulting links.

A shingle unique to one set contributes to unions but never to intersections. Sets with the same shared shingles and
the same number of unique ones, such as pages that differ only in a serial number, therefore match the same sets. They
form an equivalence class ("twins") that needs only one representative. A set with too many unique shingles, such as a
page that shares only its template, cannot match any other set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.llm.frames import prepare_lookup
from nightrate.session import checkpoint_dataframe


class TwinClasses:
    """Equivalence classes of sets (`region`, `set_id`, `n_copies`, `shingles`) at similarity threshold `percent`."""

    def __init__(self, shingle_sets: DataFrame, percent: int):
        self.percent = percent
        counts = shingle_sets.select("set_id", "shingles").mapInArrow(
            _count_shingle_frequencies, "shingle bigint, set_id bigint, n bigint"
        )
        singletons = (
            counts.groupBy("shingle")
            .agg(F.sum("n").alias("n"), F.min("set_id").alias("set_id"))
            .filter("n = 1")
        )
        unique_shingles = F.coalesce("own", F.array())
        pruned_sets = (
            shingle_sets.join(
                singletons.groupBy("set_id").agg(
                    F.collect_list("shingle").alias("own")
                ),
                "set_id",
                "left",
            )
            .withColumns(
                {
                    "shingles": F.array_except("shingles", unique_shingles),
                    "n_own": F.size(unique_shingles),
                }
            )
            .filter(
                100 * F.size("shingles")
                >= percent * (F.size("shingles") + F.col("n_own"))
            )
        )
        digest = F.md5(F.struct("region", "n_own", "shingles").cast("string")).alias(
            "digest"
        )
        self.members = checkpoint_dataframe(
            pruned_sets.select(
                "region", "set_id", "n_copies", "shingles", "n_own", digest
            )
        )
        classes = self.members.groupBy("digest", "region", "n_own", "shingles")
        self.classes = checkpoint_dataframe(
            classes.agg(
                F.min("set_id").alias("root"), F.sum("n_copies").alias("n_in_class")
            )
        )

    def representatives(self) -> DataFrame:
        """Return one set per class, with its total `n_copies`, shared `shingles` and unique shingle count `n_own`."""
        return self.classes.selectExpr(
            "region", "root AS set_id", "n_in_class AS n_copies", "shingles", "n_own"
        )

    def with_their_links(self, links: DataFrame) -> DataFrame:
        """Expand representative links (`set_id`, `root`, `n_links`) to all members, and add links within each class."""
        members_match = 100 * F.size("shingles") >= self.percent * (
            F.size("shingles") + 2 * F.col("n_own")
        )
        outgoing_counts = links.groupBy(F.col("set_id").alias("root")).agg(
            F.sum("n_links").alias("n_outward")
        )
        classes = self.classes.select(
            "digest", "root", "n_in_class", members_match.alias("alike")
        )
        classes = prepare_lookup(classes.join(outgoing_counts, "root", "left"))
        n_links = F.expr(
            "if(set_id = root, 0, nvl(n_outward, 0)) + if(alike, n_in_class - n_copies, 0)"
        )
        member_links = self.members.join(classes, "digest").select(
            "set_id", "root", n_links.alias("n_links")
        )
        return links.unionByName(member_links.filter("n_links > 0"))


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate shingle counts per batch, keeping one `set_id` each, since similar sets share most shingles."""
    for batch in batches:
        shingles, first_indices, counts = np.unique(
            batch["shingles"].flatten().to_numpy(),
            return_index=True,
            return_counts=True,
        )
        set_ids = batch["set_id"].take(
            batch["shingles"].value_parent_indices().take(first_indices)
        )
        yield pa.record_batch({"shingle": shingles, "set_id": set_ids, "n": counts})
