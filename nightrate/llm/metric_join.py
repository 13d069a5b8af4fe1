"""Exact set similarity join using metric-space partitioning on Jaccard distance.

Pivots partition each region into Voronoi cells. A set's primary cell is that of its nearest pivot. By the triangle
inequality, it can be within `radius` of a member of another cell only if that cell's pivot is at most 2 * `radius`
farther away than its own, so it is replicated only to the lower-numbered cells that meet this bound. Two replicas are
never compared, so each pair is evaluated at most once. Oversized cells are partitioned recursively.

Each set is stored as its symmetric difference from the cell's centroid, the shingles found in most sets near the pivot.
This preserves all distances and reduces a near-duplicate to a few hashes. A cell that pivots cannot halve is a dense
cluster of near-duplicates. Its core is linked without comparisons, and only its boundary (non-core) sets are compared,
in tiles of bounded size.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.cores import build_core_links, with_cores
from nightrate.llm.frames import broadcast_if_small, materialize
from nightrate.llm.twins import TwinClasses
from nightrate.llm.words import pack_hash_arrays, lengths_to_offsets
from nightrate.session import checkpoint_dataframe, get_parallelism

# A set has `size` shingles, plus `n_own` shingles that are unique to it. Bit i of `guest_at` is set if the row was
# replicated into its cell at level i.
_SET_COLUMNS = ("set_id", "n_copies", "size", "n_own")
_MEMBER_COLUMNS = (*_SET_COLUMNS, "guest_at", "shingles")
_CELL_SCHEMA = (
    "region string, n_members bigint, set_id bigint, n_copies bigint, size int, n_own int, guest_at bigint, "
    "shingles array<bigint>, cell bigint"
)

# Sets far from every pivot would fall within every cell's replication margin. A virtual pivot at this distance from all
# sets preserves the triangle inequality and assigns these outliers to a separate cell instead.
_OUTER_DISTANCE = 0.5

_CHUNK_SETS = 48
_TILES_PER_SLOT = 4
_BLOCK_SHINGLES = 1 << 20


@dataclass(frozen=True)
class MetricJoin:
    """Links sets with a Jaccard similarity of at least `percent`. The other settings only affect performance."""

    percent: int
    max_pivots: int = 16
    leaf_sets: int = 128
    block_sets: int = 1024

    def links(self, sets: DataFrame, counted: bool = True) -> DataFrame:
        """Self-join the sets (`set_id`, `n_copies`, `shingles`) within each `region` without materializing the pairs.

        Returns one or more rows per linked `set_id`. Their `n_links` sum to the total copies of its matching sets, and
        the edges from `set_id` to `root` form the same connected components as the links. If `counted` is false, fewer
        pairs are compared, and a positive `n_links` only indicates that the set has links.
        """
        sized_sets = _with_region_sizes(
            checkpoint_dataframe(
                sets.withColumn("region", F.col("region").cast("string"))
            )
        )
        is_oversized = F.col("n_members") > self.leaf_sets
        equivalence_classes = TwinClasses(sized_sets.filter(is_oversized), self.percent)
        small_regions = sized_sets.filter(~is_oversized).select(
            "region", "set_id", "n_copies", "shingles", F.lit(0).alias("n_own")
        )
        members = small_regions.unionByName(equivalence_classes.representatives())
        initial_members = members.withColumns(
            {"size": F.size("shingles"), "guest_at": F.lit(0).cast("bigint")}
        )
        cells = self._leaf_cells(_with_region_sizes(initial_members))
        dense_cells = with_cores(cells.filter(is_oversized), self.percent, counted)
        tile_links = self._join_tiles(
            dense_cells.unionByName(
                cells.filter(~is_oversized), allowMissingColumns=True
            )
        )
        return equivalence_classes.with_their_links(
            checkpoint_dataframe(tile_links.union(build_core_links(dense_cells)))
        )

    def _leaf_cells(self, regions: DataFrame, level: int = 0) -> DataFrame:
        cells = _with_region_sizes(checkpoint_dataframe(self._cut(regions, level)))
        should_split = (F.col("n_members") > self.leaf_sets) & (
            2 * F.col("n_members") <= F.col("n_in_parent")
        )
        large_cells = cells.filter(should_split).drop("n_in_parent")
        return (
            cells.filter(~should_split).unionByName(
                self._leaf_cells(large_cells, level + 1)
            )
            if large_cells.count()
            else cells
        )

    def _cut(self, members: DataFrame, level: int) -> DataFrame:
        """Partition each region into cells, sampling pivots by hash and replicating them to each chunk of members."""

        def assign_cells(chunk: pa.Table) -> pa.Table:
            return self._place(level, chunk)

        sample_hash = F.xxhash64("set_id", F.lit(level))
        n_pivots = F.least(F.floor(F.sqrt("n_members")), F.lit(self.max_pivots))
        members = members.withColumn(
            "n_chunks", _count_chunks(F.col("n_members"), F.col("volume"), _CHUNK_SETS)
        )
        sampled = members.groupBy("region", F.pmod(sample_hash, n_pivots)).agg(
            F.min_by(F.struct("*"), sample_hash).alias("pivot")
        )
        pivots = sampled.select("pivot.*").withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
        )
        chunks = members.withColumn("chunk", F.pmod(F.xxhash64("set_id"), "n_chunks"))
        combined = pivots.withColumn("is_pivot", F.lit(True)).unionByName(
            chunks.withColumn("is_pivot", F.lit(False))
        )
        assignments = combined.groupBy("region", "chunk").applyInArrow(
            assign_cells, _CELL_SCHEMA
        )
        cell_path = F.concat_ws("/", "region", "cell")
        return assignments.select(
            cell_path.alias("region"),
            F.col("n_members").alias("n_in_parent"),
            *_MEMBER_COLUMNS,
        )

    def _place(self, level: int, chunk: pa.Table) -> pa.Table:
        """Assign each member to its primary cell and replicate it to lower-numbered cells within the margin."""
        margin = 2 * (100 - self.percent) / 100 + 1e-9
        pivots, centroids = _select_pivots(
            chunk.filter(pc.field("is_pivot")).sort_by("set_id"), margin
        )
        members = chunk.filter(~pc.field("is_pivot"))
        distances = np.column_stack(
            [
                _jaccard_distances(members, pivots),
                np.full(len(members), _OUTER_DISTANCE),
            ]
        )
        primary_cells = distances.argmin(axis=1)
        within_margin = distances <= distances.min(axis=1, keepdims=True) + margin
        rows, cells = np.nonzero(
            within_margin & (np.arange(len(pivots) + 1) <= primary_cells[:, None])
        )

        member_sets, centroids = _sets(members), [*centroids, np.empty(0, np.int64)]
        differences = [
            np.setxor1d(member_sets[row], centroids[cell], assume_unique=True)
            for row, cell in zip(rows, cells)
        ]
        replica_mask = (
            members["guest_at"].to_numpy()[rows]
            | (cells != primary_cells[rows]).astype(np.int64) << level
        )
        passthrough_columns = {
            name: members[name].take(rows)
            for name in ("region", "n_members", *_SET_COLUMNS)
        }
        return pa.table(
            passthrough_columns
            | {
                "guest_at": replica_mask,
                "shingles": pack_hash_arrays(differences),
                "cell": cells,
            }
        )

    def _join_tiles(self, cells: DataFrame) -> DataFrame:
        """Hash each cell's boundary and core sets into blocks, then join each boundary block with every block."""

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_tile(self.percent, tile)

        def count_blocks(n_sets: Column, n_shingles: Column) -> Column:
            blocks_for_parallelism = F.lit(
                isqrt(2 * _TILES_PER_SLOT * get_parallelism(cells.sparkSession))
            )
            min_blocks = _count_chunks(n_sets, n_shingles, self.block_sets)
            return F.greatest(
                min_blocks,
                F.least(
                    _count_chunks(n_sets, n_shingles, _CHUNK_SETS),
                    blocks_for_parallelism,
                ),
            )

        n_core = F.zeroifnull("n_core")
        n_core_shingles = F.zeroifnull("core_volume")
        n_boundary_blocks = count_blocks(
            F.col("n_members") - n_core, F.col("volume") - n_core_shingles
        )
        n_core_blocks = count_blocks(n_core, n_core_shingles)
        in_core = F.col("in_core")
        set_hash = F.xxhash64("set_id")
        block = F.when(
            in_core, n_boundary_blocks + F.pmod(set_hash, n_core_blocks)
        ).otherwise(F.pmod(set_hash, n_boundary_blocks))
        n_partners = F.when(in_core, n_boundary_blocks).otherwise(
            n_boundary_blocks + n_core_blocks
        )
        replicated = cells.filter(
            F.col("n_members") > F.greatest(n_core, F.lit(1))
        ).select(
            "region",
            *_MEMBER_COLUMNS,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
        tiles = replicated.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        return tiles.groupBy("region", "low", "high").applyInArrow(
            join_tile, "set_id bigint, root bigint, n_links bigint"
        )


def _with_region_sizes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("region").agg(
        F.count("*").alias("n_members"), F.sum(F.size("shingles")).alias("volume")
    )
    return members.join(broadcast_if_small(materialize(sizes)), "region")


def _count_chunks(n_sets: Column, n_shingles: Column, sets_per_chunk: int) -> Column:
    """Return the number of chunks needed to bound both the sets and the shingles per chunk."""
    return F.greatest(
        F.ceil(n_sets / sets_per_chunk), F.ceil(n_shingles / _BLOCK_SHINGLES)
    )


def _select_pivots(
    candidates: pa.Table, margin: float
) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the pivots, most central first, and the centroids of their cells.

    A candidate within `margin` of a selected pivot is too close to separate any sets. It is skipped, but still
    contributes to that pivot's centroid.
    """
    sets = _sets(candidates)
    if len(candidates) == 1:
        return candidates, sets
    distances = _jaccard_distances(candidates, candidates)
    is_near = (distances <= margin) | np.eye(len(candidates), dtype=bool)
    selected = []
    for pivot in np.argsort(distances.sum(axis=1), kind="stable"):
        if not is_near[pivot, selected].any():
            selected.append(pivot)
    return candidates.take(selected), [
        _majority_shingles([sets[i] for i in np.flatnonzero(is_near[pivot])])
        for pivot in selected
    ]


def _majority_shingles(sets: list[np.ndarray]) -> np.ndarray:
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[2 * counts > len(sets)]


def _join_tile(percent: int, tile: pa.Table) -> pa.Table:
    ids, n_copies, replica_mask, block = (
        tile[name].to_numpy() for name in ("set_id", "n_copies", "guest_at", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    intersection_sizes, union_sizes = _intersections_and_unions(
        tile.take(left), tile.take(right)
    )
    is_linked = (100 * intersection_sizes >= percent * union_sizes) & (
        replica_mask[left, None] & replica_mask[right] == 0
    )
    rows, columns = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])

    n_links = np.bincount(src, n_copies[dst], len(ids)).astype(np.int64)
    roots = np.arange(len(ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table({"set_id": ids, "root": min_ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _sets(table: pa.Table) -> list[np.ndarray]:
    hashes, lengths = _flatten_shingles(table)
    return np.split(hashes, np.cumsum(lengths))[:-1]


def _flatten_shingles(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(table["shingles"]).to_numpy(),
        pc.list_value_length(table["shingles"]).to_numpy(),
    )


def _jaccard_distances(left: pa.Table, right: pa.Table) -> np.ndarray:
    intersection_sizes, union_sizes = _intersections_and_unions(left, right)
    return 1 - intersection_sizes / union_sizes


def _intersections_and_unions(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of the original sets in two tables.

    Both are derived from the set sizes and the symmetric differences from a common centroid.
    """
    hashes, lengths = _flatten_shingles(right)
    order = np.argsort(hashes)
    hashes = hashes[order]
    right_rows = np.repeat(np.arange(len(right)), lengths)[order]

    differences = np.empty((len(left), len(right)), np.int64)
    for row, shingles in enumerate(_sets(left)):
        starts = np.searchsorted(hashes, shingles)
        n_matches = np.searchsorted(hashes, shingles, "right") - starts
        positions = np.repeat(
            starts - lengths_to_offsets(n_matches)[:-1], n_matches
        ) + np.arange(n_matches.sum())
        differences[row] = (
            len(shingles)
            + lengths
            - 2 * np.bincount(right_rows[positions], minlength=len(right))
        )
    sizes, n_exclusive = (
        left[name].to_numpy()[:, None] + right[name].to_numpy()
        for name in ("size", "n_own")
    )
    return (sizes - differences) // 2, (sizes + differences) // 2 + n_exclusive
