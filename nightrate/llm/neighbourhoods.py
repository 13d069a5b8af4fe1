"""Signature-based blocking: partition sets into neighbourhoods so that similar sets are always in the same one."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrate.llm.components import connected_components
from nightrate.llm.shingles import signature_part_count, spare_signature_count
from nightrate.session import checkpoint_dataframe


def find_neighbourhoods(node_signatures: DataFrame) -> DataFrame:
    """Return the `region` of each `node` that may have a link, based on its `signatures`. Input nodes may repeat.

    Similar sets share at least one signature plus a number of spares, so they stay connected if every set drops that
    many of its most frequent signatures. Those come from boilerplate and would otherwise connect unrelated sets.
    """
    n_parts = signature_part_count(F.col("signature"))
    frequency_rank = F.row_number().over(
        Window.partitionBy("node", n_parts).orderBy(F.desc("n_holders"), "signature")
    )
    ranked = _with_signature_aggregate(
        _filter_shared_signatures(node_signatures), F.count("*").alias("n_holders")
    ).withColumn("place", frequency_rank)
    selective_signatures = ranked.filter(
        F.col("place") > spare_signature_count(n_parts)
    ).select("signature", "node")
    edges = _with_signature_aggregate(
        selective_signatures, F.min("node").alias("least")
    ).select("node", "least")
    return connected_components(edges).toDF("node", "region")


def _with_signature_aggregate(postings: DataFrame, aggregate: Column) -> DataFrame:
    """Add a per-signature aggregate. Both join sides are reshuffled so Spark can split skewed signatures."""
    postings = checkpoint_dataframe(postings)
    return postings.join(
        checkpoint_dataframe(postings.groupBy("signature").agg(aggregate)).hint(
            "merge"
        ),
        "signature",
    )


def _filter_shared_signatures(node_signatures: DataFrame) -> DataFrame:
    """Return (`signature`, `node`) rows for the few signatures shared by nodes. The rest are shuffled only once."""
    postings = node_signatures.mapInArrow(
        _salt_signatures, "signature bigint, node bigint, salt bigint"
    )
    window = Window.partitionBy("signature", "salt")
    is_shared = F.col("salt").isNotNull() | (
        F.min("node").over(window) < F.max("node").over(window)
    )
    return (
        postings.withColumn("shared", is_shared)
        .filter("shared")
        .select("signature", "node")
        .distinct()
    )


def _salt_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode signatures into (`signature`, `node`, `salt`) rows.

    Two nodes in a batch are enough to prove that a signature is shared, so any further rows are salted to avoid skew.
    """
    for batch in batches:
        unique_nodes, row_indices = np.unique(
            batch["node"].to_numpy(), return_index=True
        )
        signature_lists = batch["signatures"].take(row_indices)
        signatures = signature_lists.flatten().to_numpy()
        nodes = unique_nodes[signature_lists.value_parent_indices().to_numpy()]
        order = np.argsort(signatures)
        among_first_two = np.ones(len(order), bool)
        among_first_two[order[2:]] = signatures[order[2:]] != signatures[order[:-2]]
        salts = pa.array(nodes, mask=among_first_two)
        # Keep rows ordered by node for better shuffle compression.
        yield pa.record_batch({"signature": signatures, "node": nodes, "salt": salts})
