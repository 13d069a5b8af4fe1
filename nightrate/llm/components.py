"""Connected components of a graph stored as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrate.llm.frames import broadcast_if_small, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, the smallest reachable node id.

    Self-loops and duplicate edges are ignored. In each iteration, a node picks its smallest neighbour as its parent
    and is relinked to its grandparent, while all other edges are relinked to their endpoints' parents, until only star
    graphs remain. Path lengths halve per iteration. Parents are computed with partial aggregation, so no task has to
    collect a node's adjacency list.
    """
    edges = _materialize_edges(edges.toDF("one", "other"), F.col("one"), F.col("other"))
    while True:
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        parent = F.least("node", F.min("neighbour")).alias("parent")
        nodes = materialize(
            adjacency.groupBy("node").agg(parent, F.count("*").alias("degree"))
        )
        if not nodes.filter("parent < node AND degree > 1").count():
            return nodes.select("node", F.col("parent").alias("component"))
        parents = broadcast_if_small(nodes.select("node", "parent"))
        joined = edges.join(parents.toDF("high", "high_parent"), "high").join(
            parents.toDF("low", "low_parent"), "low"
        )
        edges = _materialize_edges(
            joined,
            F.expr("if(low = high_parent, high, high_parent)"),
            F.col("low_parent"),
        )


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(edges.filter("high > low").distinct())
