"""Represent a fitted MLlib regression tree as a node table for reporting, pruning and prediction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.literals import double_sql
from nightrate.functions.missing import all_finite
from nightrate.functions.names import quoted
from nightrate.models.mllib import MllibModel

# A tree of up to 511 nodes is small enough to evaluate as a single SQL expression.
MAX_NODE_TABLE_DEPTH = 8


class Node(NamedTuple):
    """A tree node's row count, mean label and split. The split fields are None for leaves."""

    n_rows: int
    prediction: float
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None


@dataclass(frozen=True)
class TreeModel:
    """A regression tree keyed by node id. The root is 1; node i routes values <= threshold to 2i, others to 2i + 1."""

    features: Sequence[str]
    nodes: Mapping[int, Node]

    @classmethod
    def from_mllib(cls, model: MllibModel) -> "TreeModel":
        """Extract the nodes of a fitted `DecisionTreeRegressor`. They are only accessible through its JVM object."""
        nodes = {}

        def visit(node_id: int, java_node) -> Node:
            node = Node(
                round(java_node.impurityStats().count()), java_node.prediction()
            )
            if java_node.numDescendants():
                left = visit(2 * node_id, java_node.leftChild())
                right = visit(2 * node_id + 1, java_node.rightChild())
                # Variance reduction, in a form that does not require sums of squares.
                gain = (
                    left.n_rows
                    * right.n_rows
                    * ((left.prediction - right.prediction) / node.n_rows) ** 2
                )
                split = java_node.split()
                node = Node(
                    *node[:2],
                    model.features[split.featureIndex()],
                    split.threshold(),
                    gain,
                )
            nodes[node_id] = node
            return node

        visit(1, model.regressor._java_obj.rootNode())
        return cls(model.features, dict(sorted(nodes.items())))

    def pruned(self, min_gain: float, max_depth: int) -> "TreeModel":
        """Return a copy pruned to stricter limits. Splits are chosen greedily, so this is equivalent to refitting."""
        retained_nodes = {}
        for node_id, node in sorted(self.nodes.items()):
            parent = retained_nodes.get(node_id // 2)
            if node_id == 1 or (parent and parent.feature):
                keep_split = (
                    node.feature
                    and node.gain >= min_gain
                    and node_id.bit_length() <= max_depth
                )
                retained_nodes[node_id] = (
                    node if keep_split else Node(node.n_rows, node.prediction)
                )
        return TreeModel(self.features, retained_nodes)

    def importances(self) -> dict[str, tuple[int, float]]:
        """Return each feature's split count and its fraction of the total reduction in squared error."""
        error_reductions = {feature: [] for feature in self.features}
        for node in self.nodes.values():
            if node.feature:
                error_reductions[node.feature].append(node.n_rows * node.gain)
        total = sum(map(sum, error_reductions.values())) or 1.0
        return {
            feature: (len(reductions), sum(reductions) / total)
            for feature, reductions in error_reductions.items()
        }

    def coefficients(self) -> None:
        """Return None, since a tree has no coefficients."""
        return None

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null if any feature is not finite."""
        return df.withColumn(
            output, F.when(all_finite(*self.features), F.expr(self._expression(1)))
        )

    def _expression(self, node_id: int) -> str:
        node = self.nodes[node_id]
        if not node.feature:
            return double_sql(node.prediction)
        left = self._expression(2 * node_id)
        right = self._expression(2 * node_id + 1)
        return f"if({quoted(node.feature)} <= {double_sql(node.threshold)}, {left}, {right})"
