"""Gradient-boosted trees that MLlib fits and a built-in expression evaluates, also on the elements of an array."""

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.arrays import nested_literal, let

_NODES_SCHEMA = (
    "array<struct<feature: int, cut: double, low: int, high: int, value: double>>"
)
_SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostedTrees:
    """The nodes of all trees in one list. A leaf leads to itself and holds its weighted value."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    def probability(self, features: Column) -> Column:
        """The probability of the positive label for an array of numbers."""
        nodes = nested_literal(self.nodes, _NODES_SCHEMA)

        def margin(values: Column) -> Column:
            def descend(at: Column, _: Column) -> Column:
                node = nodes[at]
                return F.when(
                    values[node["feature"]] <= node["cut"], node["low"]
                ).otherwise(node["high"])

            def add_tree(total: Column, root: Column) -> Column:
                return (
                    total
                    + nodes[
                        F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
                    ]["value"]
                )

            return F.aggregate(
                nested_literal(self.roots, "array<int>"), F.lit(0.0), add_tree
            )

        return 1 / (1 + F.exp(-2 * let(features, margin)))


def _parse_subtree(described, weight: float, nodes: list[dict]) -> int:
    """Append the nodes that come next in a tree's pre-order description, and return the place of their root."""
    feature, cut, value = next(described)
    at = len(nodes)
    nodes.append(
        {
            "feature": int(feature or 0),
            "cut": float(cut or 0),
            "low": at,
            "high": at,
            "value": 0.0,
        }
    )
    if value:
        nodes[at]["value"] = weight * float(value)
    else:
        nodes[at]["low"] = _parse_subtree(described, weight, nodes)
        nodes[at]["high"] = _parse_subtree(described, weight, nodes)
    return at


def parse_trees(model: GBTClassificationModel) -> BoostedTrees:
    """MLlib's trees as plain nodes. Python can see their splits only in their descriptions."""
    nodes: list[dict] = []
    roots = [
        _parse_subtree(iter(_SPLIT_OR_LEAF.findall(tree.toDebugString)), weight, nodes)
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    ]
    return BoostedTrees(nodes, roots, model.getMaxDepth())


def fit_boosted_trees(
    examples: DataFrame, trees: int, depth: int, seed: int = 0
) -> BoostedTrees:
    """Fit on an array of ``features`` and a boolean ``label``. No examples count as only negative ones."""
    if examples.isEmpty():
        return BoostedTrees(
            [{"feature": 0, "cut": 0.0, "low": 0, "high": 0, "value": -1.0}], [0], 0
        )
    rows = examples.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    boosting = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=5, seed=seed
    )
    return parse_trees(boosting.fit(rows))
