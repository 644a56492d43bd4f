"""Gradient-boosted trees: trained by Spark on binned features, then read out as plain splits."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A node is a leaf value or (feature, threshold, left, right); values up to the threshold go left.
Node = float | tuple[int, float, "Node", "Node"]
_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass
class BoostedTrees:
    """Weighted trees whose sum is half the log-odds of label 1."""

    trees: list[tuple[float, Node]]

    def flattened(self) -> tuple[np.ndarray, ...]:
        """Arrays over all nodes: feature, threshold, left, right, value; and each tree's root.

        Leaves point to themselves, so a walk of fixed length ends in the right leaf.
        """
        rows: list[list[float]] = []

        def add(node: Node, weight: float) -> int:
            at = len(rows)
            rows.append([0, math.inf, at, at, 0.0])
            if isinstance(node, tuple):
                feature, threshold, left, right = node
                rows[at][:4] = [feature, threshold, add(left, weight), add(right, weight)]
            else:
                rows[at][4] = weight * node
            return at

        roots = np.array([add(tree, weight) for weight, tree in self.trees], np.int64)
        feature, threshold, left, right, value = np.array(rows or [[0.0] * 5]).T
        return (feature.astype(np.int64), threshold, left.astype(np.int64),
                right.astype(np.int64), value, roots)

    def expression(self, features: list[Column]) -> Column:
        """The probability of label 1 as a column expression over the feature columns."""
        def walk(node: Node, weight: float) -> Column:
            if not isinstance(node, tuple):
                return F.lit(weight * node)
            feature, threshold, left, right = node
            return F.when(features[feature] <= threshold, walk(left, weight)).otherwise(
                walk(right, weight))

        margin = sum((walk(tree, weight) for weight, tree in self.trees), F.lit(0.0))
        return 1.0 / (1.0 + F.exp(-2.0 * margin))


def depth(node: Node) -> int:
    """Splits on the longest way from a node to a leaf."""
    return 1 + max(depth(node[2]), depth(node[3])) if isinstance(node, tuple) else 0


def flat_scores(features: np.ndarray, flat: tuple[np.ndarray, ...], steps: int) -> np.ndarray:
    """Probability of label 1 for each row of features, walking all trees at once."""
    feature, threshold, left, right, value, roots = flat
    node = np.broadcast_to(roots, (len(features), len(roots)))
    row = np.arange(len(features))[:, None]
    for _ in range(steps):
        node = np.where(features[row, feature[node]] <= threshold[node], left[node], right[node])
    return 1.0 / (1.0 + np.exp(-2.0 * value[node].sum(axis=1)))


def fit_boosted_trees(rows: DataFrame, features: list[str], label: str, rounds: int = 30,
                      tree_depth: int = 4) -> BoostedTrees:
    """Train on numeric columns; with one class or no rows, a constant at the (smoothed) share."""
    yes, count = rows.agg(F.sum(label), F.count(label)).first()
    yes = yes or 0
    if not yes or yes == count:
        return BoostedTrees([(1.0, 0.5 * math.log((yes + 0.5) / (count - yes + 0.5)))])
    table = VectorAssembler(inputCols=features, outputCol="_features").transform(
        rows.select(*features, F.col(label).cast("double").alias("_label")))
    model = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=rounds, seed=5,
                          maxDepth=tree_depth, maxBins=64, stepSize=0.2,
                          minInstancesPerNode=5).fit(table)
    return BoostedTrees([(float(weight), _read(tree.toDebugString))
                         for weight, tree in zip(model.treeWeights, model.trees)])


def _read(text: str) -> Node:
    """A tree from its printed form: a split, its left branch, ``Else``, its right branch."""
    lines = iter(line.strip() for line in text.splitlines()[1:] if line.strip())

    def node() -> Node:
        line = next(lines)
        if line.startswith("Predict:"):
            return float(line.split(":")[1])
        found = _SPLIT.match(line)
        left = node()
        next(lines)
        return int(found[1]), float(found[2]), left, node()

    return node()
