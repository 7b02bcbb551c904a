"""Explain a fitted tree: how its predictions depend on one feature at a time, and what made up each of them."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.features import FEATURES, LABEL
from huddle.ml.tree import Node, tree_shape, with_leaf


class Box(NamedTuple):
    """A leaf: its prediction, and for each feature it depends on the open lower and closed upper bound."""

    prediction: float
    bounds: dict[str, tuple[float, float]]


def leaf_boxes(root: Node, features=FEATURES) -> list[Box]:
    """The leaves, each as the range of every feature that leads there."""
    def walk(node: Node, bounds: dict[str, tuple[float, float]]) -> list[Box]:
        if node.is_leaf:
            return [Box(node.prediction, bounds)]
        name = features[node.feature]
        low, high = bounds.get(name, (float("-inf"), float("inf")))
        return (walk(node.left, bounds | {name: (low, min(high, node.threshold))})
                + walk(node.right, bounds | {name: (max(low, node.threshold), high)}))

    return walk(root, {})


def _inside(value: Column, bounds: tuple[float, float]) -> Column:
    return (value > F.lit(bounds[0])) & (value <= F.lit(bounds[1])) if bounds[0] > float("-inf") else value <= F.lit(bounds[1])


def partial_dependence(model: PipelineModel, frame: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """(feature, value, rows, mean_label, mean_prediction) for every value that a feature has in ``frame``.

    ``mean_prediction`` is the mean over all rows of the prediction with this feature
    set to the value. A row then ends in a leaf if its other features lie in the leaf's
    ranges and the value does too. So one pass counts, for each leaf and feature, the rows whose
    other features fit. No row is scored again, and none is joined with values.
    """
    boxes = leaf_boxes(tree_shape(model), features)
    values = {f: F.col(f).cast("double") for f in features}
    conditions = {(k, f): [_inside(values[g], b) for g, b in box.bounds.items() if g != f]
                  for k, box in enumerate(boxes) for f in [None, *box.bounds]}       # None: a feature that the leaf ignores
    fitting = frame.agg(F.count("*").alias("all"), *(
        F.count(F.when(reduce(lambda a, b: a & b, c, F.lit(True)), 1)).alias(f"{k} {f}") for (k, f), c in conditions.items())).first()

    def mean_prediction(feature: str) -> Column:
        parts = []
        for k, box in enumerate(boxes):
            own = feature if feature in box.bounds else None
            share = F.lit(box.prediction * fitting[f"{k} {own}"] / max(fitting["all"], 1))
            parts.append(F.when(_inside(F.col("value"), box.bounds[own]), share).otherwise(0.0) if own else share)
        return reduce(lambda a, b: a + b, parts)

    cells = frame.select(F.col(label).alias("_label"), F.explode(F.array(*(
        F.struct(F.lit(f).alias("feature"), v.alias("value")) for f, v in values.items()))).alias("_cell"))
    counted = cells.groupBy("_cell.feature", "_cell.value").agg(F.count("*").alias("rows"), F.avg("_label").alias("mean_label"))
    chosen = reduce(lambda c, f: c.when(F.col("feature") == f, mean_prediction(f)), features[1:],
                    F.when(F.col("feature") == features[0], mean_prediction(features[0])))
    return counted.select("feature", "value", "rows", "mean_label", chosen.alias("mean_prediction"))


def contributions(model: PipelineModel, frame: DataFrame, features=FEATURES, label: str = LABEL) -> DataFrame:
    """``frame`` with ``base_value``, ``prediction`` and an ``<feature>_effect`` for each feature; these add up to the prediction.

    A node's value is the mean label of the rows that reach it. Each split on a row's way
    to its leaf changes the value, and the change belongs to the split's feature. All rows
    of a leaf share their way, so effects are worked out once for each leaf, from its count and sum.
    """
    placed = with_leaf(model, frame)
    held = {r["leaf"]: (r["n"], r["total"]) for r in placed.groupBy("leaf").agg(F.count("*").alias("n"), F.sum(label).alias("total")).collect()}

    def size(node: Node) -> tuple[int, float]:
        if node.is_leaf:
            return held.get(node.leaf_index, (0, 0))
        return tuple(map(sum, zip(size(node.left), size(node.right))))

    def value(node: Node) -> float:
        n, total = size(node)
        return total / n if n else node.prediction or 0.0

    def walk(node: Node, effects: list[float]) -> list[list[float]]:
        if node.is_leaf:
            return [[value(node), *effects]]
        return [leaf for child in (node.left, node.right) for leaf in walk(
            child, [e + (value(child) - value(node)) * (k == node.feature) for k, e in enumerate(effects)])]

    root = tree_shape(model)
    leaves = F.array(*(F.array(*map(F.lit, leaf)) for leaf in walk(root, [0.0] * len(features))))
    names = ["prediction", *(f"{f.lower()}_effect" for f in features)]
    kept = [c for c in frame.columns if c not in names]
    return (placed.withColumn("_leaf", F.get(leaves, F.col("leaf")))
            .select(*kept, F.lit(value(root)).alias("base_value"), *(F.get("_leaf", F.lit(k)).alias(n) for k, n in enumerate(names))))
