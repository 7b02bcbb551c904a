"""Train, save, load and describe the win-probability regression tree.

The model is MLlib's two-stage pipeline (VectorAssembler, then
DecisionTreeRegressor on the 0/1 win label), so a prediction is the share
of wins among the training rows of a leaf. Training runs on the executors;
only the fitted tree (at most 2^depth leaves) reaches the Spark driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.functions.features import FEATURES, LABEL

DEFAULT_DEPTH = 4
DEFAULT_SEED = 42
DEFAULT_BINS = 32


def win_tree_pipeline(depth: int = DEFAULT_DEPTH, seed: int = DEFAULT_SEED,
                      max_bins: int = DEFAULT_BINS, features=FEATURES, label: str = LABEL,
                      leaf_col: str | None = None) -> Pipeline:
    """Assembler plus regression tree; only the depth differs from MLlib's defaults."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeRegressor(labelCol=label, featuresCol="features", maxDepth=depth,
                                 maxBins=max_bins, seed=seed)
    if leaf_col:
        tree.setLeafCol(leaf_col)
    return Pipeline(stages=[assembler, tree])


def fit_win_tree(frame: DataFrame, depth: int = DEFAULT_DEPTH, seed: int = DEFAULT_SEED,
                 max_bins: int = DEFAULT_BINS, features=FEATURES, label: str = LABEL) -> PipelineModel:
    return win_tree_pipeline(depth, seed, max_bins, features, label).fit(frame)


def tree_stage(model: PipelineModel):
    return model.stages[-1]


def save_model(model: PipelineModel, path: str) -> None:
    """Store the model by path, replacing whatever model was there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def with_leaf(model: PipelineModel, frame: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Score ``frame`` and add the index (0 = leftmost) of the leaf each row reaches."""
    tree = tree_stage(model).copy()
    tree.setLeafCol(leaf_col)
    assembled = model.stages[0].transform(frame)
    return tree.transform(assembled).withColumn(leaf_col, F.col(leaf_col).cast("int"))


def leaf_count(model: PipelineModel) -> int:
    return (tree_stage(model).numNodes + 1) // 2


def importance_table(spark: SparkSession, model: PipelineModel, features=FEATURES) -> DataFrame:
    """(Feature, Importance): normalised variance gain of each feature, unused ones 0."""
    values = tree_stage(model).featureImportances.toArray()
    rows = [(name, float(v)) for name, v in zip(features, values)]
    return spark.createDataFrame(rows, "Feature string, Importance double")


# ---------------------------------------------------------------- tree shape

@dataclass
class Node:
    """One node of a fitted tree; leaves have no feature."""

    feature: int | None = None
    threshold: float | None = None
    prediction: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None
    leaf_index: int | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


_SPLIT = re.compile(r"^\s*If \(feature (\d+) <= ([^)]+)\)\s*$")
_ELSE = re.compile(r"^\s*Else \(feature (\d+) > ([^)]+)\)\s*$")
_PREDICT = re.compile(r"^\s*Predict: (.+)$")


def tree_shape(model: PipelineModel) -> Node:
    """The fitted tree as nodes, from MLlib's printed description.

    Leaves get ``leaf_index`` in left-to-right order, the numbering MLlib
    uses for its leaf column. Only continuous splits occur here.
    """
    lines = [ln for ln in tree_stage(model).toDebugString.splitlines()[1:] if ln.strip()]
    pos = 0
    counter = [0]

    def parse() -> Node:
        nonlocal pos
        line = lines[pos]
        pos += 1
        m = _PREDICT.match(line)
        if m:
            node = Node(prediction=float(m.group(1)), leaf_index=counter[0])
            counter[0] += 1
            return node
        m = _SPLIT.match(line)
        if not m:
            raise ValueError(f"unexpected tree line: {line!r}")
        node = Node(feature=int(m.group(1)), threshold=float(m.group(2)))
        node.left = parse()
        if not _ELSE.match(lines[pos]):
            raise ValueError(f"unexpected tree line: {lines[pos]!r}")
        pos += 1
        node.right = parse()
        return node

    return parse()


def leaf_rules(root: Node, features=FEATURES) -> list[tuple[int, str, float, int]]:
    """(leaf index, rule, prediction, depth) for every leaf, left to right."""
    out = []

    def walk(node: Node, conds: list[str]):
        if node.is_leaf:
            out.append((node.leaf_index, " AND ".join(conds), node.prediction, len(conds)))
            return
        name = features[node.feature]
        walk(node.left, conds + [f"{name} <= {node.threshold!r}"])
        walk(node.right, conds + [f"{name} > {node.threshold!r}"])

    walk(root, [])
    return out
