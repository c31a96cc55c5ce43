"""Train random forests with Spark ML and compile them to a single SQL expression for inference."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def train_forest(df: DataFrame, num_trees: int, max_depth: int) -> str:
    """Train a forest on a binary `label` and return SQL for the fraction of trees that predict 1.

    All other columns are features, which the expression reads from a struct named `f`.
    """
    feature_cols = df.drop("label").columns
    training_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(df)
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
    ).fit(training_df)
    tree_exprs = [
        _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_cols)
        for tree in model.trees
    ]
    return f"({' + '.join(tree_exprs)}) / {num_trees}"


def _subtree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the next subtree in a tree's debug string to SQL.

    A subtree is either a prediction, or an `If` line and an `Else` line that are each followed by a subtree.
    """
    line = next(lines).strip()
    if not (split := _SPLIT.fullmatch(line)):
        return str(int(float(line.removeprefix("Predict: "))))
    left_sql = _subtree_to_sql(lines, feature_cols)
    next(lines)
    return f"if(f.{feature_cols[int(split[1])]} <= {split[2]}D, {left_sql}, {_subtree_to_sql(lines, feature_cols)})"
