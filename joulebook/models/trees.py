"""Fitted Spark ML tree ensembles, stored as a flat array of nodes.

This format uses a fraction of the memory of Spark ML's objects and loads quickly. Ensembles can be
truncated or pruned at prediction time, so a single fit covers a whole hyperparameter grid.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from joulebook.models.cuts import MAX_SWEEP_DEPTH, take_unchecked, sweep_top_levels
from joulebook.models.layout import Layout
from joulebook.sources.folders import new_scratch_path, scratch_scope

# A row takes the ``high`` branch if its numeric feature exceeds the threshold or its indicator is set. Child indices
# are relative to the tree's root; leaves have no children. ``reduction`` is the split's decrease in squared error.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("low", "i4"),
        ("high", "i4"),
        ("value", "f8"),
        ("rows", "f4"),
        ("reduction", "f4"),
    ]
)

_SPLIT_CACHE_SIZE = 1024
_INDICATOR_GOES_LEFT = (
    "split.numCategories > 0 AND array_contains(split.leftCategoriesOrThreshold, 1D)"
)
_SAVED_NODE_EXPRS = (
    "split.featureIndex AS feature",
    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    f"if({_INDICATOR_GOES_LEFT}, rightChild, leftChild) AS low",
    f"if({_INDICATOR_GOES_LEFT}, leftChild, rightChild) AS high",
    "prediction AS value",
    "rawCount AS rows",
    "if(leftChild > 0, gain * impurityStats[0], 0D) AS reduction",
)


class PredictionSpec(NamedTuple):
    """A weighted sum of the first ``len(weights)`` trees, each pruned by ``max_depth`` and ``min_split``."""

    weights: Sequence[float]
    max_depth: int
    min_split: int = 2


@dataclass(frozen=True, eq=False)
class Trees:
    """The concatenated nodes of an ensemble and the index of each tree's root."""

    nodes: np.ndarray
    roots: np.ndarray

    @classmethod
    def joined(cls, ensembles: Sequence[Self]) -> Self:
        """Concatenate several ensembles, preserving tree order."""
        offsets = np.cumsum([0, *(len(ensemble.nodes) for ensemble in ensembles)])
        roots = [
            offset + ensemble.roots for offset, ensemble in zip(offsets, ensembles)
        ]
        return cls(
            np.concatenate([ensemble.nodes for ensemble in ensembles]),
            np.concatenate(roots),
        )

    def predict(
        self,
        packed_features: np.ndarray,
        layout: Layout,
        specs: Sequence[PredictionSpec],
    ) -> np.ndarray:
        """Score rows of the ``features`` column, returning one column of predictions per spec."""
        feature_to_column = np.array(layout.entries)
        columns = np.ascontiguousarray(packed_features.T)

        @lru_cache(_SPLIT_CACHE_SIZE)
        def evaluate_split(feature: int, threshold: float) -> np.ndarray:
            column = columns[feature_to_column[feature]]
            indicator_id = feature - layout.n_numbers
            return column > threshold if indicator_id < 0 else column == indicator_id

        predictions = np.zeros((len(specs), len(packed_features)))
        for i, tree in enumerate(np.split(self.nodes, self.roots[1:])):
            cache = {}
            for prediction, (weights, *limits) in zip(predictions, specs, strict=True):
                if i < len(weights):
                    if (key := tuple(limits)) not in cache:
                        cache[key] = _predict_tree(
                            tree,
                            columns,
                            evaluate_split,
                            feature_to_column,
                            layout.n_numbers,
                            *limits,
                        )
                    prediction += weights[i] * cache[key]
        return predictions.T

    def error_reductions(self, n_features: int, min_split: int) -> np.ndarray:
        """Return the total reduction in squared error from the splits on each feature."""
        splits = self.nodes[(self.nodes["low"] > 0) & (self.nodes["rows"] >= min_split)]
        return np.bincount(splits["feature"], splits["reduction"], n_features)


def extract_trees(
    spark: SparkSession, model: RandomForestRegressionModel | GBTRegressionModel
) -> Trees:
    """Extract a Spark ML model's trees by saving it and reading back the Parquet node data."""
    with scratch_scope(spark):
        path = new_scratch_path(spark)
        model.write().session(spark).save(path)
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        table = nodes_df.selectExpr("treeID", "id", *_SAVED_NODE_EXPRS).toArrow()
    table, nodes = table.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ), np.empty(len(table), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = table[name].to_numpy()
    return Trees(nodes, np.flatnonzero(table["id"].to_numpy() == 0))


def _predict_tree(
    tree: np.ndarray,
    columns: np.ndarray,
    evaluate_split: Callable[[int, float], np.ndarray],
    feature_to_column: np.ndarray,
    n_numeric: int,
    max_depth: int,
    min_split: int,
) -> np.ndarray:
    """Return each row's leaf value in the pruned tree, given packed features in column-major order."""
    features = tree["feature"]
    thresholds = tree["threshold"]
    n_rows = columns.shape[1]
    is_internal = (tree["low"] > 0) & (tree["rows"] >= min_split)
    # Leaves point to themselves, so further traversal steps are no-ops.
    children = np.where(
        is_internal, [tree["low"], tree["high"]], np.arange(len(tree))
    ).T.copy()
    frontier, positions = sweep_top_levels(
        children,
        lambda node: evaluate_split(features.item(node), thresholds.item(node)),
        n_rows,
        max_depth,
    )
    if max_depth <= MAX_SWEEP_DEPTH:
        return take_unchecked(tree["value"][frontier], positions)
    # At deeper levels, values in (lower, upper] take the high branch. An indicator's range covers a single ID.
    indicator_ids = features - n_numeric
    lower = np.where(indicator_ids < 0, thresholds, indicator_ids - 0.5)
    upper = np.where(indicator_ids < 0, np.inf, indicator_ids)
    node_ids = take_unchecked(frontier, positions)
    offsets = feature_to_column[features] * n_rows
    row_ids = np.arange(n_rows)
    for _ in range(MAX_SWEEP_DEPTH, max_depth):
        if not take_unchecked(is_internal, node_ids).any():
            break
        values = take_unchecked(columns, take_unchecked(offsets, node_ids) + row_ids)
        is_high = (values > take_unchecked(lower, node_ids)) & (
            values <= take_unchecked(upper, node_ids)
        )
        node_ids = take_unchecked(children, 2 * node_ids + is_high)
    return tree["value"][node_ids]
