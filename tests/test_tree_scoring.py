"""Tests for scoring synthetic rows with a hand-built decision tree."""

import tracemalloc

import numpy as np

from joulebook.models.layout import Layout
from joulebook.models.trees import NODE_DTYPE, PredictionSpec, Trees


def test_tree_traversal_does_not_copy_nodes_per_row():
    split_nodes = [
        (0, 0.5, 1, 2, 0, 9, 0),
        (1, 0, 3, 4, 0, 9, 0),
        (2, 0, 5, 6, 0, 9, 0),
    ]
    trees = Trees(
        np.array(
            split_nodes + [(-1, 0, -1, -1, value, 1, 0) for value in range(4)],
            NODE_DTYPE,
        ),
        np.zeros(1, int),
    )
    packed_features = np.tile(
        [
            (numeric_value, slot)
            for numeric_value in (0.5, 0.6)
            for slot in (-1, 0, 1, 2)
        ],
        (10_000, 1),
    )
    tracemalloc.start()
    try:
        predictions = trees.predict(
            packed_features, Layout([*"xabc"], [*"xuuu"], 1), [PredictionSpec([1.0], 5)]
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert predictions.ravel().tolist() == [0, 1, 0, 0, 2, 2, 3, 2] * 10_000
    assert peak_bytes < 2 * NODE_DTYPE.itemsize * len(packed_features)
