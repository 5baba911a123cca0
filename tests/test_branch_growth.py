"""Tests for the histogram sums used to select subtree splits, using synthetic data."""

import numpy as np

from joulebook.models import cuts, ensembles, large_forest
from joulebook.models.catalog import regressor
from tests.support import make_model_rows


def test_packed_weight_and_label_sums_do_not_overflow_for_largest_subtree():
    labels = np.full(
        large_forest.BRANCH_ROWS, large_forest.LABEL_QUANTIZATION_STEPS, np.int32
    )
    for sign in (1, -1):
        assert cuts.unpack_sums(cuts.pack_sums(1, sign * labels).sum()) == (
            len(labels),
            sign * labels.sum(),
        )


def test_subtrees_are_independent_of_node_batch_size(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "SMALL_FOREST_ROWS", 0)
    df = make_model_rows(spark, 600)
    forest = regressor("forest", n_trees=2, min_leaf=2)
    expected = sorted(forest.fit(df).forest.branches.collect())
    monkeypatch.setattr(large_forest, "CACHED_CELLS", 1)
    assert sorted(forest.fit(df).forest.branches.collect()) == expected
