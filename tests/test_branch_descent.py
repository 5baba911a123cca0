"""Tests for traversing a synthetic subtree with synthetic rows."""

import numpy as np
import pytest

from joulebook.models.cuts import LEAF, NODE_DTYPE, FeatureBins


@pytest.mark.parametrize("n_labels", [3, 255, 400])
def test_traversal_routes_every_row_to_expected_leaf(n_labels):
    rng = np.random.default_rng(0)
    bins = FeatureBins([np.arange(20.0)] * 2, [0, 1] + [2] * n_labels)
    codes = bins.encode(rng.integers(-1, [22, 22, n_labels], (5_000, 3)).astype(float))
    tree = np.zeros(3_001, NODE_DTYPE)
    tree["cut"][:1_500], tree["cut"][1_500:] = (
        rng.integers(bins.table.shape[1], size=1_500),
        LEAF,
    )
    leaf_ids = bins.leaves(bins.signposts(tree), codes)
    for node, row_indices in bins.rows_by_leaf(
        tree, codes, np.arange(len(codes))
    ).items():
        assert set(leaf_ids[row_indices]) == {node}
