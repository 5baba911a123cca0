"""Tests for optimizations that reduce the per-row cost of boosting, using synthetic data."""

import numpy as np
import pytest

from joulebook.models import boosting, ensembles
from joulebook.models.bundles import FeatureBundles, predict_leaf_values
from joulebook.models.catalog import regressor
from joulebook.models.cuts import LEAF, NODE_DTYPE, FeatureBins, histograms
from joulebook.operators.staging import short_methods
from tests.support import make_model_rows


@pytest.fixture(params=[(3, 0), (3, 12), (400, 8), (70_000, 12)])
def binned(request):
    (n_categories, max_bits), sizes = request.param, [63, 0, 1, 1, 20, 7, 0]
    bins = FeatureBins(
        [np.arange(float(size)) for size in sizes],
        [*range(7)] + [7] * n_categories + [8] * 2,
    )
    features = np.random.default_rng(0).integers(
        -1, [*np.add(sizes, 2), n_categories, 2], (5_000, 9)
    )
    features[:, 8] += n_categories * (features[:, 8] >= 0)
    bundles = FeatureBundles(bins, max_bits)
    codes = bins.encode(features.astype(float))
    return bins, codes, bundles, bundles.pack(codes).T


def test_bundled_histograms_match_per_feature_histograms(binned):
    (bins, codes, bundles, columns), row_indices = binned, np.arange(0, 5_000, 2)
    values = row_indices**2 - 10**6
    nodes = row_indices % 3
    expected = histograms(
        codes[row_indices].T, bins.starts, values, nodes, (3, bins.table.shape[1])
    )
    assert np.array_equal(
        bundles.histograms(columns, row_indices, values, nodes, 3), expected
    )


@pytest.mark.parametrize("n_cuts", [0, 1, 20, 31, 200])
def test_bundling_preserves_leaf_assignments(binned, n_cuts):
    (bins, codes, bundles, columns), tree = binned, np.zeros(2 * n_cuts + 1, NODE_DTYPE)
    tree["cut"][:n_cuts], tree["cut"][n_cuts:] = (
        np.random.default_rng(1).integers(105, size=n_cuts),
        LEAF,
    )
    leaf_ids = predict_leaf_values(
        np.arange(len(tree)),
        bundles.signposts(bins, tree),
        n_cuts.bit_length(),
        columns,
    )
    assert np.array_equal(leaf_ids, bins.leaves(bins.signposts(tree), codes))


def test_bundling_aggregates_fewer_columns_and_yields_identical_trees(
    spark, monkeypatch
):
    column_counts, grow = [], boosting._grow

    def grow_spy(blocks, *args):
        column_counts.append(len(blocks.first()[0]))
        return grow(blocks, *args)

    monkeypatch.setattr(ensembles, "SMALL_BOOSTER_ROWS", 0)
    monkeypatch.setattr(boosting, "_grow", grow_spy)
    df = make_model_rows(spark, 40_000)
    booster = regressor("boosted_trees", n_trees=2, max_depth=3)
    bundled_model = booster.fit(df)
    monkeypatch.setattr(boosting, "BUNDLE_BITS", 0)
    assert np.array_equal(booster.fit(df).trees.nodes, bundled_model.trees.nodes)
    assert column_counts == [2, 2, 5, 5]


def test_codegen_method_limit_is_restored_after_error(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(config_key, 60_000)
    with pytest.raises(RuntimeError, match="8000"), short_methods(session):
        raise RuntimeError(session.conf.get(config_key))
    assert session.conf.get(config_key) == "60000"
