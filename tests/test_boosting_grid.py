"""Tests for fitting a boosting hyperparameter grid on synthetic data."""

import numpy as np

from joulebook.models import catalog, ensembles
from tests.support import make_model_rows


def test_large_grid_shares_data_passes_and_matches_individual_fits(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "SMALL_BOOSTER_JOBS", 0)
    grid = catalog.ParamGrid(
        "robust",
        {"max_depth": (2, 3, 4), "learning_rate": (0.1, 0.5), "n_trees": (2, 5)},
    )
    df = make_model_rows(spark, 1_000)
    candidates = catalog.candidates("boosting", grid)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "grid")
    try:
        models = ensembles.BoostedTrees.fit_all(candidates, df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 4 * 5 <= len(sc.statusTracker().getJobIdsForGroup("grid")) < 2 * 4 * 5
    for index in (0, 7, 9):
        expected_nodes = candidates[index].fit(df).trees.nodes
        assert np.array_equal(
            models[index].trees.nodes[: len(expected_nodes)], expected_nodes
        )
