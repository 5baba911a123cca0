"""Tests for gradient boosting on cached blocks, using synthetic data and a lowered size threshold."""

import numpy as np
import pytest

from joulebook.models import boosting, ensembles
from joulebook.models.catalog import regressor
from joulebook.models.layout import get_layout
from tests.support import make_model_rows

N_ROWS = 2_000


@pytest.fixture(autouse=True)
def every_booster_is_large(monkeypatch):
    monkeypatch.setattr(ensembles, "SMALL_BOOSTER_ROWS", 0)


@pytest.fixture(scope="module")
def rows(spark):
    return make_model_rows(spark, N_ROWS, levels=500)


def predicted(model, df):
    return [
        row.predicted_log for row in model.transform(df).sort("report_id").collect()
    ]


def test_boosting_matches_spark_ml_without_subsampling(rows, monkeypatch):
    booster = regressor(
        "boosting", n_trees=5, max_depth=5, learning_rate=0.3, min_leaf=25
    )
    model = booster.fit(rows)
    monkeypatch.setattr(boosting, "LEVEL_CELLS", 0)
    monkeypatch.delattr(boosting, "boost")
    spark_model = booster.fit(rows)
    assert predicted(model, rows) == pytest.approx(
        predicted(spark_model, rows), abs=1e-5
    )
    assert model.importances(get_layout(rows))[:6] == pytest.approx(
        spark_model.importances(get_layout(rows))[:6], abs=1e-5
    )


def test_subsampling_is_per_tree_and_independent_of_partitioning(rows, monkeypatch):
    booster = regressor("boosted_trees", n_trees=6, max_depth=3, column_share=0.8)
    model = booster.fit(rows)
    sample_sizes = model.trees.nodes["rows"][model.trees.roots]
    assert sample_sizes == pytest.approx([0.8 * N_ROWS] * 6, rel=0.05)
    assert len(set(sample_sizes)) > 3
    assert model.trees.nodes["rows"].min() >= booster.min_leaf
    for name, value in {
        "MIN_TASKS": 5,
        "BLOCK_ROWS": 150,
        "FAN_IN": 3,
        "_TREES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    assert np.array_equal(
        booster.fit(rows.repartition(3)).trees.nodes, model.trees.nodes
    )


def test_fits_single_row_and_rejects_empty_input(rows):
    single_row_df = rows.where("report_id = 0")
    booster = regressor("boosted_trees", n_trees=8)
    assert set(predicted(booster.fit(single_row_df), rows)) == {
        single_row_df.first().actual_log
    }
    with pytest.raises(ValueError, match="no rows"):
        booster.fit(rows.limit(0))
