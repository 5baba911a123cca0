"""Tests for DataFrame-backed random forests, using synthetic data and a lowered size threshold."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from joulebook.models import ensembles, large_forest
from joulebook.models.catalog import regressor
from joulebook.models.cuts import FeatureBins, splitmix64
from joulebook.models.layout import get_layout
from joulebook.models.spark_ml import VECTOR_COLUMN, with_feature_vector
from tests.support import make_model_rows

N_ROWS = 1_500


@pytest.fixture(autouse=True)
def every_forest_is_large(monkeypatch):
    monkeypatch.setattr(ensembles, "SMALL_FOREST_ROWS", 0)


@pytest.fixture(scope="module")
def rows(spark):
    return make_model_rows(spark, N_ROWS)


def column(df, name="predicted_log"):
    return np.array(
        [value for _, value in sorted(df.select("report_id", name).collect())]
    )


def test_single_tree_matches_spark_ml_without_sampling(rows, monkeypatch):
    def sample_with_unit_weights(
        growth, batches, trees, original_samples=large_forest._Growth._samples
    ):
        return (
            (*fields, np.ones_like(weights))
            for *fields, weights in original_samples(growth, batches, trees)
        )

    monkeypatch.setattr(
        large_forest,
        "_Growth",
        type("Plain", (large_forest._Growth,), {"_samples": sample_with_unit_weights}),
    )
    model = regressor(
        "forest", n_trees=1, max_depth=6, min_leaf=8, column_share=1.0
    ).fit(rows)
    params = {
        "featuresCol": VECTOR_COLUMN,
        "labelCol": "actual_log",
        "maxDepth": 6,
        "minInstancesPerNode": 8,
    }
    spark_model = DecisionTreeRegressor(**params).fit(with_feature_vector(rows))
    expected = column(spark_model.transform(with_feature_vector(rows)), "prediction")
    assert column(model.transform(rows)) == pytest.approx(expected, abs=1e-5)
    assert model.importances(get_layout(rows)) == pytest.approx(
        spark_model.featureImportances.toArray(), abs=1e-5
    )


def test_branch_size_is_bounded_and_does_not_affect_predictions(
    rows, tmp_path, monkeypatch
):
    forest = regressor("forest", n_trees=6)
    model = forest.fit(rows)
    roots = model.forest.trunks[model.forest.roots]
    assert len(set(roots["value"])) == 6
    assert roots["rows"] == pytest.approx(N_ROWS, rel=0.1)
    branches = [
        large_forest._deserialize_records(row.packed, large_forest.NODE_DTYPE)
        for row in model.forest.branches.collect()
    ]
    assert max(branch["rows"][0] for branch in branches) <= N_ROWS / 4

    model.save(str(tmp_path / "forest"))
    loaded_model = large_forest.LargeForestModel.load(str(tmp_path / "forest"))
    expected = column(loaded_model.transform(rows))
    assert np.abs(expected - column(rows, "actual_log")).mean() < 0.5
    assert loaded_model.transform(rows.limit(0)).isEmpty()
    monkeypatch.setattr(large_forest, "MIN_BRANCHES", 0.5)
    monkeypatch.setattr(large_forest, "BLOCK_ROWS", 400)
    assert (
        column(forest.fit(rows.repartition(3)).transform(rows)).tolist()
        == expected.tolist()
    )


def test_smaller_candidates_are_derived_from_larger_forest(rows):
    small_forest = regressor("forest", n_trees=2, max_depth=2)
    candidates = [
        regressor("forest", n_trees=4, max_depth=5),
        small_forest,
        regressor("forest", max_depth=1, n_trees=1),
    ]
    candidates[2].min_split = 2 * N_ROWS
    predictions = column(
        small_forest.try_candidates(candidates, rows, rows), "predictions"
    )
    assert (
        predictions[:, 1].tolist()
        == column(small_forest.fit(rows).transform(rows)).tolist()
    )
    assert (
        len(set(predictions[:, 0]))
        > len(set(predictions[:, 1]))
        > len(set(predictions[:, 2]))
        == 1
    )


def test_duplicate_rows_are_sampled_independently_and_create_no_branches(spark, rows):
    duplicates_df = rows.where("report_id = 0").crossJoin(spark.range(2_000).select())
    model = regressor("forest", n_trees=5).fit(duplicates_df)
    assert model.forest.trunks["rows"] == pytest.approx([2_000] * 5, rel=0.1)
    assert model.forest.branches.isEmpty()
    assert set(column(model.transform(rows))) == {duplicates_df.first().actual_log}


def test_feature_subsampling_is_uniform():
    feature_mask = FeatureBins([], [0] * 30).offered(
        splitmix64(np.arange(20_000, dtype=np.uint64)), 10
    )
    assert set(feature_mask.sum(axis=1)) == {10}
    assert feature_mask.mean(axis=0) == pytest.approx([1 / 3] * 30 + [0], abs=0.015)
