"""Tests for regressors: optimality conditions for linear models and held-out accuracy for the rest."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor, LinearRegression

from joulebook.models import ensembles, neighbors, regions, runs
from joulebook.models.catalog import regressor
from joulebook.models.layout import Layout, get_layout, unpivot_features, with_features
from joulebook.models.linear import compute_moments
from joulebook.models.preparation import Preparation
from joulebook.models.spark_ml import (
    VECTOR_COLUMN,
    checkpoint_training_vectors,
    with_feature_vector,
)
from joulebook.models.training import TEST_FILTER, TRAIN_FILTER, build_training_data
from joulebook.operators.staging import stage
from joulebook.settings import DEFAULTS
from joulebook.sources.tables import read_reports
from tests.support import assert_same_rows, collect_rows, run_concurrently

# Per model: hyperparameter overrides and the maximum allowed ratio of its test MAE to the ridge baseline.
MODEL_PARAMS_AND_TOLERANCES = {
    "boosted_trees": ({}, 1.15),
    "forest": ({}, 1.35),
    "neural_net": ({}, 1.25),
    "svr": ({"cost": 10.0, "gamma": "auto"}, 1.25),
}


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return build_training_data(read_reports(spark, small_dir), DEFAULTS)


@pytest.fixture(scope="module")
def prepared(data):
    return data.prepare("robust")


@pytest.fixture(scope="module")
def moments(prepared):
    return compute_moments(prepared.rows.where(TRAIN_FILTER))


@pytest.fixture(scope="module")
def train(prepared):
    return to_features_and_labels(prepared.rows.where(TRAIN_FILTER))


@pytest.fixture(scope="module")
def ridge_error(prepared):
    return prepared.fit(regressor("ridge")).test_metrics().mae


@pytest.fixture(scope="module")
def fits(prepared):
    estimators = {
        name: regressor(name, **overrides)
        for name, (overrides, _) in MODEL_PARAMS_AND_TOLERANCES.items()
    }
    yield from run_concurrently(
        {
            name: partial(prepared.fit, estimator)
            for name, estimator in estimators.items()
        }
    )


def get_tree_depths(trees):
    depths = []
    for tree in np.split(trees.nodes, trees.roots[1:]):
        level, depth = tree[:1], 0
        while len(level := level[level["low"] > 0]):
            level = tree[np.append(level["low"], level["high"])]
            depth = depth + 1
        depths.append(depth)
    return depths


def to_features_and_labels(df):
    table = df.toArrow().sort_by("report_id")
    return get_layout(df).expand(table["features"]), table["actual_log"].to_numpy()


@pytest.mark.parametrize("name", ["least_squares", "sgd", "ridge"])
def test_ridge_models_match_closed_form_solution(moments, train, name):
    (x, y), estimator = train, regressor(name)
    penalty = np.sqrt(estimator.alpha * (len(x) if name == "sgd" else 1)) * np.eye(
        x.shape[1]
    )
    centered = x - x.mean(axis=0)
    weights = np.linalg.lstsq(
        np.vstack([centered, penalty]), np.append(y - y.mean(), np.zeros(len(penalty)))
    )[0]
    model = estimator.solve(moments)
    assert x @ model.weights + model.intercept == pytest.approx(
        centered @ weights + y.mean(), abs=1e-6
    )


@pytest.mark.parametrize(
    ("name", "alpha"), [("lasso", 0.1), ("lasso", 0.001), ("elastic_net", 0.1)]
)
def test_sparse_models_satisfy_kkt_conditions(moments, train, name, alpha):
    (x, y), estimator = train, regressor(name, alpha=alpha)
    model = estimator.solve(moments)
    weights = model.weights
    l1_penalty = alpha * estimator.l1_ratio
    negative_gradient = (
        x.T @ (y - x @ weights - model.intercept) / len(x)
        - (alpha - l1_penalty) * weights
    )
    assert 0 < np.count_nonzero(weights) < len(weights)
    assert negative_gradient[weights != 0] == pytest.approx(
        l1_penalty * np.sign(weights[weights != 0]), abs=1e-6
    )
    assert np.abs(negative_gradient).max() <= l1_penalty + 1e-6


def test_ridge_matches_spark_ml(prepared, moments):
    penalty = np.sqrt(moments.yy / moments.n) / moments.n
    spark_estimator = LinearRegression(
        featuresCol=VECTOR_COLUMN,
        labelCol="actual_log",
        regParam=penalty,
        standardization=False,
    )
    weights = spark_estimator.fit(
        with_feature_vector(prepared.rows.where(TRAIN_FILTER))
    ).coefficients.toArray()
    assert regressor("ridge").solve(moments).weights == pytest.approx(weights, abs=1e-6)


def test_bayesian_ridge_converges_to_fixed_point(moments, train):
    (x, y), model = train, regressor("bayesian_ridge").solve(moments)
    eigenvalues = model.noise_precision * np.linalg.svdvals(x - x.mean(axis=0)) ** 2
    effective_dof = np.sum(eigenvalues / (model.weight_precision + eigenvalues))
    residuals = y - x @ model.weights - model.intercept
    assert model.weight_precision == pytest.approx(
        effective_dof / (model.weights @ model.weights), rel=1e-4
    )
    assert model.noise_precision == pytest.approx(
        (len(x) - effective_dof) / (residuals @ residuals), rel=1e-4
    )
    assert model.weights == pytest.approx(
        moments.ridge(model.weight_precision / model.noise_precision), abs=1e-6
    )


def test_huber_loss_is_near_minimum(prepared, train):
    (x, y), model = train, prepared.fit(regressor("huber")).model

    def compute_loss_and_scale(residuals):
        scale = 1.0
        for _ in range(200):
            scale = np.sqrt(np.minimum(residuals**2, (1.35 * scale) ** 2).mean())
        z = np.abs(residuals / scale)
        return scale * (1 + np.where(z <= 1.35, z * z, 2.7 * z - 1.35**2)).sum(), scale

    design, residuals = np.column_stack([x, np.ones(len(x))]), y - y.mean()
    for _ in range(40):
        sqrt_weights = np.sqrt(
            1
            / np.maximum(
                np.abs(residuals) / (1.35 * compute_loss_and_scale(residuals)[1]), 1
            )
        )
        residuals = (
            y
            - design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
        )
    assert (
        compute_loss_and_scale(y - x @ model.weights - model.intercept)[0]
        <= 1.00005 * compute_loss_and_scale(residuals)[0]
    )


@pytest.mark.parametrize("name", MODEL_PARAMS_AND_TOLERANCES)
def test_held_out_accuracy_after_save_and_load(
    data, fits, ridge_error, workspace, name
):
    runs.save_model(workspace, name, fits[name].result().pipeline)
    predictions = (
        runs.load_model(workspace, name)
        .transform(data.rows.where(TEST_FILTER))
        .toPandas()
    )
    assert predictions.predicted_log.notna().all()
    assert (
        predictions.actual_log - predictions.predicted_log
    ).abs().mean() <= MODEL_PARAMS_AND_TOLERANCES[name][1] * ridge_error


def test_boosting_fits_one_ensemble_of_shallow_trees_on_full_training_set(
    fits, moments
):
    trees = fits["boosted_trees"].result().model.trees
    assert (len(trees.roots), max(get_tree_depths(trees))) == (300, 5)
    assert trees.nodes["rows"][trees.roots] == pytest.approx(0.8 * moments.n, rel=0.05)


def test_forest_bootstraps_per_tree_and_scores_without_shuffle(
    fits, prepared, moments, capsys
):
    fitted = fits["forest"].result()
    layout = prepared.preparation.layout
    roots = fitted.model.trees.nodes[fitted.model.trees.roots]
    assert len(set(roots["value"])) == 100
    assert roots["rows"] == pytest.approx(moments.n, rel=0.1)
    fitted.predictions().explain()
    assert "Exchange" not in capsys.readouterr().out

    importances = fitted.model.importances(layout)
    assert importances.sum() == pytest.approx(1)
    assert layout.names[importances.argmax()] in (
        "log_gfa",
        "surface_per_building",
        "has_gas",
    )


def test_stored_trees_match_spark_ml_predictions(prepared):
    train_df = prepared.rows.where(TRAIN_FILTER)
    test_df = prepared.rows.where(TEST_FILTER)
    model = regressor("boosted_trees", n_trees=3, learning_rate=0.5, max_depth=7).fit(
        train_df.repartition(3)
    )
    params = {
        "maxIter": 3,
        "stepSize": 0.25,
        "maxDepth": 7,
        "minInstancesPerNode": 2,
        "maxBins": 64,
        "seed": 42,
    }
    spark_estimator = GBTRegressor(
        featuresCol=VECTOR_COLUMN, labelCol="actual_log", subsamplingRate=0.8, **params
    )
    predictions_df = spark_estimator.fit(
        checkpoint_training_vectors(train_df)
    ).transform(with_feature_vector(model.transform(test_df)))
    actual, expected = np.array(
        predictions_df.select("predicted_log", "prediction").collect()
    ).T
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("name", ["forest", "boosting"])
def test_trees_learn_signal_in_rare_category_of_high_cardinality_feature(spark, name):
    category_expr = (
        "format_string('%03d', if(id < 10, 80, id % 100 + int(id % 100 = 80))) AS label"
    )
    df = (
        spark.range(3_000)
        .selectExpr(category_expr)
        .selectExpr("label", "10D * int(label = '080') AS actual_log")
    )
    df = Preparation([], ["label"], group=None).fit(df).transform(df)
    model = regressor(name, n_trees=2, max_depth=2, column_share=1.0).fit(df)
    assert max(get_tree_depths(model.trees)) <= 2
    assert model.transform(df).where("abs(predicted_log - actual_log) > 1e-9").isEmpty()


def test_feature_matrix_and_ridge_support_thousands_of_categories(spark):
    ids_df = spark.range(9_000, numPartitions=1)
    df = ids_df.selectExpr(
        "id", "string(id % 3000) AS label", "id % 3 - 1D AS actual_log"
    )
    df = Preparation([], ["label"], group=None).fit(df).transform(df)
    assert unpivot_features(df, ["id"]).select("feature").distinct().count() == 3_000
    predictions_df = regressor("ridge").fit(df).transform(df)
    assert predictions_df.where(
        "abs(predicted_log - 0.75 * actual_log) > 1e-6"
    ).isEmpty()


def test_neural_net_is_independent_of_partitioning(prepared):
    train_df = prepared.rows.where(TRAIN_FILTER)
    estimator = regressor("neural_net", max_passes=12)
    two_partition_weights, four_partition_weights = (
        estimator.fit(stage(train_df.repartition(n_partitions))).weights
        for n_partitions in (2, 4)
    )
    assert two_partition_weights == pytest.approx(four_partition_weights, abs=1e-9)


def test_svr_distinguishes_small_epsilon_values(prepared):
    candidates = [
        regressor("svr", epsilon=epsilon, n_landmarks=64) for epsilon in (0.01, 0.05)
    ]
    low_epsilon_model, high_epsilon_model = candidates[0].fit_all(
        candidates, prepared.rows.where(TRAIN_FILTER)
    )
    assert np.abs(low_epsilon_model.weights - high_epsilon_model.weights).max() > 1e-3


@pytest.mark.parametrize("name", ["forest", "boosting"])
def test_try_candidates_matches_separate_fit(prepared, monkeypatch, name):
    common_params = {"column_share": 1.0, "min_leaf": 30}
    monkeypatch.setattr(ensembles, "TREES_PER_FIT", 3)
    small_ensemble = regressor(name, n_trees=3, max_depth=2, **common_params)
    candidates = [
        regressor(name, n_trees=9, max_depth=4, **common_params),
        small_ensemble,
    ]
    train_df = prepared.rows.where(TRAIN_FILTER)
    test_df = prepared.rows.where(TEST_FILTER)
    actual_df = small_ensemble.try_candidates(candidates, train_df, test_df).selectExpr(
        "report_id", "predictions[1] AS value"
    )
    expected_df = (
        small_ensemble.fit(train_df)
        .transform(test_df)
        .selectExpr("report_id", "predicted_log AS value")
    )
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_approximate_knn_has_high_recall(prepared, train, monkeypatch):
    monkeypatch.setattr(neighbors, "REGION_ROWS", 400)
    monkeypatch.setattr(neighbors, "MAX_CENTERS", 12)
    model = regressor("knn", visits=1).fit(prepared.rows.where(TRAIN_FILTER))
    actual = (
        model.neighbors(prepared.rows.where(TEST_FILTER))
        .toPandas()
        .sort_values(["report_id", "neighbor_rank"])
    )
    assert len(model.routers) > 1

    (x, y), (queries, _) = train, to_features_and_labels(
        prepared.rows.where(TEST_FILTER)
    )
    train_ids = np.sort(
        prepared.rows.where(TRAIN_FILTER).select("report_id").toPandas().report_id
    )
    neighbor_indices = np.searchsorted(train_ids, actual.neighbor_id).reshape(-1, 9)
    pairwise_distances = np.array(
        [np.linalg.norm(x - query, axis=1) for query in queries]
    )
    distances = np.take_along_axis(pairwise_distances, neighbor_indices, axis=1)
    assert actual.distance.to_numpy() == pytest.approx(np.sort(distances).ravel())
    assert np.mean(distances <= np.sort(pairwise_distances)[:, 8:9]) >= 0.9

    weights = np.where(
        distances[:, :1] == 0, distances == 0, 1 / distances.clip(1e-300)
    )
    assert actual.predicted_log.to_numpy()[::9] == pytest.approx(
        np.average(y[neighbor_indices], axis=1, weights=weights)
    )


def test_expanded_knn_search_never_revisits_regions_and_scales_near_linearly(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "REGION_ROWS", 100)
    search_rounds = []
    original_matches = neighbors.NeighborsModel._matches
    pairs_per_query = []

    def spy_on_matches(model, queries, layout):
        search_rounds.append(queries.select(*regions.POINT_KEY, "region").toPandas())
        return original_matches(model, queries, layout)

    monkeypatch.setattr(neighbors.NeighborsModel, "_matches", spy_on_matches)
    for n_rows in (1_000, 4_000):
        search_rounds.clear()
        df = spark.range(n_rows).selectExpr("id AS report_id", "0D AS actual_log")
        coordinates = [f"xxhash64(report_id, {axis}) / 1e18" for axis in range(3)]
        df = with_features(df, coordinates, Layout([*"xyz"], [*"xyz"], 3))
        model = regressor("knn", k=2, visits=1, min_recall=1.0).fit(df)
        model.transform(df)
        probes = pd.concat(search_rounds)
        assert len(search_rounds) > 1
        assert not probes.duplicated().any()
        region_sizes = dict(model.residents.groupBy("region").count().collect())
        pairs_per_query.append(probes.region.map(region_sizes).sum() / n_rows)
    assert pairs_per_query[1] < 1.6 * pairs_per_query[0]


def test_duplicate_points_do_not_create_oversized_knn_region(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "REGION_ROWS", 100)
    df = spark.range(5000).selectExpr(
        "id AS report_id", "double(least(id, 20)) AS actual_log"
    )
    df = with_features(df, ["actual_log"], Layout(["x"], ["x"], 1))
    model = regressor("knn").fit(df)
    assert not model.routers
    predictions = model.transform(df).toPandas()
    assert predictions.predicted_log.to_numpy() == pytest.approx(
        predictions.actual_log.to_numpy(), abs=0.01
    )
