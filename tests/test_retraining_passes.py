"""Tests that retraining avoids redundant computation, using synthetic data."""

import numpy as np
import pytest

from joulebook.models import ensembles, large_forest
from joulebook.models.catalog import regressor
from joulebook.models.preparation import MedianImputer, Preparation, Scaler
from joulebook.operators import quantiles
from joulebook.sources import csv_files
from tests.support import make_df, make_model_rows

NUMERIC_COLUMN_EXPRS = {
    "full": "sin(id)",
    "gappy": "if(id % 7 = 0, NULL, id * id)",
    "halved": "if(id % 2 = 0, NULL, exp(id / 9))",
    "sparse": "if(id % 10 = 0, id - 50, NULL)",
    "unknown": "double(NULL)",
}


@pytest.mark.parametrize(
    ("n_rows", "method"),
    [(1, "_by_sorting"), (43, "_by_sorting"), (202, "_by_histograms")],
)
def test_median_imputer_and_robust_scaler_share_one_quantile_computation(
    spark, monkeypatch, n_rows, method
):
    df = spark.range(n_rows).selectExpr(
        *(f"{expr} AS {name}" for name, expr in NUMERIC_COLUMN_EXPRS.items())
    )
    imputer = MedianImputer([*NUMERIC_COLUMN_EXPRS]).fit(df)
    scaler = Scaler([*NUMERIC_COLUMN_EXPRS], "robust").fit(imputer.transform(df))
    calls = []
    quantile_fn = getattr(quantiles, method)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 50)
    monkeypatch.setattr(
        quantiles,
        method,
        lambda *args, **kwargs: calls.append(args) or quantile_fn(*args, **kwargs),
    )
    imputer_step, scaler_step = (
        Preparation([*NUMERIC_COLUMN_EXPRS], group=None).fit(df).steps
    )
    assert (imputer_step.values, scaler_step.centers, scaler_step.spreads) == (
        imputer.values,
        scaler.centers,
        scaler.spreads,
    )
    assert len(calls) == 1


def test_trees_that_fit_in_one_task_are_not_partitioned_and_predictions_match(
    spark, monkeypatch
):
    monkeypatch.setattr(ensembles, "SMALL_FOREST_ROWS", 0)
    df = make_model_rows(spark, 500)
    estimator = regressor("forest", n_trees=10)
    unpartitioned = estimator.fit(df)
    monkeypatch.setattr(large_forest, "BRANCH_ROWS", 200)
    partitioned = estimator.fit(df)
    assert (
        len(partitioned.forest.trunks)
        > len(unpartitioned.forest.trunks)
        == unpartitioned.forest.branches.count()
        == 10
    )
    assert np.array_equal(
        unpartitioned.forest.trunks["rows"],
        partitioned.forest.trunks["rows"][partitioned.forest.roots],
    )
    assert sorted(unpartitioned.transform(df).collect()) == sorted(
        partitioned.transform(df).collect()
    )


def test_parses_only_requested_columns_but_validates_full_field_count(spark):
    csv_text = "OSEBuildingID,DataYear,YearBuilt\n7,2016,1950\n8,2016\n"
    files_df = make_df(
        spark, [{"delivery_id": 1, "csv_text": csv_text}], "report_files"
    )
    records_df = csv_files.parse_records(files_df, {"data_year": "DataYear"}).sort(
        "record_no"
    )
    actual = records_df.select(
        "building_id", "data_year", "year_built", "accepted"
    ).collect()
    assert actual == [(None, 2016, None, True), (None, None, None, False)]
