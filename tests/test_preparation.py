"""Tests for the train/test split and feature preprocessing, checked against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from joulebook.models.preparation import (
    GroupMedianImputer,
    GroupModeImputer,
    Preparation,
    Scaler,
)
from joulebook.models.split import assign_split, require_disjoint
from joulebook.models.training import Prepared
from joulebook.plans.features import model_matrix, stratified_split
from joulebook.plans.sql import load_statement
from tests.support import assert_same_rows, connect_duckdb, make_df, collect_rows

PROPERTY_TYPE_COLUMN = "primary_property_type"


def assert_split_proportions(split_pdf, stratum_column):
    for _, stratum_pdf in split_pdf.groupby(stratum_column, dropna=False):
        assert (stratum_pdf.split == "test").sum() == round(0.2 * len(stratum_pdf))
        assert (stratum_pdf.fold.isna() == (stratum_pdf.split == "test")).all()
        assert np.ptp([(stratum_pdf.fold == fold).sum() for fold in range(3)]) <= 1


def test_split_and_model_matrix(spark, rough_dir, workspace):
    split_pdf = (
        stratified_split(spark, rough_dir, workspace.root)
        .toPandas()
        .set_index("report_id")
    )
    features_pdf = (
        connect_duckdb(rough_dir)
        .sql(load_statement("build_feature_table"))
        .df()
        .set_index("report_id")
    )
    features_pdf = features_pdf[features_pdf.pop("total_ghg").notna()]
    assert sorted(split_pdf.index) == sorted(features_pdf.index)
    assert_split_proportions(split_pdf, PROPERTY_TYPE_COLUMN)
    assert abs(np.corrcoef(split_pdf.index, split_pdf.split == "test")[0, 1]) < 0.05
    assert (
        workspace.metadata("split_features")["test_rows"]
        == (split_pdf.split == "test").sum()
    )

    is_train = split_pdf.split[features_pdf.index] == "train"
    features = {}
    for name, column in features_pdf.items():
        train_values = column[is_train].dropna()
        property_types = features_pdf[PROPERTY_TYPE_COLUMN]
        if column.dtype == np.float64:
            column = column.fillna(
                property_types.map(train_values.groupby(property_types).median())
            ).fillna(train_values.median())
            column = np.ceil(column) if (train_values % 1 == 0).all() else column
            features[name] = (column - column[is_train].mean()) / (
                column[is_train].std(ddof=0) or 1
            )
        elif column.dtype == np.int32:
            features[name] = column
        else:
            if name != PROPERTY_TYPE_COLUMN:
                modes = train_values.groupby(property_types).agg(
                    lambda labels: labels.mode()[0]
                )
                column = column.fillna(property_types.map(modes)).fillna(
                    train_values.mode()[0]
                )
            column = column.fillna("missing")
            for label in set(column[is_train]):
                features[f"{name}={label}"] = pd.Series(
                    1, column.index[column == label]
                )
    split_by_report = split_pdf.split.to_dict()
    expected = [
        {
            "report_id": report_id,
            "split": split_by_report[report_id],
            "feature": name,
            "feature_value": float(value),
        }
        for name, values in features.items()
        for report_id, value in values.items()
    ]
    assert_same_rows(model_matrix(spark, rough_dir), expected)


def test_split_is_independent_of_partitioning_and_sort_threshold(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 2 THEN 'tiny' WHEN id % 4 > 0 THEN 'hot' END AS kind"
    )
    split_df = assign_split(df, "id", "kind")
    assert_split_proportions(split_df.toPandas(), "kind")
    monkeypatch.setattr("joulebook.operators.quantiles.SORTABLE_ROWS", 50)
    assert_same_rows(
        assign_split(df.repartition(3), "id", "kind"), collect_rows(split_df)
    )
    with pytest.raises(ValueError, match="share"):
        require_disjoint(df, df.where("id = 5"), "id")


def test_reloaded_imputers_fall_back_to_global_values_for_small_groups(spark, tmp_path):
    schema = "g string, x double, label string"
    train_rows = [
        ("big", 1.0, "b"),
        ("big", 2.0, "a"),
        ("lone", 50.0, "z"),
        (None, 9.0, "c"),
        (None, 9.0, "c"),
    ]
    train_df = make_df(
        spark,
        [dict(zip(("g", "x", "label"), row, strict=True)) for row in train_rows],
        schema,
    )
    stages = [
        GroupMedianImputer("g", ["x"], min_group_size=2),
        GroupModeImputer("g", ["label"], min_group_size=2),
    ]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "model"))

    incomplete_df = make_df(
        spark,
        [{"g": "big"}, {"g": "lone"}, {"g": "unseen", "x": 0.2, "label": ""}],
        schema,
    )
    imputed_rows = (
        PipelineModel.load(str(tmp_path / "model")).transform(incomplete_df).collect()
    )
    assert sorted(map(tuple, imputed_rows)) == [
        ("big", 2, "a"),
        ("lone", 9, "c"),
        ("unseen", 1, ""),
    ]


def test_invalid_settings_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="missing: kind"):
        GroupMedianImputer("kind", ["id"]).fit(spark.range(1))
    with pytest.raises(ValueError, match="Unknown scaling"):
        Scaler(["id"], "minmax").fit(spark.range(1))


def test_dropping_an_input_matches_fitting_without_it(spark):
    df = spark.range(9).selectExpr(
        "double(id) AS x", "nullif(id * id, 4D) AS y", "string(id % 2) AS c"
    )
    full_model, subset_model = (
        Preparation(numeric_columns, ["c"], group=None).fit(df)
        for numeric_columns in (["x", "y"], ["y"])
    )
    reduced = Prepared("robust", full_model, full_model.transform(df)).without(["x"])
    assert reduced.preparation.layout == subset_model.layout
    assert (
        collect_rows(reduced.rows)
        == collect_rows(reduced.preparation.transform(df))
        == collect_rows(subset_model.transform(df))
    )


def test_absent_input_columns_are_treated_as_missing_values(spark):
    train_df = make_df(
        spark,
        [{"x": 1.0, "y": 4.0, "c": "a"}, {"x": 3.0, "y": 8.0}],
        "x double, y double, c string",
    )
    model = Preparation(["x", "y"], ["c"], scaling="none", group=None).fit(train_df)
    assert model.layout.names == ["x", "y", "c=a", "c=missing"]
    prepared_df = model.transform(
        make_df(spark, [{"x": "7"}, {"x": "many"}], "x string")
    )
    assert collect_rows(prepared_df) == [
        {"x": "7", "features": [7, 6, 1]},
        {"x": "many", "features": [2, 6, 1]},
    ]
