"""Tests that read back and verify the side outputs published by jobs."""

import csv
import math
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from joulebook.cli import JOBS
from joulebook.models.base import PersistableModel
from joulebook.models.layout import unpivot_features
from joulebook.models.training import build_training_data
from joulebook.plans.backtests import residual_density
from joulebook.plans.sql import load_statement
from joulebook.schema import source_column_names
from joulebook.settings import DEFAULTS
from joulebook.sources.tables import read_reports, read_table
from joulebook.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    run_concurrently,
    read_table_rows,
)

SIDE_OUTPUT_JOBS = (
    "model_matrix",
    "anomaly_summary",
    "area_ratio_crosstab",
    "cascade_impute",
    "clean_step_audit",
    "data_dictionary",
    "describe_measures",
    "group_median_imputer",
    "group_mode_imputer",
    "scale_features",
    "one_hot_encode",
)


@pytest.fixture(scope="module")
def outcomes(spark, tiny_dir, tmp_path_factory):
    """Run the jobs concurrently and yield futures of (result rows, workspace), keyed by job name."""
    output_dir = tmp_path_factory.mktemp("outputs")

    def run_job(name):
        return collect_rows(
            JOBS[name](spark, tiny_dir, str(output_dir / name))
        ), Workspace(spark, str(output_dir / name))

    yield from run_concurrently(
        {name: partial(run_job, name) for name in SIDE_OUTPUT_JOBS}
    )


@pytest.fixture(scope="module")
def reports(tiny_dir):
    return read_table_rows(tiny_dir, "building_reports")


def read_report_rows(workspace, name):
    (csv_path,) = Path(workspace.latest(f"reports/{name}")).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def load_saved_model(workspace, name):
    return PersistableModel.load(workspace.latest(f"preparation/{name}"))


def test_anomalous_reports_match_summary_counts(outcomes):
    summary, workspace = outcomes["anomaly_summary"].result()
    expected_counts = {
        row["anomaly"]: row["n_cases"]
        for row in summary
        if row["removes"] and row["n_cases"]
    }
    assert expected_counts.pop("total_removed") > 0
    assert (
        dict(workspace.read("anomalous_reports").groupBy("anomaly").count().collect())
        == expected_counts
    )


def test_oversized_uses_are_listed_with_their_ratio(outcomes, reports):
    reports_with_area = [
        row for row in reports if row["largest_use_gfa"] and (row["gfa_total"] or 0) > 0
    ]
    ratios = [
        {
            "report_id": row["report_id"],
            "ratio": row["largest_use_gfa"] / row["gfa_total"],
        }
        for row in reports_with_area
    ]
    oversized_df = outcomes["area_ratio_crosstab"].result()[1].read("oversized_uses")
    assert_same_rows(
        oversized_df.select("report_id", "ratio"),
        [row for row in ratios if row["ratio"] > 1],
    )


def test_imputation_records_imputed_value_counts(outcomes, reports):
    counts = (
        outcomes["cascade_impute"]
        .result()[1]
        .metadata("imputation_counts")["imputed_values"]
    )
    assert counts == {
        name: sum(row[name] is None for row in reports) for name in counts
    }
    assert counts["energy_star"] > 0


def test_step_audit_records_dropped_columns_and_imputed_values(outcomes):
    audit = outcomes["clean_step_audit"].result()[1].metadata("cleaning_audit")
    assert set(audit["dropped_columns"]) == set(
        DEFAULTS.cleaning.compliance.dropped_columns
    )
    assert audit["details"]["compliance_filter"]["imputed_values"]["energy_star"] > 0


def test_data_dictionary_is_written_in_column_order_with_type_counts(outcomes):
    entries, workspace = outcomes["data_dictionary"].result()
    csv_rows = read_report_rows(workspace, "data_dictionary")
    assert (
        len(csv_rows),
        list(dict.fromkeys(row["column_name"] for row in csv_rows)),
    ) == (len(entries), source_column_names())
    type_counts = workspace.metadata("reports/data_dictionary")["columns_per_type"]
    assert type_counts == {
        dtype: len(source_column_names(dtype))
        for dtype in ("string", "double", "int", "bigint", "boolean")
    }


@pytest.mark.parametrize(
    ("name", "n_measures"), [("energy_measures", 11), ("physical_measures", 5)]
)
def test_measure_reports_are_subsets_of_summary(outcomes, name, n_measures):
    summary, workspace = outcomes["describe_measures"].result()
    report_means = {
        row["variable"]: float(row["mean"]) for row in read_report_rows(workspace, name)
    }
    assert len(report_means) == n_measures
    assert (
        report_means.items()
        <= {row["variable"]: row["mean"] for row in summary}.items()
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("median_imputer", "prediction_log"), ("mode_imputer", "building_reports")],
)
def test_saved_imputers_reproduce_job_output(spark, tiny_dir, outcomes, name, table):
    rows, workspace = outcomes[f"group_{name}"].result()
    assert_same_rows(
        load_saved_model(workspace, name)
        .transform(read_table(spark, tiny_dir, table))
        .select(*rows[0]),
        rows,
    )


def test_saved_scalers_and_encoders_reproduce_job_output(spark, tiny_dir, outcomes):
    log_df, (rows, workspace) = (
        read_table(spark, tiny_dir, "prediction_log"),
        outcomes["scale_features"].result(),
    )
    for scaling in ("standard", "robust"):
        actual = dict(
            load_saved_model(workspace, f"{scaling}_scaler")
            .transform(log_df)
            .select("log_id", "latitude")
            .collect()
        )
        assert actual == {
            row["log_id"]: row[f"{scaling}_scaled"]
            for row in rows
            if row["variable"] == "latitude"
        }

    rows, workspace = outcomes["one_hot_encode"].result()
    actual = dict(
        load_saved_model(workspace, "label_encoder")
        .transform(log_df)
        .select("log_id", "neighborhood_slot")
        .collect()
    )
    assert actual == {row["log_id"]: row["neighborhood_slot"] for row in rows}


def test_saved_preparation_reproduces_model_matrix(spark, tiny_dir, outcomes):
    rows, workspace = outcomes["model_matrix"].result()
    prepared_df = load_saved_model(workspace, "model_matrix").transform(
        build_training_data(read_reports(spark, tiny_dir), DEFAULTS).rows
    )
    assert_same_rows(unpivot_features(prepared_df, ["report_id", "split"]), rows)


@pytest.mark.parametrize(
    ("job", "output", "stated"),
    [
        ("clean_quality_checks", "campus_floors", "campus_floor_counts"),
        ("dashboard_kpis", "dashboard/filter_options", "dashboard_filter_options"),
    ],
)
def test_cleaned_data_side_outputs_match_reference_sql(
    spark, rough_dir, cleaned_workspace, job, output, stated
):
    JOBS[job](spark, rough_dir, cleaned_workspace.root)
    assert_matches_sql(cleaned_workspace.read(output), rough_dir, stated)


def test_residual_densities_match_exact_kde_within_tolerance(spark, tiny_dir):
    residuals = (
        connect_duckdb(tiny_dir)
        .sql(load_statement("matched_predictions"))
        .df()
        .groupby("run_id")
        .r
    )
    curves = (
        residual_density(spark, tiny_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby("run_id")
    )
    assert set(curves.groups) == {
        run_id for run_id, values in residuals if values.nunique() > 1
    }
    for run_id, curve in curves:
        values = residuals.get_group(run_id).to_numpy()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        exact_density = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(math.tau)
        )
        assert (set(curve.n), curve.x.to_numpy()) == (
            {len(values)},
            pytest.approx(grid),
        )
        assert curve.density.to_numpy() == pytest.approx(
            exact_density, abs=1e-3 * exact_density.max()
        )
