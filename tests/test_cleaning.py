"""Tests for the cleaning pipeline's configuration and outputs."""

from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest

from joulebook.cleaning.runs import run_cleaning
from joulebook.cleaning.steps import STEPS
from joulebook.features.derived import add_report_features
from joulebook.features.table import SCORE_COLUMNS, select_features
from joulebook.operators.rules import RemovalRule, apply_rules
from joulebook.operators.staging import run_concurrently
from joulebook.plans.cleaning import clean_reports
from joulebook.plans.dashboard import dashboard_decade_mix, dashboard_kpis
from joulebook.plans.emissions import age_band_emissions, group_emission_stats
from joulebook.plans.features import files_to_feature_table
from joulebook.plans.sql import load_statement
from joulebook.settings import DEFAULTS
from joulebook.sources.history import read_history
from joulebook.sources.workspace import Workspace
from tests import plain
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    read_table_rows,
)


def test_each_step_writes_its_rows_and_counts(cleaned_workspace):
    names = [f"steps/{name}" for name in DEFAULTS.cleaning.steps]
    steps = [cleaned_workspace.metadata(name) for name in names]
    assert all(
        before["rows_after"] == after["rows_before"]
        for before, after in pairwise(steps)
    )
    for name, step in zip(names, steps, strict=True):
        n_removed = sum(
            count for key, count in step.items() if key.startswith("n_removed")
        )
        assert 0 < n_removed == step["rows_before"] - step["rows_after"]
        assert Path(cleaned_workspace.latest(name), "outcome=removed").is_dir()
    assert (steps[0]["columns_before"], steps[-1]["columns_after"]) == (47, 45)
    assert steps[-1]["imputed_values"]["energy_star"] > 0

    (entry,) = read_history(cleaned_workspace).collect()
    assert (
        entry.file_hash == cleaned_workspace.metadata("cleaned_reports")["fingerprint"]
    )
    assert entry.n_rows == steps[-1]["rows_after"]


def test_analyses_can_read_the_cleaned_table(spark, cleaned_workspace):
    bands = (
        age_band_emissions(spark, cleaned_workspace.root)
        .groupBy("scheme")
        .sum("n_reports")
    )
    n_rows = cleaned_workspace.metadata("cleaned_reports")["rows"]
    assert dict(bands.collect()) == {"era": n_rows, "age_group": n_rows}
    districts = group_emission_stats(spark, cleaned_workspace.root).where(
        "factor = 'council_district'"
    )
    assert {row.label for row in districts.collect()} >= set("1234567")


@pytest.mark.parametrize("job", [clean_reports, files_to_feature_table])
def test_restart_after_failure_matches_uninterrupted_run(
    spark, tiny_dir, workspace, monkeypatch, job
):
    def failing_step(*_):
        raise RuntimeError("stopped between two steps")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(STEPS, "outlier_filter", failing_step)
        job(spark, tiny_dir, workspace.root)
    assert workspace.has("steps/physical_checks") and not workspace.has(
        "cleaned_reports"
    )

    def run_job(target):
        result = sorted(job(spark, tiny_dir, target.root).collect())
        row_counts = [
            target.metadata(f"steps/{name}")["rows_after"]
            for name in DEFAULTS.cleaning.steps
        ]
        return (
            result,
            row_counts,
            sorted(
                read_history(target)
                .select("portfolio", "entry_no", "file_hash")
                .collect()
            ),
        )

    restarted, baseline = run_concurrently(
        spark, [partial(run_job, target) for target in (workspace, Workspace(spark))]
    )
    assert restarted == baseline


def test_steps_order_and_thresholds_are_configurable(spark):
    reports = [
        {"report_id": 1, "gfa_total": -1.0, "building_type": "Multifamily LR (1-4)"},
        {"report_id": 2, "gfa_total": 100.0, "largest_use_gfa": 120.0},
        {"report_id": 3, "city": "Elsewhere"},
        {"report_id": 4},
    ]
    settings = DEFAULTS.changed(
        cleaning={
            "steps": ["physical_checks", "scope_filter", "town"],
            "physical": {"max_use_ratio": 1.1},
        }
    )
    steps = STEPS | {
        "town": lambda df, _: apply_rules(
            df, [RemovalRule("Out of town", "city = 'Elsewhere'")]
        )
    }
    run = run_cleaning(
        make_df(spark, reports, "building_reports"),
        settings.cleaning,
        known_steps=steps,
    )
    assert [row.report_id for row in run.cleaned.collect()] == [4]
    reasons = dict(run.removed().select("report_id", "reason").collect())
    assert reasons == {
        1: "Invalid GFA (<= 0)",
        2: "Incoherent GFA Ratio",
        3: "Out of town",
    }
    with pytest.raises(ValueError, match="town"):
        run_cleaning(run.cleaned, settings.cleaning)


def test_feature_selection_prevents_target_leakage(spark):
    columns = add_report_features(make_df(spark, [], "building_reports")).columns
    selected = select_features(
        columns, DEFAULTS.changed(features={"allowed": []}).features
    )
    assert {"era", "council_district", "total_ghg", "log_gfa"} <= set(selected)
    assert not {
        "site_energy",
        "ghg_intensity",
        "fossil_ratio",
        "log_gas",
        "address",
    } & set(selected)

    allowed = DEFAULTS.features.allowed
    assert select_features(allowed[::-1], DEFAULTS.features) == list(allowed)
    without_score = select_features(
        allowed, DEFAULTS.changed(features={"with_score": False}).features
    )
    assert set(allowed) - set(without_score) == set(SCORE_COLUMNS)


def test_cleaning_files_matches_cleaning_equivalent_table(
    spark, small_dir, workspace, tmp_path
):
    records = plain.current_records(read_table_rows(small_dir, "report_files"))
    reports_dir = tmp_path / "as_reports"
    append_table_file(
        reports_dir,
        "building_reports",
        [{**row, "report_id": i} for i, row in enumerate(records)],
    )
    projection = "has_score, energy_star, n_floors, ln(gfa_total) AS log_gfa, 1 AS has_energy_star"
    cleaned = connect_duckdb(reports_dir).sql(
        f"SELECT report_id, {projection} FROM ({load_statement('clean_reports')})"
    )
    columns = ["delivery_id", "record_no", *cleaned.columns[1:]]
    expected = [
        dict(
            zip(
                columns,
                [records[i]["delivery_id"], records[i]["record_no"], *values],
                strict=True,
            )
        )
        for i, *values in cleaned.fetchall()
    ]

    assert_same_rows(
        files_to_feature_table(spark, small_dir, workspace.root).select(columns),
        expected,
    )
    assert (
        workspace.metadata("feature_table").items()
        >= {"rows": len(expected), "source": small_dir}.items()
    )
    assert read_history(workspace).where("delivery_id IS NOT NULL").count() > 0


def test_dashboard_requires_cleaned_table_unless_run_standalone(
    spark, tiny_dir, workspace
):
    with pytest.raises(FileNotFoundError, match="cleaned_reports"):
        dashboard_kpis(spark, tiny_dir, workspace.root)
    assert_matches_sql(
        dashboard_decade_mix(spark, tiny_dir), tiny_dir, "dashboard_decade_mix"
    )
