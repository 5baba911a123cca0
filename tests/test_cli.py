"""Tests for settings loading and the command-line interface."""

import pytest

from joulebook.cli import JOBS, main
from joulebook.settings import DEFAULTS, load_settings


def test_overrides_take_precedence_over_settings_file(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[cleaning]\nimpute = false\nsteps = ["scope_filter"]\n[training]\nmodel = "lasso"\n'
    )
    overrides = [
        "training.model=ridge",
        "training.params.alpha=2",
        "cleaning.outliers.zscore_limit=3",
    ]
    settings = load_settings(str(settings_path), overrides)
    assert (settings.cleaning.impute, settings.cleaning.steps) == (
        False,
        ("scope_filter",),
    )
    assert (settings.training.model, settings.training.params) == (
        "ridge",
        {"alpha": 2},
    )
    assert settings.cleaning.outliers.zscore_limit == 3.0
    assert settings.features == DEFAULTS.features


@pytest.mark.parametrize(
    ("override", "message"),
    [
        ("cleaning.imputed=true", "Unknown setting: cleaning.imputed"),
        ("training.seed=many", "training.seed must"),
    ],
)
def test_error_message_identifies_invalid_setting(override, message):
    with pytest.raises(ValueError, match=message):
        load_settings(overrides=[override])


def test_job_runs_and_publishes_result(tiny_dir, workspace, capsys):
    scope_override = (
        "cleaning.scope={excluded_building_types=[], excluded_property_types=[]}"
    )
    main(
        [
            "scope_filter",
            "--data",
            tiny_dir,
            "--out",
            workspace.root,
            "--set",
            scope_override,
            "--save-result",
        ]
    )
    assert "report_id" in capsys.readouterr().out
    assert {row.reason for row in workspace.read("results/scope_filter").collect()} == {
        None
    }
    assert {
        row.outcome for row in workspace.read("single_steps/scope_filter").collect()
    } == {"kept"}


def test_result_is_published_when_job_writes_no_outputs(tiny_dir, workspace):
    main(["unit_consistency", "--data", tiny_dir, "--out", workspace.root])
    assert workspace.metadata("results/unit_consistency")["rows"] == 4


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["unit_consistency", "--data", str(tmp_path)])
    assert "building_reports not found" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
