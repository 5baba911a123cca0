"""Experiment tracking: run logging, model persistence and best-run selection."""

import secrets
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from joulebook.functions.sql import literal
from joulebook.models.base import PersistableModel
from joulebook.models.training import Fitted
from joulebook.operators.reshape import summarize
from joulebook.operators.staging import create_local_df
from joulebook.schema import TABLE_SCHEMAS
from joulebook.sources.workspace import Workspace

RUN_LOG = "run_log"
BEST_RUNS = "best_runs"
RUN_SCHEMA = f"{TABLE_SCHEMAS['model_runs']}, saved_model string"

_STAGES = ("preparation", "regressor")

# Metrics are rounded so that differences below these precisions do not affect the ranking.
_RUN_RANKING_ORDER = (
    "r2 IS NULL, -rint(r2 * 100), mae IS NULL, rint(mae * 1000), rmse IS NULL, rint(rmse * 1000),"
    " -unix_micros(started_at), run_id"
)
_MODEL_NAME = "translate(lower(replace(best.run_name, 'GridSearch_')), ' /', '__')"


def save_model(
    workspace: Workspace, name: str, pipeline: PipelineModel, **metadata: Any
) -> None:
    """Publish the preprocessing and model stages atomically. The previous version stays current until then."""
    preparation = pipeline.stages[0]
    input_schema = {
        column: preparation.inputs[column] for column in preparation.layout.inputs
    }
    with workspace.new_version(name, inputs=input_schema, **metadata) as version:
        for stage_dir, stage in zip(_STAGES, pipeline.stages, strict=True):
            stage.write().session(workspace.spark).save(f"{version.path}/{stage_dir}")


def load_model(workspace: Workspace, name: str) -> PipelineModel:
    """Load the latest model version published under ``name``."""
    path = workspace.latest(name)
    reader = PersistableModel.read().session(workspace.spark)
    return PipelineModel([reader.load(f"{path}/{stage_dir}") for stage_dir in _STAGES])


def log_run(
    workspace: Workspace, experiment: str, run_name: str, fitted: Fitted, metrics: Row
) -> str:
    """Save a model, append its hyperparameters and test metrics to the run log, and return the run directory."""
    run_id = secrets.randbits(62)
    run_dir = f"runs/{run_id}"
    metric_values = {name: metrics[name] for name in ("r2", "mae", "rmse", "mape")}
    settings = {**asdict(fitted.regressor), "scaling": fitted.prepared.scaling}
    save_model(
        workspace,
        f"{run_dir}/model",
        fitted.pipeline,
        settings=settings,
        metrics=metric_values,
    )
    params = [
        {"param_name": name, "param_value": str(value)}
        for name, value in settings.items()
    ]
    run = (run_id, experiment, run_name, datetime.now(UTC), "FINISHED", params)
    entry = (*run, *metric_values.values(), f"{run_dir}/model")
    workspace.publish(RUN_LOG, create_local_df(workspace.spark, [entry], RUN_SCHEMA))
    return run_dir


def read_runs(workspace: Workspace) -> DataFrame:
    """Read all runs logged in a workspace."""
    return workspace.read_log(RUN_LOG, RUN_SCHEMA)


def best_runs(runs: DataFrame) -> DataFrame:
    """Select each experiment's best run by rounded R2, then MAE, then RMSE, breaking ties by latest start time.

    ``comparable`` is false if any of the three metrics is null in all of an experiment's runs.
    """
    run_struct = "struct(run_id, run_name, r2, mae, rmse, saved_model)"
    agg_exprs = {
        "best": f"min_by({run_struct}, struct({_RUN_RANKING_ORDER}))",
        "n_runs": "count(1)",
        "comparable": "least(count(r2), count(mae), count(rmse)) > 0",
    }
    return summarize(runs, ["experiment"], agg_exprs).selectExpr(
        "experiment",
        "best.run_id",
        f"coalesce({_MODEL_NAME}, 'unknown_model') AS model_name",
        "best.r2",
        "best.mae",
        "best.rmse",
        "n_runs",
        "best.saved_model",
        "comparable",
    )


def get_best_run(workspace: Workspace, experiment: str) -> Row:
    """Return the published record of an experiment's best run."""
    record = (
        workspace.read(BEST_RUNS).where(f"experiment = {literal(experiment)}").first()
    )
    if record is None:
        raise ValueError(f"Unknown experiment: {experiment}")
    if not record.comparable:
        raise ValueError(
            f"Experiment {experiment} lacks one of the metrics r2, mae and rmse"
        )
    return record


def publish_best_model(workspace: Workspace, record: Row) -> None:
    """Publish a copy of a :func:`best_runs` record's model and metadata, so that they outlive the run."""
    metadata = {
        name: record[name]
        for name in ("experiment", "run_id", "model_name", "r2", "mae", "rmse")
    }
    name = best_model_name(record.experiment)
    save_model(
        workspace,
        name,
        load_model(workspace, record.saved_model),
        published_as=name,
        **metadata,
    )


def best_model_name(experiment: str) -> str:
    """Return the output name under which an experiment's best model is published."""
    return f"best_model/{quote(experiment, safe='')}"


def load_best_model(workspace: Workspace, experiment: str) -> PipelineModel:
    """Load the published copy of an experiment's best model."""
    return load_model(workspace, best_model_name(experiment))


def load_latest_run(workspace: Workspace, run_name: str) -> PipelineModel:
    """Load the model from the most recent run named ``run_name``."""
    run = (
        read_runs(workspace)
        .where(f"run_name = {literal(run_name)}")
        .sort("started_at", ascending=False)
        .first()
    )
    if run is None:
        raise FileNotFoundError(
            f"No {run_name} model has been saved in {workspace.root}"
        )
    return load_model(workspace, run.saved_model)
