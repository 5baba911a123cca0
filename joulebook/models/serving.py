"""Retrain the serving model from input files and score prediction requests with it."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.features.derived import SERVING_INPUTS, add_request_features
from joulebook.functions.sql import any_of, literal
from joulebook.models.base import PREDICTION_COL
from joulebook.models.ensembles import RandomForest
from joulebook.models.preparation import Preparation
from joulebook.operators.ordering import number_rows
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import stage
from joulebook.schema import REQUEST_SCHEMA
from joulebook.sources.csv_files import REQUIRED_HEADERS, Headers, check_headers
from joulebook.sources.requests import (
    filter_invalid_requests,
    parse_requests,
    filter_valid_requests,
)
from joulebook.sources.workspace import Workspace

SERVING_MODEL = "serving_model"
RESPONSES = "answers"
LOG_METRICS = {"total_predictions": "count(1)", "average_co2": "avg(predicted_co2)"}

_REQUEST_METADATA_SCHEMA = "request_id bigint, received_at timestamp"
_RESPONSE_SCHEMAS = {
    "scored": f"{_REQUEST_METADATA_SCHEMA}, {REQUEST_SCHEMA}, predicted_co2 double, scored_at timestamp, log_id bigint",
    "invalid": f"{_REQUEST_METADATA_SCHEMA}, payload string, bad_fields string",
}
_MAX_ID_RANGES = 32


def validate_training_files(files_df: DataFrame, headers: Headers) -> None:
    """Raise if there are no files, or if a required column is missing from every file."""
    missing_exprs = (
        f"bool_and(array_contains(missing_headers, {literal(h)}))"
        for h in REQUIRED_HEADERS
    )
    agg_exprs = {"n_files": "count(1)", "lacked": f"array({', '.join(missing_exprs)})"}
    summary = summarize(check_headers(files_df, headers), [], agg_exprs).first()
    if not summary.n_files:
        raise FileNotFoundError("There are no CSV files to retrain from")
    missing = [
        name
        for name, is_missing in zip(REQUIRED_HEADERS, summary.lacked, strict=True)
        if is_missing
    ]
    if missing:
        raise ValueError(f"No file has the required columns {', '.join(missing)}")


def fit_serving_model(df: DataFrame) -> PipelineModel:
    """Fit a random forest on all rows, with global median imputation and robust scaling."""
    dtypes = dict(df.dtypes)
    categorical_cols = [name for name in SERVING_INPUTS if dtypes[name] == "string"]
    numeric_cols = [name for name in SERVING_INPUTS if name not in categorical_cols]
    return Pipeline(
        stages=[Preparation(numeric_cols, categorical_cols, group=None), RandomForest()]
    ).fit(df)


def estimate_emissions(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_co2``, in tons, to valid requests."""
    scored = model.transform(add_request_features(requests))
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in requests.dtypes
    ]
    return scored.selectExpr(*cast_exprs, f"expm1({PREDICTION_COL}) AS predicted_co2")


def answer_requests(
    workspace: Workspace, requests: DataFrame, model: PipelineModel
) -> None:
    """Log a prediction for each valid, unprocessed request and quarantine the invalid ones.

    Requests are deduplicated against the log itself, so writes are idempotent for replayed batches
    and arbitrarily late redeliveries. Both outputs are written in one atomic commit. ``log_id``
    numbers the predictions in the order they were logged.
    """
    parsed = stage(parse_requests(_filter_unprocessed_requests(workspace, requests)))
    n_logged = (
        workspace.metadata(RESPONSES)["n_logged"] if workspace.has(RESPONSES) else 0
    )
    valid = filter_valid_requests(parsed)
    n_valid = valid.count()
    numbered = number_rows(valid, [], ["received_at", "request_id"], "log_id", n_valid)
    scored = estimate_emissions(
        numbered.repartitionByRange("request_id"), model
    ).sortWithinPartitions("request_id")
    scored = derive_columns(
        scored, {"scored_at": "now()", "log_id": f"log_id + {n_logged}"}
    )
    workspace.append(
        RESPONSES,
        {"scored": scored, "invalid": filter_invalid_requests(parsed)},
        n_logged=n_logged + n_valid,
    )
    workspace.merge_small_parts(RESPONSES, _RESPONSE_SCHEMAS, ["request_id"])


def compact_responses(workspace: Workspace) -> None:
    """Compact the response log into a single commit so that readers scan fewer files."""
    tables = {
        "scored": read_prediction_log(workspace),
        "invalid": read_invalid_requests(workspace),
    }
    workspace.rewrite_log(RESPONSES, tables, ["request_id"])


def read_prediction_log(workspace: Workspace) -> DataFrame:
    """Read all served predictions with their request fields, scoring timestamp and log ID."""
    return workspace.read_log(RESPONSES, _RESPONSE_SCHEMAS["scored"], "scored")


def read_invalid_requests(workspace: Workspace) -> DataFrame:
    """Read all quarantined requests with their payload and invalid fields."""
    return workspace.read_log(RESPONSES, _RESPONSE_SCHEMAS["invalid"], "invalid")


def read_processed_ids_in_ranges(
    workspace: Workspace, requests: DataFrame
) -> DataFrame:
    """Read the processed IDs in a few ranges that cover the requests, using Parquet predicate pushdown.

    A late-arriving request gets its own range instead of widening the range of the others.
    """
    for shift in range(4, 64, 4):
        buckets = requests.groupBy(F.shiftright("request_id", shift)).agg(
            F.min("request_id"), F.max("request_id")
        )
        if len(id_ranges := buckets.take(_MAX_ID_RANGES + 1)) <= _MAX_ID_RANGES:
            break
    scored, invalid = (
        reader(workspace).select("request_id")
        for reader in (read_prediction_log, read_invalid_requests)
    )
    range_filter = any_of(
        f"request_id >= {min_id} AND request_id <= {max_id}"
        for _, min_id, max_id in id_ranges
    )
    return scored.union(invalid).where(range_filter)


def _filter_unprocessed_requests(
    workspace: Workspace, requests: DataFrame
) -> DataFrame:
    if not workspace.has(RESPONSES):
        return requests
    return requests.join(
        read_processed_ids_in_ranges(workspace, requests), "request_id", "anti"
    )
