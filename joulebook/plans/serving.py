"""Jobs that retrain the serving model, score requests and report on served predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulebook.features.derived import (
    RECORD_SOURCE_COLUMNS,
    SERVING_INPUTS,
    add_record_features,
    add_request_features,
)
from joulebook.functions.sql import round_to_cents
from joulebook.models import runs, serving
from joulebook.models.base import LABEL_COL, PREDICTION_COL
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import summarize
from joulebook.operators.staging import ensure_parallelism, stage
from joulebook.sources import csv_files, requests
from joulebook.sources.csv_files import RECORD_KEY
from joulebook.sources.json_export import export_log, read_log_export
from joulebook.sources.tables import read_deliveries, read_table, stream_table
from joulebook.sources.workspace import Workspace
from joulebook.streaming import scoring


def retrain_features(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Derive the serving model's features and label from the current files, without cleaning."""
    return _select_inputs_and_label(
        csv_files.current_records(*read_deliveries(spark, data_dir, csv_dir))
    )


def retrain_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Retrain the serving model on all current files and overwrite the saved model.

    Returns the reloaded model's predictions on its training data.
    """
    workspace = Workspace(spark, out_dir)
    training_df = _retrain(workspace, data_dir, csv_dir)
    model = runs.load_model(workspace, serving.SERVING_MODEL)
    return model.transform(training_df).select(*RECORD_KEY, LABEL_COL, PREDICTION_COL)


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each request against the request schema and list its invalid fields.

    Invalid requests are quarantined with their payload in ``checked_requests/is_valid=false``.
    """
    parsed_df = requests.parse_requests(_read_requests(spark, data_dir))
    validated_df = parsed_df.select(
        "request_id", "received_at", "payload", "bad_fields", "is_valid"
    )
    published_df = Workspace(spark, out_dir).publish(
        "checked_requests", validated_df, ["is_valid"]
    )
    return published_df.select("request_id", "received_at", "is_valid", "bad_fields")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the serving model's features from each valid request."""
    valid_df = requests.filter_valid_requests(
        requests.parse_requests(_read_requests(spark, data_dir))
    )
    return add_request_features(valid_df).select("request_id", *SERVING_INPUTS)


def score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict emissions for a batch of requests with the saved serving model and log the results."""
    workspace = _prepare_serving_workspace(spark, data_dir, out_dir)
    requests_df = _read_requests(spark, data_dir)
    serving.answer_requests(
        workspace, requests_df, runs.load_model(workspace, serving.SERVING_MODEL)
    )
    predictions_df = serving.read_prediction_log(workspace)
    predictions_df = predictions_df.join(
        requests_df.select("request_id").distinct(), "request_id", "semi"
    )
    return predictions_df.select("request_id", "received_at", "predicted_co2")


def score_request_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score new requests from the stream, log each valid one exactly once, and return the log."""
    workspace = _prepare_serving_workspace(spark, data_dir, out_dir)
    request_stream = stream_table(spark, data_dir, "scoring_requests")
    scoring.start_scoring_stream(workspace, request_stream).awaitTermination()
    return serving.read_prediction_log(workspace).drop("scored_at", "log_id")


def prediction_metrics_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate new log rows from the stream and return the count and mean of all predictions."""
    workspace = Workspace(spark, out_dir)
    log_stream = stream_table(spark, data_dir, "prediction_log")
    scoring.start_metrics_stream(workspace, log_stream).awaitTermination()
    return scoring.read_serving_metrics(workspace)


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of served predictions in batch, from the input or workspace log."""
    return summarize(_read_log(spark, data_dir), [], serving.LOG_METRICS)


def recent_predictions(
    spark: SparkSession, data_dir: str, entries: int = 50
) -> DataFrame:
    """Return the latest predictions formatted for the history page, or no rows if there is no log."""
    # Use TIMESTAMP_NTZ so the result does not depend on the session time zone.
    utc_expr = (
        "timestampadd(SECOND, unix_seconds(logged_at), TIMESTAMP_NTZ '1970-01-01')"
    )
    datetime_parts = ", ".join(
        f"{part}({utc_expr})" for part in ("day", "month", "year", "hour", "minute")
    )
    latest_df = _read_log(spark, data_dir).orderBy(F.desc("log_id")).limit(entries)
    return latest_df.selectExpr(
        "log_id",
        "row_number() OVER (ORDER BY log_id) AS line_no",
        f"format_string('%02d/%02d/%04d %02d:%02d', {datetime_parts}) AS shown_at",
        "n_buildings",
        "n_floors",
        "coalesce(gfa_total, 0D) AS gfa_total",
        f"{round_to_cents('predicted_co2')} AS predicted_co2",
    )


def export_prediction_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, entries: int = 100
) -> DataFrame:
    """Export the prediction log as JSON, with an extract of its latest entries, and read both back."""
    workspace = Workspace(spark, out_dir)
    export_log(workspace, _read_log(spark, data_dir), entries)
    latest_df = read_log_export(workspace, "latest").selectExpr(
        "log_id", "true AS is_latest"
    )
    return lookup_join(read_log_export(workspace), latest_df, ["log_id"]).fillna(
        {"is_latest": False}
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the workspace prediction log in ``data_dir``, falling back to the input table."""
    workspace = Workspace(spark, data_dir)
    if not workspace.has(serving.RESPONSES):
        return read_table(spark, data_dir, "prediction_log", optional=True)
    return serving.read_prediction_log(workspace).withColumnRenamed(
        "scored_at", "logged_at"
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "scoring_requests"), "request_id"
    )


def _select_inputs_and_label(records: DataFrame) -> DataFrame:
    return add_record_features(records).select(*RECORD_KEY, *SERVING_INPUTS, LABEL_COL)


def _retrain(
    workspace: Workspace, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Fit and publish the serving model, and return its training data."""
    deliveries_df, headers = read_deliveries(workspace.spark, data_dir, csv_dir)
    files_df = csv_files.get_latest_deliveries(deliveries_df)
    serving.validate_training_files(files_df, headers)
    required_headers = {
        name: header
        for name, header in headers.items()
        if name in RECORD_SOURCE_COLUMNS
    }
    records = csv_files.filter_accepted_records(
        csv_files.parse_records(files_df, required_headers)
    ).select(*RECORD_KEY, *RECORD_SOURCE_COLUMNS)
    training_df = stage(_select_inputs_and_label(records)).where(
        f"{LABEL_COL} IS NOT NULL"
    )
    runs.save_model(
        workspace, serving.SERVING_MODEL, serving.fit_serving_model(training_df)
    )
    return training_df


def _prepare_serving_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Workspace:
    """Return the serving workspace. A scratch workspace starts empty, so train a model for it first."""
    workspace = Workspace(spark, out_dir)
    if workspace.is_scratch:
        _retrain(workspace, data_dir)
    return workspace
