"""Streaming request scoring and running metrics on the predictions served."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from joulebook.models.runs import load_model
from joulebook.models.serving import LOG_METRICS, SERVING_MODEL, answer_requests
from joulebook.operators.reshape import summarize
from joulebook.operators.staging import create_local_df, ensure_parallelism
from joulebook.sources.workspace import Workspace
from joulebook.streaming.batches import start_stream

SERVING_METRICS_TABLE = "serving_figures"


def start_scoring_stream(
    workspace: Workspace, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start scoring a stream of requests, using the latest serving model for each micro-batch.

    If there is no serving model, this fails at startup rather than on the first request.
    """
    workspace.latest(SERVING_MODEL)
    load_cached_model = lru_cache(maxsize=1)(
        lambda version: load_model(workspace, SERVING_MODEL)
    )

    def score_batch(batch_df: DataFrame) -> None:
        answer_requests(
            workspace,
            ensure_parallelism(batch_df, "request_id"),
            load_cached_model(workspace.latest(SERVING_MODEL)),
        )

    return start_stream(workspace, "scoring", requests, score_batch, interval)


def start_metrics_stream(
    workspace: Workspace, prediction_log: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start publishing the count and mean of the predictions in a streaming log."""
    metrics = summarize(prediction_log, [], LOG_METRICS)

    def publish_metrics(batch_df: DataFrame) -> None:
        workspace.publish(SERVING_METRICS_TABLE, batch_df)

    return start_stream(
        workspace, SERVING_METRICS_TABLE, metrics, publish_metrics, interval, "complete"
    )


def read_serving_metrics(workspace: Workspace) -> DataFrame:
    """Return the latest published metrics, or a zero count and null mean before the first prediction."""
    if workspace.has(SERVING_METRICS_TABLE):
        return workspace.read(SERVING_METRICS_TABLE)
    return create_local_df(
        workspace.spark, [(0, None)], "total_predictions bigint, average_co2 double"
    )
