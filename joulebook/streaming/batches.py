"""Start streaming queries that write micro-batches to a workspace."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from joulebook.sources.folders import scratch_scope
from joulebook.sources.workspace import Workspace


def start_stream(
    workspace: Workspace,
    checkpoint_name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` on each micro-batch, resuming from the named checkpoint.

    With a ``trigger_interval`` such as '1 minute', the query keeps running. Otherwise it stops after
    processing all available data. A batch may be replayed after a failure, so handlers must be idempotent.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(workspace.spark):
            batch_handler(batch)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).trigger(**trigger)
    writer = writer.option(
        "checkpointLocation", workspace.path(f"checkpoints/{checkpoint_name}")
    )
    return writer.foreachBatch(process_batch).start()
