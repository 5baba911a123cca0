"""A table of current records, in which a newer version of a file replaces the older one.

Each micro-batch appends its new file versions and their records in a single commit.
Readers filter to the latest version of each file (merge-on-read). A batch therefore writes only
its new data instead of rewriting the table, and no watermark limits how late a delivery may arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from joulebook.functions.sql import any_of, literal
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import materialize_summary, ensure_parallelism, stage
from joulebook.schema import SOURCE_SCHEMA
from joulebook.sources import csv_files
from joulebook.sources.csv_files import FILE_KEY, DEFAULT_HEADERS, Headers
from joulebook.sources.workspace import Workspace
from joulebook.streaming.batches import start_stream

CURRENT_RECORDS_TABLE = "current_records"

_MAX_PUSHDOWN_PORTFOLIOS = 64
_FILE_SCHEMA = "portfolio string, file_name string"
_VERSION_SCHEMA = f"{_FILE_SCHEMA}, received_at timestamp, delivery_id bigint"
_RECORD_SCHEMA = (
    f"{_FILE_SCHEMA}, record_no bigint, delivery_id bigint, {SOURCE_SCHEMA}"
)


def start_merge_stream(
    workspace: Workspace,
    deliveries: DataFrame,
    headers: Headers = DEFAULT_HEADERS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start merging a stream of deliveries into the table of current records."""
    return start_stream(
        workspace,
        CURRENT_RECORDS_TABLE,
        deliveries,
        lambda batch_df: merge_deliveries(workspace, batch_df, headers),
        interval,
    )


def merge_deliveries(
    workspace: Workspace, deliveries: DataFrame, headers: Headers = DEFAULT_HEADERS
) -> None:
    """Append the deliveries that are newer than their file's stored version and skip the rest.

    The merge is idempotent, because a replayed delivery is never newer than the stored version.
    """
    stored_versions = _read_versions_for_files(
        workspace, materialize_summary(deliveries.select(*FILE_KEY).distinct())
    )
    candidate_versions = deliveries.select(*stored_versions.columns).unionByName(
        stored_versions
    )
    new_versions = stage(
        csv_files.get_latest_versions(candidate_versions).join(
            stored_versions, "delivery_id", "anti"
        )
    )
    new_deliveries = lookup_join(
        ensure_parallelism(deliveries, "delivery_id"),
        new_versions.select("delivery_id"),
        ["delivery_id"],
        "semi",
    )
    records = csv_files.filter_accepted_records(
        csv_files.parse_records(new_deliveries, headers, FILE_KEY)
    )
    workspace.append(
        CURRENT_RECORDS_TABLE, {"versions": new_versions, "records": records}
    )
    workspace.merge_small_parts(
        CURRENT_RECORDS_TABLE,
        {"versions": _VERSION_SCHEMA, "records": _RECORD_SCHEMA},
        FILE_KEY,
    )


def read_current_records(workspace: Workspace) -> DataFrame:
    """Return the records from the latest stored version of each file."""
    latest_delivery_ids = csv_files.get_latest_versions(
        _read_stored_versions(workspace)
    ).select("delivery_id")
    records = workspace.read_log(CURRENT_RECORDS_TABLE, _RECORD_SCHEMA, "records")
    return lookup_join(records, latest_delivery_ids, ["delivery_id"], "semi")


def compact_current_records(workspace: Workspace) -> None:
    """Rewrite the table without superseded records, so that readers can skip all earlier commits.

    Run this periodically, while the stream is stopped.
    """
    latest_versions = csv_files.get_latest_versions(_read_stored_versions(workspace))
    tables = {"versions": latest_versions, "records": read_current_records(workspace)}
    workspace.rewrite_log(CURRENT_RECORDS_TABLE, tables, FILE_KEY)


def _read_versions_for_files(workspace: Workspace, file_keys: DataFrame) -> DataFrame:
    """Read the given files' stored versions, using Parquet predicate pushdown if they span few portfolios."""
    stored_versions = _read_stored_versions(workspace)
    portfolio_rows = (
        file_keys.select("portfolio").distinct().take(_MAX_PUSHDOWN_PORTFOLIOS + 1)
    )
    if len(portfolio_rows) <= _MAX_PUSHDOWN_PORTFOLIOS:
        stored_versions = stored_versions.where(
            any_of(f"portfolio = {literal(row.portfolio)}" for row in portfolio_rows)
        )
    return lookup_join(stored_versions, file_keys, FILE_KEY, "semi")


def _read_stored_versions(workspace: Workspace) -> DataFrame:
    return workspace.read_log(CURRENT_RECORDS_TABLE, _VERSION_SCHEMA, "versions")
