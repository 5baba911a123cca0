"""Load history: an append-only log with one entry per content change.

Deliveries are tracked by portfolio. Published tables and the downloaded file are tracked by name,
with a null ``delivery_id``. A delivery with unchanged content is stored with a null ``entry_no``
so that later runs know it has already been processed.
"""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

from joulebook.functions.sql import literal
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import max_group_size, number_rows, running_totals
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import create_local_df, stage
from joulebook.sources.csv_files import add_file_stats
from joulebook.sources.workspace import Workspace

logger = logging.getLogger(__name__)

HISTORY_TABLE = "load_history"
HISTORY_SCHEMA = (
    "portfolio string, entry_no bigint, delivery_id bigint, received_at timestamp, "
    "loaded_by string, file_name string, file_hash string, n_rows bigint, n_columns int, "
    "status string"
)
IS_DELIVERY = "delivery_id IS NOT NULL"
_ENTRIES_TABLE = "entries"


class ContentMetadata(NamedTuple):
    """File or table metadata stored in a history entry."""

    file_name: str
    file_hash: str
    n_rows: int
    n_columns: int


def read_history(workspace: Workspace) -> DataFrame:
    """Return all change entries in the active load history."""
    return _read_stored_entries(workspace).where("entry_no IS NOT NULL")


def record_deliveries(workspace: Workspace, deliveries: DataFrame) -> None:
    """Process new deliveries, adding an entry for each whose hash differs from its portfolio's previous entry.

    Deliveries are processed in timestamp order. Late arrivals are appended, so existing entries are never rewritten.
    """
    latest_entries = _get_latest_entries(workspace, IS_DELIVERY)
    stored_entries = _read_stored_entries(workspace)
    unprocessed = lookup_join(
        deliveries,
        stored_entries.where(IS_DELIVERY).select("delivery_id"),
        ["delivery_id"],
        "anti",
    )
    new_deliveries = stage(
        lookup_join(add_file_stats(unprocessed), latest_entries, ["portfolio"])
    )
    max_portfolio_size = max_group_size(new_deliveries, ["portfolio"])
    numbered_deliveries = number_rows(
        new_deliveries,
        ["portfolio"],
        ["received_at", "delivery_id"],
        "turn",
        max_portfolio_size,
    )
    previous_hashes = numbered_deliveries.selectExpr(
        "portfolio", "turn + 1 AS turn", "file_hash AS earlier_hash"
    )
    hash_changed = "NOT file_hash <=> coalesce(earlier_hash, last.file_hash)"
    with_change_flag = derive_columns(
        numbered_deliveries.join(previous_hashes, ["portfolio", "turn"], "left"),
        {"differs": hash_changed},
    )
    entries = derive_columns(
        running_totals(
            with_change_flag,
            ["portfolio"],
            ["turn"],
            {"change_no": "int(differs)"},
            max_portfolio_size,
        ),
        {
            "entry_no": "if(differs, change_no + coalesce(last.entry_no, 0), NULL)",
            "status": "if(differs, if(change_no = 1 AND last IS NULL, 'created', 'modified'), NULL)",
        },
    )
    _get_active_history_workspace(workspace).publish(
        _ENTRIES_TABLE, entries.select(*stored_entries.columns)
    )


def record_output(
    workspace: Workspace, name: str, loaded_by: str | None = None
) -> None:
    """Record a published table as ``outputs/<name>``, unless its fingerprint is unchanged."""
    table_stats = map(workspace.metadata(name).get, ("fingerprint", "rows", "columns"))
    metadata = ContentMetadata(workspace.latest(name).rpartition("/")[2], *table_stats)
    record_content(workspace, f"outputs/{name}", metadata, loaded_by)


def record_content(
    workspace: Workspace,
    name: str,
    metadata: ContentMetadata,
    loaded_by: str | None = None,
) -> None:
    """Append a history entry for ``name``, unless the hash matches its latest entry."""
    latest_entry = get_latest_entry(workspace, name)
    if latest_entry and latest_entry.file_hash == metadata.file_hash:
        return
    entry_no, status = (
        (latest_entry.entry_no + 1, "modified") if latest_entry else (1, "created")
    )
    entry = (name, entry_no, None, datetime.now(UTC), loaded_by, *metadata, status)
    _get_active_history_workspace(workspace).publish(
        _ENTRIES_TABLE, create_local_df(workspace.spark, [entry], HISTORY_SCHEMA)
    )


def get_latest_entry(workspace: Workspace, name: str) -> Row | None:
    """Return the latest ``entry_no``, ``file_hash`` and ``n_rows`` for a table or download, if any."""
    row = _get_latest_entries(
        workspace, f"portfolio = {literal(name)} AND NOT ({IS_DELIVERY})"
    ).first()
    return row and row.last


def _get_active_history_workspace(workspace: Workspace) -> Workspace:
    """Return the workspace holding the entries: the history directory, or its latest version after a reset."""
    return Workspace(
        workspace.spark,
        (
            workspace.latest(HISTORY_TABLE)
            if workspace.has(HISTORY_TABLE)
            else workspace.path(HISTORY_TABLE)
        ),
    )


def _read_stored_entries(workspace: Workspace) -> DataFrame:
    return _get_active_history_workspace(workspace).read_log(
        _ENTRIES_TABLE, HISTORY_SCHEMA
    )


def _get_latest_entries(workspace: Workspace, condition: str) -> DataFrame:
    """Return each portfolio's latest entry as ``last``. If the history is unreadable, keep it and start a new one."""
    history = read_history(workspace)
    entries = summarize(
        history.where(condition),
        ["portfolio"],
        {"last": "max(struct(entry_no, file_hash, n_rows))"},
    )
    if _get_active_history_workspace(workspace).has(_ENTRIES_TABLE):
        try:
            return stage(entries)
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            logger.warning(
                "%s is unreadable; starting a new history",
                _get_active_history_workspace(workspace).root,
            )
            workspace.record(HISTORY_TABLE)
    return create_local_df(workspace.spark, [], entries.schema)
