"""Load a single large CSV file in parallel, using the same parsing rules as for deliveries.

The file is read in byte ranges. Quoted fields can contain line breaks, so a task cannot tell whether
its range starts inside one. Records are therefore numbered for both start states. A sequential pass
over one summary row per range then resolves each range's actual start state and record offset.
"""

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.sql import literal
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import create_local_df, stage
from joulebook.schema import source_column_names
from joulebook.sources import csv_files, folders, history
from joulebook.sources.csv_files import DEFAULT_HEADERS, Headers
from joulebook.sources.workspace import Workspace

DOWNLOAD_TABLE = "download"

# Possible start states of a byte range: outside (0) or inside (1) a quoted field.
_QUOTE_STATES = (0, 1)
_RANGE_WINDOW = "OVER (PARTITION BY range_start ORDER BY line_id)"


def load_download(
    workspace: Workspace,
    path: str,
    headers: Headers = DEFAULT_HEADERS,
    loaded_by: str | None = None,
) -> DataFrame:
    """Publish a UTF-8 CSV file as ``download``, update the load history and return the accepted typed records.

    Records are numbered from 1 regardless of how the file is split. Those with the wrong field count
    are quarantined in the ``accepted=false`` partition. An unchanged file is not parsed again.
    """
    spark = workspace.spark
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"CSV file not found: {path}")
    source_metadata = {
        "file_hash": folders.compute_md5(spark, path),
        "headers": dict(headers),
    }
    if not (
        workspace.has(DOWNLOAD_TABLE)
        and source_metadata.items() <= workspace.metadata(DOWNLOAD_TABLE).items()
    ):
        raw_records = _read_numbered_records(spark, path)
        header_fields = csv_files.parse_header(raw_records.where("record_no = 0"))
        records = csv_files.parse_numbered_records(
            raw_records.where("record_no > 0"), header_fields, headers
        )
        measures = {"accepted_rows": "count(if(accepted, 1, NULL))"}
        workspace.publish(
            DOWNLOAD_TABLE,
            records,
            ["accepted"],
            measures,
            header_fields=len(header_fields),
            **source_metadata,
        )

    stored_metadata = workspace.metadata(DOWNLOAD_TABLE)
    user = loaded_by or spark.sparkContext.sparkUser()
    file_stats = map(
        stored_metadata.get, ("file_hash", "accepted_rows", "header_fields")
    )
    history.record_content(
        workspace,
        DOWNLOAD_TABLE,
        history.ContentMetadata(path.rpartition("/")[2], *file_stats),
        user,
    )
    return csv_files.filter_accepted_records(workspace.read(DOWNLOAD_TABLE))


def as_reports(records: DataFrame) -> DataFrame:
    """Convert loaded records to the reports table schema, using ``record_no`` as ``report_id``."""
    return records.selectExpr("record_no AS report_id", *source_column_names())


def _read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``text`` and ``record_no`` of each record. The header is record 0."""
    lines = stage(_read_lines_with_quote_state(spark, path))
    numbered_lines = lookup_join(
        lines, _resolve_range_start_states(lines), ["range_start"]
    ).selectExpr(
        "earlier_records + begun[starts_inside] - 1 AS record_no",
        "inside_before[starts_inside] + inside_after[starts_inside] > 0 AS is_fragment",
        "struct(range_start, line_id, line) AS part",
    )
    single_line_records = numbered_lines.where(
        f"NOT is_fragment AND NOT {_is_empty_expr('part.line')}"
    ).select("record_no", "part.line")
    concat_exprs = {"line": "array_join(sort_array(collect_list(part)).line, '\\n')"}
    records = single_line_records.unionByName(
        summarize(numbered_lines.where("is_fragment"), ["record_no"], concat_exprs)
    )
    return records.selectExpr(
        "record_no",
        "if(endswith(line, '\\r'), left(line, length(line) - 1), line) AS text",
    )


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its quote state before and after and a running record count, per range start state."""
    lines = spark.read.text(folders.escape_glob(path), lineSep="\n").selectExpr(
        "_metadata.file_block_start AS range_start",
        "monotonically_increasing_id() AS line_id",
        "make_valid_utf8(value) AS line",
    )
    line_expr_by_state = {"if_outside": "line", "if_inside": """'"' || line"""}
    unclosed_quote_pattern = literal(csv_files.UNCLOSED_QUOTE_PATTERN)
    lines = derive_columns(
        lines,
        {
            name: f"int(({line_expr}) RLIKE {unclosed_quote_pattern})"
            for name, line_expr in line_expr_by_state.items()
        },
    )
    # A line preserves, toggles or overwrites the quote state. Only toggles since the last overwrite matter.
    lines = derive_columns(
        lines, {"swaps": f"sum(int(if_outside > if_inside)) {_RANGE_WINDOW}"}
    )
    lines = derive_columns(
        lines,
        {
            "setting": f"last(if(if_outside = if_inside, if_inside - swaps, NULL), true) {_RANGE_WINDOW}"
        },
    )
    for name, template in {
        "inside_after": "int(pmod(coalesce(setting, {case}) + swaps, 2))",
        "inside_before": f"lag(inside_after[{{case}}], 1, {{case}}) {_RANGE_WINDOW}",
        "begun": f"sum(int(inside_before[{{case}}] = 0 AND NOT {_is_empty_expr('line')})) {_RANGE_WINDOW}",
    }.items():
        lines = derive_columns(
            lines,
            {
                name: f"array({', '.join(template.format(case=state) for state in _QUOTE_STATES)})"
            },
        )
    return lines.select(
        "range_start", "line_id", "line", "inside_before", "inside_after", "begun"
    )


def _resolve_range_start_states(lines: DataFrame) -> DataFrame:
    range_ends = summarize(
        lines,
        ["range_start"],
        {name: f"max_by({name}, line_id)" for name in ("inside_after", "begun")},
    )
    start_states = []
    quote_state = 0
    record_offset = 0
    for range_end in sorted(range_ends.collect()):
        start_states.append((range_end.range_start, quote_state, record_offset))
        quote_state, record_offset = (
            range_end.inside_after[quote_state],
            record_offset + range_end.begun[quote_state],
        )
    return create_local_df(
        lines.sparkSession,
        start_states,
        "range_start bigint, starts_inside int, earlier_records bigint",
    )


def _is_empty_expr(line: str) -> str:
    return f"({line} IN ('', '\\r'))"
