"""Jobs that ingest, validate and audit the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.functions.sql import literal
from joulebook.operators.reshape import derive_columns
from joulebook.sources import csv_files, history
from joulebook.sources.downloads import DOWNLOAD_TABLE, load_download
from joulebook.sources.tables import read_deliveries, read_table, stream_table
from joulebook.sources.workspace import Workspace
from joulebook.streaming.file_versions import start_merge_stream, read_current_records


def ingest_report_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load CSV files with differing headers into a single table with the source schema.

    The table is published as ``records``. Records with the wrong number of fields are quarantined
    in its ``accepted=false`` partition, with their delivery ID, record number and raw text.
    """
    deliveries_df, headers = read_deliveries(spark, data_dir, csv_dir)
    published_df = Workspace(spark, out_dir).publish(
        "records",
        csv_files.parse_records(deliveries_df, headers),
        partition_by=["accepted"],
        measures={"rejected_rows": "count(rejected_text)"},
    )
    return csv_files.filter_accepted_records(published_df)


def load_csv_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    headers: csv_files.Headers = csv_files.DEFAULT_HEADERS,
) -> DataFrame:
    """Load one large CSV file, quarantine malformed records and add a load history entry.

    ``data_dir`` is the file path. Returns the accepted records with the entry's file hash and row count.
    """
    workspace = Workspace(spark, out_dir)
    records_df = load_download(workspace, str(data_dir), headers)
    entry = history.get_latest_entry(workspace, DOWNLOAD_TABLE)
    return derive_columns(
        records_df,
        {"file_hash": literal(entry.file_hash), "n_rows": f"{entry.n_rows}L"},
    )


def rejected_records(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Return rejected records with their source file and raw text so data owners can fix them."""
    records_df = csv_files.parse_records(
        *read_deliveries(spark, data_dir, csv_dir), keep=csv_files.FILE_KEY
    )
    return records_df.where("NOT accepted").select(
        *csv_files.FILE_KEY, *csv_files.RECORD_KEY, "rejected_text"
    )


def validate_report_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Check each delivery for the columns required for retraining and count parse failures."""
    return csv_files.validate_files(*read_deliveries(spark, data_dir, csv_dir))


def content_fingerprints(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Fingerprint each delivery's content to distinguish data changes from reformatting."""
    return csv_files.fingerprint_contents(*read_deliveries(spark, data_dir, csv_dir))


def audit_file_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Append deliveries with byte-level changes to the load history and return its portfolio entries."""
    workspace = Workspace(spark, out_dir)
    history.record_deliveries(workspace, read_deliveries(spark, data_dir, csv_dir)[0])
    return history.read_history(workspace).where(history.IS_DELIVERY)


def merge_file_versions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new deliveries and return the records of each file's latest version."""
    workspace = Workspace(spark, out_dir)
    headers = csv_files.get_header_mapping(
        read_table(spark, data_dir, "source_columns")
    )
    delivery_stream = stream_table(spark, data_dir, "report_files")
    start_merge_stream(workspace, delivery_stream, headers).awaitTermination()
    return read_current_records(workspace)
