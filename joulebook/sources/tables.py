"""Read input tables with explicit schemas. Each table is a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.operators.staging import create_local_df, ensure_parallelism
from joulebook.schema import CLEANED_TABLE, TABLE_SCHEMAS
from joulebook.sources import csv_files, folders
from joulebook.sources.downloads import as_reports, load_download
from joulebook.sources.workspace import Workspace


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read an input table by its name in ``TABLE_SCHEMAS``. A missing ``optional`` table is treated as empty."""
    if optional and not folders.exists(spark, f"{data_dir}/{name}.parquet"):
        return create_local_df(spark, [], TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _table_path(spark, data_dir, name)
    )


def read_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the typed building reports without applying any cleaning.

    ``data_dir`` may be a directory of tables, a CSV file or a workspace. A CSV file is loaded into the
    ``out_dir`` workspace and recorded in its load history. For a workspace, the cleaned table is
    read, with the dropped columns filled with nulls. This lets every analysis run directly on a
    download, and both before and after cleaning.
    """
    if is_csv_file(data_dir):
        return as_reports(load_download(Workspace(spark, out_dir), str(data_dir)))
    try:
        return read_table(spark, data_dir, "building_reports")
    except FileNotFoundError:
        workspace = Workspace(spark, data_dir)
        if not workspace.has(CLEANED_TABLE):
            raise
    empty_reports = create_local_df(spark, [], TABLE_SCHEMAS["building_reports"])
    return empty_reports.unionByName(
        workspace.read(CLEANED_TABLE), allowMissingColumns=True
    ).select(*empty_reports.columns)


def read_reports_repartitioned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the building reports, partitioned across the available cores, for jobs that process many columns."""
    return ensure_parallelism(
        read_reports(spark, data_dir, out_dir), "report_id", by_size=True
    )


def is_csv_file(path: str) -> bool:
    """Return whether a job's input path names a single CSV file rather than a directory."""
    return str(path).lower().endswith(".csv")


def read_deliveries(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> tuple[DataFrame, csv_files.Headers]:
    """Return the deliveries and their header mapping, reading ``csv_dir`` if given and the input tables otherwise."""
    if csv_dir:
        return csv_files.read_csv_folder(spark, csv_dir), csv_files.DEFAULT_HEADERS
    deliveries = ensure_parallelism(
        read_table(spark, data_dir, "report_files"), "delivery_id"
    )
    return deliveries, csv_files.get_header_mapping(
        read_table(spark, data_dir, "source_columns")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    path = folders.escape_glob(_table_path(spark, data_dir, name))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # A literal path must be a directory, whereas a glob can also match a single file.
    glob_pattern = path.removesuffix("parquet") + "{parquet}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_pattern)


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"Input table {name} not found at {path}")
    return path
