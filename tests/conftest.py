"""Fixtures for a shared Spark session, the sample tables, and a copy of them with dirty data."""

import os
from pathlib import Path

import pytest

from joulebook.operators import joins, matrices, ordering, quantiles, staging
from joulebook.plans.cleaning import clean_reports
from joulebook.schema import TABLE_SCHEMAS, source_column_names
from joulebook.session import build_session
from joulebook.sources.workspace import Workspace
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            # Tests run many tiny queries, so the optimising JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    """Copy the sample tables, injecting edge-case labels, scattered nulls and many duplicates of one report."""
    data_dir = tmp_path_factory.mktemp("rough")
    connection = connect_duckdb(small_dir)
    edge_case_labels = "['All', 'Others', '', 'missing', 'it''s ${x} \\', chr(160) || 'DownTown' || chr(9)]"
    label_exprs = ", ".join(
        f"coalesce({edge_case_labels}[(1 + hash(report_id, '{column}') % 150)::INT], {column}) AS {column}"
        for column in ("primary_property_type", "neighborhood")
    )
    null_exprs = ", ".join(
        f"if(md5_number(report_id || '{column}') % 60 = 0, NULL, {column}) AS {column}"
        for column in source_column_names()[2:]
    )
    reports_sql = f"""
        SELECT * REPLACE ({null_exprs}) FROM (SELECT * REPLACE ({label_exprs}) FROM building_reports)
        UNION ALL
        SELECT * REPLACE (unnest(range(-1500, 0)) AS report_id) FROM (
            FROM building_reports WHERE primary_property_type = 'Large Office' AND compliance_status = 'Compliant'
            ORDER BY report_id LIMIT 1)
    """
    for table_name in TABLE_SCHEMAS:
        relation = connection.sql(
            reports_sql if table_name == "building_reports" else f"FROM {table_name}"
        )
        relation.write_parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="session")
def cleaned_workspace(spark, rough_dir, tmp_path_factory):
    """Return a workspace containing the output of the cleaning job."""
    out_dir = str(tmp_path_factory.mktemp("cleaned"))
    clean_reports(spark, rough_dir, out_dir)
    return Workspace(spark, out_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 50)
    monkeypatch.setattr(quantiles, "BUCKETS_PER_PASS", 16)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(joins, "KEY_SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(staging, "LOCAL_ROWS", 3)
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 5)
    monkeypatch.setattr(matrices, "FAN_IN", 2)
