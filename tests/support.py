"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joulebook.models.layout import Layout, with_features
from joulebook.operators.staging import stage
from joulebook.plans.sql import load_statement
from joulebook.schema import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {table.stem} AS FROM '{table / '*.parquet' if table.is_dir() else table}'"
        )
    return connection


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as dictionaries without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def make_df(spark, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dictionaries, given a DDL schema or input table name. Missing keys become null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, table_name),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def run_concurrently(actions: Mapping[str, Callable]) -> Iterator[dict[str, Future]]:
    """Run independent jobs concurrently for a fixture, since a single job leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(action) for name, action in actions.items()}
    pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-8
) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in [*actual, *expected]
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list:
        exact_values = [
            repr(row[name]) for name in sorted(row) if name not in float_columns
        ]
        return exact_values + [row[name] or 0 for name in sorted(float_columns)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if name in float_columns and None not in (value, actual_row[name]):
                matches = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                matches = actual_row[name] == value
            assert (
                matches
            ), f"{name}: {actual_row[name]!r} instead of {value!r} in {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a job's schema and rows match those of its DuckDB reference query."""
    reference = connect_duckdb(data_dir).sql(load_statement(query_name))
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in reference.types
    ]
    assert result.dtypes == list(zip(reference.columns, types, strict=True))
    expected = [
        dict(zip(reference.columns, row, strict=True)) for row in reference.fetchall()
    ]
    assert expected
    assert_same_rows(result, expected)


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema)))
    )


def make_model_rows(spark, n_rows, levels=20):
    """Generate preprocessed rows with three numeric and two categorical features, one with unseen categories."""
    draws = [
        f"pmod(xxhash64(id, {salt}), {size})"
        for salt, size in enumerate([levels] * 3 + [4, 2, 1000])
    ]
    feature_exprs = [
        *(f"{draw} / {levels}" for draw in draws[:3]),
        f"{draws[3]} - 1",
        f"{draws[4]} + 3",
    ]
    label_expr = f"4 * {feature_exprs[0]} + sin(6 * {feature_exprs[1]}) + 2 * int({draws[3]} = 2) + {draws[5]} / 3000"
    df = spark.range(n_rows).selectExpr(
        "id", "id AS report_id", f"{label_expr} AS actual_log"
    )
    return stage(
        with_features(df, feature_exprs, Layout([*"xyzabcde"], [*"xyzuuuvv"], 3)).drop(
            "id"
        )
    )
