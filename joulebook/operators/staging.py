"""Materialize intermediate results so that they are computed once and survive executor loss."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from datetime import datetime
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joulebook.sources.folders import new_scratch_path

LOCAL_ROWS = 10_000
MAX_LOCAL_BYTES = 16 * 2**20
LARGE_INPUT_BYTES = 256 * 2**20
MAX_CONCURRENT_ACTIONS = 6
# The JVM does not JIT-compile methods larger than this.
MAX_CODEGEN_METHOD_BYTES = 8000

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

T = TypeVar("T")


def stage(df: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Truncate lineage by writing the DataFrame to the shared checkpoint directory and reading it back.

    Uses Parquet so that later scans benefit from column pruning.
    """
    path = new_scratch_path(df.sparkSession)
    make_writer(df).options(**options or {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet dictionary encoding enabled only for string columns.

    On numeric measurements, dictionary encoding doubles the write time and saves little space.
    """
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.write.option("parquet.enable.dictionary", False).options(
        **dictionary_options
    )


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a summary that is usually small, such as one row per category.

    A result within ``LOCAL_ROWS`` and ``MAX_LOCAL_BYTES`` becomes a local relation, which tells
    downstream operators that it is small. A larger result is staged. If the input is large, the
    summary is staged before its size is checked, so the input is scanned only once in either case.
    """
    if df.isLocal():
        return df
    if is_staged := has_large_input(df):
        df = stage(df)
    rows = df.take(LOCAL_ROWS + 1)
    if len(rows) <= LOCAL_ROWS:
        table = _to_arrow_table([map(_to_arrow_value, row) for row in rows], df.schema)
        if table.nbytes <= MAX_LOCAL_BYTES:
            return df.sparkSession.createDataFrame(table, df.schema)
    return df if is_staged else stage(df)


def has_large_input(df: DataFrame) -> bool:
    """Return whether the plan's stored input size is unknown or exceeds ``LARGE_INPUT_BYTES``. Runs no Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
        > LARGE_INPUT_BYTES
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Iterable], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few rows, using Arrow to bypass the Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def ensure_parallelism(df: DataFrame, key: str, by_size: bool = False) -> DataFrame:
    """Repartition by ``key`` if the scan would use at most half the cores; otherwise return ``df`` unchanged.

    A file with a single row group yields only one non-empty split, so when there are few
    partitions, only non-empty ones are counted. With ``by_size``, Spark chooses the partition
    count from the data size, which suits workloads with a low compute cost per byte.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_cores / 2 < n_partitions <= n_cores:
        n_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    if n_partitions > n_cores / 2:
        return df
    return df.repartition(key) if by_size else df.repartition(n_cores, key)


def compute_num_tasks(spark: SparkSession, amount: float, per_task: float) -> int:
    """Return the task count: ``amount / per_task`` rounded up to a positive multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(amount / per_task / n_cores), 1)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Cap the whole-stage codegen method size so that wide queries avoid methods too large to JIT-compile.

    Results are unaffected, and the session's original limit is restored on exit.
    """
    if (
        original_limit := int(spark.conf.get(_HUGE_METHOD_LIMIT_KEY))
    ) <= MAX_CODEGEN_METHOD_BYTES:
        yield
        return
    spark.conf.set(_HUGE_METHOD_LIMIT_KEY, MAX_CODEGEN_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, original_limit)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _to_arrow_table(rows: Iterable[Iterable], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def _to_arrow_value(value: Any) -> Any:
    """Convert a collected value for Arrow. Spark returns timestamps in the driver's local time zone."""
    if isinstance(value, Row):
        return {name: _to_arrow_value(field) for name, field in value.asDict().items()}
    if isinstance(value, list):
        return [_to_arrow_value(item) for item in value]
    return value.astimezone() if isinstance(value, datetime) else value
