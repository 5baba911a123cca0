"""Running totals, row numbers and top-k selection for groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joulebook.functions.sql import quoted
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import materialize_summary, stage

WINDOW_ROWS = 100_000

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_exprs: Mapping[str, str],
    largest_group: float = math.inf,
) -> DataFrame:
    """Add a per-group cumulative sum of each named expression, including the current row.

    A window partitioned by the keys sends each group to a single task, so it is used only if the
    DataFrame is local or the caller supplies a small ``largest_group`` row count. Otherwise the rows
    are range-partitioned and each partition is offset by the sum of the preceding ones. The
    partitions are staged because their boundaries are sampled and must not be recomputed.
    """
    if largest_group <= WINDOW_ROWS or df.isLocal():
        return _window_running_totals(df, keys, order_by, value_exprs)

    quoted_keys = [quoted(key) for key in keys]
    partitioned = df.repartitionByRange(*quoted_keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = stage(partitioned)
    range_keys = [*keys, "_range"]
    offset_cols = {name: f"_start_{i}" for i, name in enumerate(value_exprs)}
    preceding_window = (
        f"{'PARTITION BY ' if keys else ''}{', '.join(quoted_keys)} ORDER BY _range"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = summarize(
        partitioned,
        range_keys,
        {
            offset_cols[
                name
            ]: f"sum(sum({value_exprs[name]})) OVER ({preceding_window})"
            for name in value_exprs
        },
    )
    repartitioned = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), "_range"
    )
    partial_totals = lookup_join(
        _window_running_totals(repartitioned, range_keys, order_by, value_exprs),
        materialize_summary(offsets),
        range_keys,
    )
    total_exprs = {
        name: f"{quoted(name)} + coalesce({offset_col}, 0)"
        for name, offset_col in offset_cols.items()
    }
    return derive_columns(partial_totals, total_exprs).drop(
        "_range", *offset_cols.values()
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    name: str,
    largest_group: float = math.inf,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return running_totals(df, keys, order_by, {name: "1"}, largest_group)


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return (
        df.groupBy(*map(quoted, keys))
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, name: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row numbers.

    Spark limits each group to ``k`` rows per task before the shuffle, so this is safe for large groups.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    )
    return df.withColumn(name, row_number).where(f"{quoted(name)} <= {k}")


def _window_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_exprs: Mapping[str, str]
) -> DataFrame:
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            name: F.expr(f"sum({expr})").over(cumulative_window)
            for name, expr in value_exprs.items()
        }
    )
