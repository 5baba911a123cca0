"""Projections and aggregations built from SQL expressions, in wide or long format."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulebook.functions.sql import to_select_exprs, literal, quoted, struct_of


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert named SQL expressions to aliased columns."""
    return [F.expr(expr) for expr in to_select_exprs(expressions)]


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. Expressions resolve against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def summarize(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute named aggregates per group, or over the whole table if ``keys`` is empty."""
    return df.groupBy(*map(quoted, keys)).agg(*aliased_columns(aggregates))


def expand(
    df: DataFrame,
    row_exprs: Iterable[Mapping[str, str]],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into multiple rows, each defined by a mapping of output column to SQL expression."""
    structs = ", ".join(map(struct_of, row_exprs))
    return df.selectExpr(*map(quoted, id_columns), f"inline(array({structs}))")


def melt(
    df: DataFrame, series: Mapping[str, str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions into ``variable`` and ``value`` columns, dropping null values."""
    row_exprs = [
        {"variable": literal(name), "value": expr} for name, expr in series.items()
    ]
    return expand(df, row_exprs, id_columns).where("value IS NOT NULL")


def summary_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple rows of aggregates per group in a single pass over the wide table."""
    summary_df = summarize(
        df, keys, {"_rows": f"array({', '.join(map(struct_of, row_exprs))})"}
    )
    return summary_df.selectExpr(*map(quoted, keys), "inline(_rows)")
