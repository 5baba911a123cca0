"""Impute nulls with the group median or mode, falling back to the global value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from joulebook.functions.sql import literal, quoted
from joulebook.operators.joins import lookup_join
from joulebook.operators.quantiles import medians
from joulebook.operators.reshape import derive_columns, expand, summarize
from joulebook.operators.staging import materialize_summary
from joulebook.schema import require_columns


@dataclass(frozen=True)
class GroupFillValues:
    """Fitted fill values: a lookup table with one row per group, and a global fallback for each column."""

    group: str
    by_group: DataFrame
    overall: Mapping[str, Any]

    def apply(self, df: DataFrame, condition: str = "true") -> DataFrame:
        """Fill nulls in rows matching ``condition``. Non-null values are never changed."""
        require_columns(df, [self.group, *self.overall])
        fill_cols = {name: f"_fill_{i}" for i, name in enumerate(self.overall)}
        lookup_df = materialize_summary(self.by_group.withColumnsRenamed(fill_cols))
        joined = derive_columns(
            lookup_join(df, lookup_df, [self.group]), {"_fillable": condition}
        )
        fill_exprs = {}
        for name, fill_col in fill_cols.items():
            replacement = f"coalesce({fill_col}, {literal(self.overall[name])})"
            fill_exprs[name] = (
                f"coalesce({quoted(name)}, if(_fillable, {replacement}, NULL))"
            )
        return derive_columns(joined, fill_exprs).drop("_fillable", *fill_cols.values())


def fit_cascading_medians(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> tuple[GroupFillValues, dict[str, int]]:
    """Fit group medians, falling back to each column's global median after group-level imputation.

    Also returns the number of values this imputes per column. Nulls are counted first so that each
    step computes medians only for the columns that need them.
    """
    null_stats = _count_fillable_nulls(df, group_col, columns)
    fillable_cols = {row.name for row in null_stats if row.n_filled}
    value_exprs = {
        name: quoted(name) if name in fillable_cols else "NULL" for name in columns
    }
    n_rows, largest_group = (
        (null_stats[0].n_rows, null_stats[0].largest_group) if null_stats else (0, 0)
    )
    group_medians = materialize_summary(
        medians(
            df.where(f"{quoted(group_col)} IS NOT NULL"),
            [group_col],
            value_exprs,
            largest_group=largest_group,
        )
    )

    global_medians = dict.fromkeys(columns)
    fallback_exprs = {
        row.name: value_exprs[row.name]
        for row in null_stats
        if row.n_filled and row.left_open
    }
    if fallback_exprs:
        group_imputed = GroupFillValues(group_col, group_medians, global_medians).apply(
            df
        )
        global_medians = (
            global_medians
            | medians(group_imputed, [], fallback_exprs, largest_group=n_rows)
            .first()
            .asDict()
        )
    n_filled = dict.fromkeys(columns, 0) | {
        row.name: row.n_filled for row in null_stats
    }
    return GroupFillValues(group_col, group_medians, global_medians), n_filled


def fit_medians(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    min_group_size: int = 1,
    non_null_cols: Sequence[str] = (),
) -> tuple[GroupFillValues, list[str]]:
    """Fit group medians, falling back to the global median of the non-null values.

    Also returns the columns that contain only integer values. Medians are skipped for
    ``non_null_cols``, which will never need imputation.
    """
    require_columns(df, [group_col, *columns])
    value_exprs = {name: quoted(name) for name in columns}
    integer_checks = ", ".join(
        f"bool_and({expr} = rint({expr}))" for expr in value_exprs.values()
    )
    extra_aggs = {"_rows": "count(1)", "_whole": f"array({integer_checks})"}
    value_exprs |= dict.fromkeys(non_null_cols, "NULL")
    stats_df = materialize_summary(
        medians(
            _with_global_group(df, group_col),
            ["_overall", group_col],
            value_exprs,
            extra_aggs,
        )
    )
    global_stats = stats_df.where("_overall").first()
    integer_cols = [
        name
        for i, name in enumerate(columns)
        if global_stats and global_stats["_whole"][i]
    ]
    return (
        _build_fill_values(stats_df, group_col, columns, min_group_size),
        integer_cols,
    )


def fit_modes(
    df: DataFrame, group_col: str, columns: Sequence[str], min_group_size: int = 1
) -> GroupFillValues:
    """Fit the per-group and global mode of each column, breaking ties by the smallest value."""
    require_columns(df, [group_col, *columns])
    group_keys = ["_overall", group_col]
    unpivot_exprs = [
        {"_column": literal(name), "_label": quoted(name)} for name in columns
    ]
    counts = (
        expand(df, unpivot_exprs, [group_col])
        .groupBy(quoted(group_col), "_column", "_label")
        .count()
    )
    counts = summarize(
        _with_global_group(counts, group_col),
        [*group_keys, "_column", "_label"],
        {"_n": "sum(count)"},
    )
    mode_exprs = {
        name: "min_by(_label, struct(-_n, _label))"
        f" FILTER (WHERE _column = {literal(name)} AND _label IS NOT NULL)"
        for name in columns
    }
    stats_df = materialize_summary(
        summarize(
            counts, group_keys, {"_rows": f"sum(_n) / {len(columns)}", **mode_exprs}
        )
    )
    return _build_fill_values(stats_df, group_col, columns, min_group_size)


def _count_fillable_nulls(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> list[Row]:
    """Count the fillable nulls per column and flag columns that group medians alone cannot fill."""
    count_aliases = {name: f"_known_{i}" for i, name in enumerate(columns)}
    count_exprs = {
        alias: f"count({quoted(name)})" for name, alias in count_aliases.items()
    }
    group_counts = summarize(df, [group_col], {"_rows": "count(1)", **count_exprs})
    unpivot_exprs = [
        {
            "name": literal(name),
            "known": alias,
            "size": "_rows",
            "ungrouped": f"{quoted(group_col)} IS NULL",
        }
        for name, alias in count_aliases.items()
    ]
    agg_exprs = {
        "n_filled": "if(sum(known) > 0, sum(size - known), 0)",
        "left_open": "bool_or(known < size AND (ungrouped OR known = 0))",
        "n_rows": "sum(size)",
        "largest_group": "max(size)",
    }
    return sorted(
        summarize(expand(group_counts, unpivot_exprs), ["name"], agg_exprs).collect()
    )


def _with_global_group(df: DataFrame, group_col: str) -> DataFrame:
    """Emit each row twice: once in its own group and once in a global group covering all rows."""
    exploded = derive_columns(df, {"_overall": "explode(array(false, true))"})
    return derive_columns(
        exploded, {group_col: f"if(_overall, NULL, {quoted(group_col)})"}
    )


def _build_fill_values(
    stats_df: DataFrame, group_col: str, columns: Sequence[str], min_group_size: int
) -> GroupFillValues:
    global_stats = stats_df.where("_overall").first()
    group_stats = stats_df.where(
        f"{quoted(group_col)} IS NOT NULL AND _rows >= {min_group_size}"
    )
    return GroupFillValues(
        group_col,
        materialize_summary(group_stats.select(*map(quoted, [group_col, *columns]))),
        {name: global_stats[name] if global_stats else None for name in columns},
    )
