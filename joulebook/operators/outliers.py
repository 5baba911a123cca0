"""Per-group outlier detection using log-scale z-scores and interquartile range (IQR) fences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from joulebook.functions.aggregates import variance_or_null
from joulebook.functions.sql import array_of, clip_lower, flag, literal, quoted
from joulebook.operators.joins import lookup_join
from joulebook.operators.quantiles import QUARTILES, quantiles
from joulebook.operators.reshape import derive_columns, summarize, summary_rows
from joulebook.operators.staging import materialize_summary


def iqr_fences_sql(q1: str, q3: str, multiplier: float) -> tuple[str, str]:
    """Return SQL for the lower and upper fences, ``multiplier`` IQRs below ``q1`` and above ``q3``."""
    margin = f"{literal(multiplier)} * ({q3} - {q1})"
    return f"{q1} - {margin}", f"{q3} + {margin}"


def score_outliers(
    df: DataFrame,
    group_col: str,
    zscore_cols: Sequence[str] = (),
    iqr_cols: Sequence[str] = (),
    zscore_threshold: float = 4.0,
    multiplier: float = 4.0,
    min_group_size: int = 6,
) -> DataFrame:
    """Add z-scores ``z_<column>`` of ``ln(1 + max(x, 0))`` and outlier flags ``far_<column>`` and ``iqr_<column>``.

    Groups with fewer than ``min_group_size`` values are too small to score reliably, so their scores
    and flags are 0. Rows with a null group key get null scores and are not flagged. Statistics for all
    columns are computed in one aggregation and joined back, so the input rows are not shuffled.
    """
    if not (zscore_cols or iqr_cols):
        return df
    fence_exprs, score_exprs = {}, {}
    for name in zscore_cols:
        zscore = f"({_log1p_sql(name)} - {_stat_column('mean', name)}) / {_stat_column('std', name)}"
        score_exprs[f"z_{name}"] = (
            f"if({_stat_column('size', name)} < {min_group_size}, 0D, {zscore})"
        )
    for name in iqr_cols:
        quartiles = _stat_column("quartiles", name)
        meets_min_size = f"{_stat_column('size', name)} >= {min_group_size}"
        for side, fence in zip(
            ("low", "high"),
            iqr_fences_sql(f"{quartiles}[0]", f"{quartiles}[1]", multiplier),
            strict=True,
        ):
            fence_exprs[f"_{side}_{name}"] = f"if({meets_min_size}, {fence}, NULL)"
        score_exprs[f"iqr_{name}"] = flag(
            f"{quoted(name)} NOT BETWEEN {_stat_column('low', name)} AND {_stat_column('high', name)}"
        )

    stats_df = materialize_summary(
        derive_columns(
            _group_statistics(df, group_col, zscore_cols, iqr_cols), fence_exprs
        )
    )
    scored = derive_columns(lookup_join(df, stats_df, [group_col]), score_exprs).drop(
        *stats_df.drop(group_col).columns
    )
    zscore_flags = {
        f"far_{name}": flag(f"abs({quoted(f'z_{name}')}) > {literal(zscore_threshold)}")
        for name in zscore_cols
    }
    return derive_columns(scored, zscore_flags)


def approximate_fences(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    multiplier: float = 4.0,
    min_group_size: int = 6,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quartiles and IQR fences per group and column in one pass, using fixed-size sketches.

    The relative rank error of each estimate is at most about ``1 / accuracy``.
    """
    sketch_exprs = [
        {
            "variable": literal(name),
            "n": f"count({quoted(name)})",
            "q": f"approx_percentile(double({quoted(name)}), {array_of(QUARTILES)}, {accuracy})",
        }
        for name in columns
    ]
    estimates = summary_rows(
        df.where(f"{quoted(group_col)} IS NOT NULL"), sketch_exprs, [group_col]
    )
    low_fence, high_fence = iqr_fences_sql("q[0]", "q[2]", multiplier)
    stat_exprs = {
        "q1": "q[0]",
        "median": "q[1]",
        "q3": "q[2]",
        "low_fence": f"if(n >= {min_group_size}, {low_fence}, NULL)",
        "high_fence": f"if(n >= {min_group_size}, {high_fence}, NULL)",
    }
    return derive_columns(estimates.where("n > 0"), stat_exprs).drop("q")


def _group_statistics(
    df: DataFrame, group_col: str, zscore_cols: Sequence[str], iqr_cols: Sequence[str]
) -> DataFrame:
    """Compute one row of statistics per group, in columns named ``_<stat>_<column>``."""
    log_exprs = {f"_log_{name}": _log1p_sql(name) for name in zscore_cols}
    transformed = derive_columns(
        df.where(f"{quoted(group_col)} IS NOT NULL"), log_exprs
    )
    agg_exprs = {
        f"_size_{name}": f"count({quoted(name)})" for name in (*zscore_cols, *iqr_cols)
    }
    for name in zscore_cols:
        agg_exprs[f"_mean_{name}"] = f"avg({_stat_column('log', name)})"
        agg_exprs[f"_std_{name}"] = (
            f"sqrt({variance_or_null(_stat_column('log', name))})"
        )
    if not iqr_cols:
        return summarize(transformed, [group_col], agg_exprs)
    value_exprs = {f"_quartiles_{name}": quoted(name) for name in iqr_cols}
    return quantiles(
        transformed, [group_col], value_exprs, (0.25, 0.75), also=agg_exprs
    )


def _log1p_sql(column: str) -> str:
    return f"log1p({clip_lower(quoted(column), 0.0)})"


def _stat_column(stat: str, column: str) -> str:
    return quoted(f"_{stat}_{column}")
