"""Model evaluation: metrics, errors by group, largest errors and residual diagnostics.

The DataFrame functions take rows with ``actual_log`` and ``predicted_log``, plus the grouping keys that
identify each set of predictions, such as a run or a split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.analysis.shapes import bin_number, box_figures
from joulebook.functions.aggregates import linear_fit, sample_std, variance_or_null
from joulebook.models.base import LABEL_COL, PREDICTION_COL
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import max_group_size, number_rows, top_k
from joulebook.operators.quantiles import medians
from joulebook.operators.reshape import derive_columns, expand, summarize
from joulebook.operators.staging import stage

RESIDUAL = f"({LABEL_COL} - {PREDICTION_COL})"
_RESIDUAL_TONS = f"expm1({LABEL_COL}) - expm1({PREDICTION_COL})"
_FIT_SLOPE, _FIT_INTERCEPT = linear_fit(LABEL_COL, PREDICTION_COL)


def r2_sql(prediction_expr: str) -> str:
    """Build the SQL expression for R-squared, the fraction of label variance that a prediction explains."""
    return f"1 - avg(pow({LABEL_COL} - {prediction_expr}, 2)) / {variance_or_null(LABEL_COL)}"


METRICS = {
    "n": "count(1)",
    "r2": r2_sql(PREDICTION_COL),
    "mae": f"avg(abs({RESIDUAL}))",
    "mse": f"avg(pow({RESIDUAL}, 2))",
    "rmse": f"sqrt(avg(pow({RESIDUAL}, 2)))",
    "mape": f"100 * avg(abs(try_divide({RESIDUAL}, {LABEL_COL})))",
    "n_zero": f"count_if({LABEL_COL} = 0)",
    "max_error": f"max(abs({RESIDUAL}))",
    "explained_variance": f"1 - var_pop({RESIDUAL}) / {variance_or_null(LABEL_COL)}",
    "fit_slope": _FIT_SLOPE,
    "fit_intercept": _FIT_INTERCEPT,
    "mae_tons": f"avg(abs({_RESIDUAL_TONS}))",
    "rmse_tons": f"sqrt(avg(pow({_RESIDUAL_TONS}, 2)))",
}


def metric_difference(a: float | None, b: float | None) -> float | None:
    """Return ``a - b``, or ``None`` if either metric is undefined."""
    return None if a is None or b is None else a - b


def error_metrics(predictions_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the single-pass error metrics, on the log scale and in tons.

    Percentage error is undefined for labels of 0; ``n_zero`` counts the rows excluded from ``mape``.
    """
    return summarize(predictions_df, keys, METRICS)


def full_error_metrics(
    predictions_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the metrics of :func:`error_metrics` plus the exact ``median_error``."""
    metric_names = list(METRICS)
    metric_names.insert(metric_names.index("max_error"), "median_error")
    metrics_df = medians(
        predictions_df, keys, {"median_error": f"abs({RESIDUAL})"}, also=METRICS
    )
    return metrics_df.select(*keys, *metric_names)


def errors_by_group(
    predictions_df: DataFrame, keys: Sequence[str], group_column: str
) -> DataFrame:
    """Summarize the distribution of absolute errors per group, ranked by descending mean error."""
    non_null_df = predictions_df.where(f"{group_column} IS NOT NULL")
    box_stats_df = box_figures(
        non_null_df, [*keys, group_column], f"abs({RESIDUAL})", keep=stage
    )
    ranked_df = number_rows(
        box_stats_df,
        keys,
        [F.round("mean", 9).desc(), group_column],
        "place",
        max_group_size(box_stats_df, keys),
    )
    stat_exprs = (
        "n",
        "mean AS mean_error",
        "q1",
        "median AS median_error",
        "q3",
        "n_outliers",
    )
    return ranked_df.selectExpr(
        *keys, group_column, *stat_exprs, "int(place) AS error_rank"
    )


def top_k_errors(
    predictions_df: DataFrame, keys: Sequence[str], id_column: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` rows per key with the largest absolute ``residual``, with their ``error_rank``."""
    residuals_df = derive_columns(predictions_df, {"residual": RESIDUAL})
    return top_k(
        residuals_df, keys, [F.abs("residual").desc(), id_column], k, "error_rank"
    )


def residual_bins(
    predictions_df: DataFrame, keys: Sequence[str], n_bins: int = 30
) -> DataFrame:
    """Bin residuals by residual value and by prediction, to show bias and heteroscedasticity."""
    axes = {"'residual'": RESIDUAL, "'predicted'": PREDICTION_COL}
    projections = [
        {"axis": axis, "x": x, "residual": RESIDUAL} for axis, x in axes.items()
    ]
    points_df = expand(predictions_df, projections, [*keys, PREDICTION_COL])
    axis_keys = [*keys, "axis"]
    ranges_df = stage(
        summarize(points_df, axis_keys, {"low": "min(x)", "high": "max(x)"})
    )
    binned_df = derive_columns(
        lookup_join(points_df, ranges_df, axis_keys),
        {"bin_no": bin_number("x", "low", "high", n_bins)},
    )
    aggregations = {
        "n": "count(1)",
        "mean_predicted": f"avg({PREDICTION_COL})",
        "mean_residual": "avg(residual)",
        "std_residual": sample_std("residual"),
    }
    return summarize(binned_df, [*axis_keys, "bin_no"], aggregations)
