"""Normality tests: D'Agostino-Pearson, Jarque-Bera and Kolmogorov-Smirnov."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from joulebook.functions.aggregates import is_non_constant
from joulebook.functions.distributions import (
    kolmogorov_sf,
    normal_cdf,
    zero_negligible_p_value,
)
from joulebook.functions.sql import literal
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import running_totals
from joulebook.operators.reshape import derive_columns, melt, summarize, summary_rows
from joulebook.operators.staging import create_local_df, materialize_summary

MIN_SAMPLE_SIZE = 8


def assess_normality(
    df: DataFrame, series: Mapping[str, str], alpha: float = 0.05
) -> DataFrame:
    """Run the D'Agostino-Pearson, Jarque-Bera and Kolmogorov-Smirnov tests on each named series.

    A series that is constant or has fewer than ``MIN_SAMPLE_SIZE`` values gets null results.
    """
    moments_df = materialize_summary(
        summary_rows(
            df, [_moment_aggregates(name, value) for name, value in series.items()]
        )
    )
    rows = [
        (
            row.variable,
            name,
            row.n,
            statistic_fn(row.n, row.skewness, row.kurtosis) if row.testable else None,
        )
        for row in moments_df.collect()
        for name, statistic_fn in (
            ("dagostino", k_squared),
            ("jarque_bera", jarque_bera),
        )
    ]
    schema = "variable string, test_name string, n bigint, statistic double"
    moment_tests_df = derive_columns(
        create_local_df(df.sparkSession, rows, schema), {"p": "exp(-statistic / 2)"}
    )

    ks_statistics_df = _compute_ks_statistics(
        melt(df, series), materialize_summary(moments_df.where("testable"))
    )
    ks_tests_df = moments_df.join(ks_statistics_df, "variable", "left").selectExpr(
        "variable",
        "'kolmogorov_smirnov' AS test_name",
        "n",
        "statistic",
        f"{kolmogorov_sf('sqrt(n) * statistic')} AS p",
    )
    result_exprs = {
        "p_value": zero_negligible_p_value("p"),
        "looks_normal": f"p > {literal(alpha)}",
    }
    return derive_columns(moment_tests_df.unionByName(ks_tests_df), result_exprs).drop(
        "p"
    )


def _moment_aggregates(name: str, value: str) -> dict[str, str]:
    testable_expr = f"count({value}) >= {MIN_SAMPLE_SIZE} AND {is_non_constant(value)}"
    return {
        "variable": literal(name),
        "n": f"count({value})",
        "testable": testable_expr,
        "mean": f"avg({value})",
        "std": f"stddev_samp({value})",
        "skewness": f"if({testable_expr}, skewness({value}), NULL)",
        "kurtosis": f"if({testable_expr}, kurtosis({value}), NULL)",
    }


def _compute_ks_statistics(
    values_df: DataFrame, moments_df: DataFrame, n_buckets: int = 2048
) -> DataFrame:
    """Compute each variable's exact Kolmogorov-Smirnov statistic against its fitted normal distribution.

    A histogram bounds the distance between the CDFs in each bucket. Only buckets whose upper bound
    reaches the largest lower bound can contain the maximum, so only their values are sorted.
    """
    zscores_df = derive_columns(
        lookup_join(values_df, moments_df, ["variable"], "inner"),
        {"z": "(value - mean) / std"},
    )
    cdf_df = zscores_df.selectExpr("variable", "n", f"{normal_cdf('z')} AS share")
    cdf_df = derive_columns(cdf_df, {"bucket": f"floor(share * {n_buckets})"})
    bucket_keys = ["variable", "n", "bucket"]
    aggregates = {"size": "count(1)", "low": "min(share)", "high": "max(share)"}
    histogram_df = materialize_summary(summarize(cdf_df, bucket_keys, aggregates))
    histogram_df = running_totals(
        histogram_df, ["variable"], ["bucket"], {"upto": "size"}
    )
    bounds = {
        "before": "upto - size",
        "at_most": "greatest(upto / n - low, high - (upto - size) / n)",
        "reached": "max(greatest(upto / n - high, low - (upto - size) / n))"
        " OVER (PARTITION BY variable)",
    }
    candidates_df = materialize_summary(
        derive_columns(histogram_df, bounds)
        .where("at_most >= reached")
        .select(*bucket_keys, "before", "size")
    )
    max_bucket_size = candidates_df.selectExpr("coalesce(max(size), 0)").first()[0]

    ecdf_df = (
        lookup_join(cdf_df, candidates_df, bucket_keys, "inner")
        .groupBy(*bucket_keys, "before", "share")
        .count()
    )
    ecdf_df = running_totals(
        ecdf_df, bucket_keys, ["share"], {"upto": "count"}, max_bucket_size
    )
    distance_expr = (
        "greatest((before + upto) / n - share, share - (before + upto - count) / n)"
    )
    return summarize(ecdf_df, ["variable"], {"statistic": f"max({distance_expr})"})


def jarque_bera(n: int, skewness: float, kurtosis: float) -> float:
    """Compute the Jarque-Bera statistic from population skewness and excess kurtosis."""
    return n / 6 * (skewness**2 + kurtosis**2 / 4)


def k_squared(n: int, skewness: float, kurtosis: float) -> float:
    """Compute the omnibus K-squared statistic of D'Agostino, Belanger and D'Agostino (1990)."""
    return _skewness_zscore(n, skewness) ** 2 + _kurtosis_zscore(n, kurtosis) ** 2


def _skewness_zscore(n: int, skewness: float) -> float:
    standardised = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta - 1)) - 1
    scaled = standardised * math.sqrt((w_squared - 1) / 2)
    return math.asinh(scaled) / math.sqrt(math.log(w_squared) / 2)


def _kurtosis_zscore(n: int, excess_kurtosis: float) -> float:
    """Convert excess kurtosis to a z-score using the transformation of Anscombe and Glynn (1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (excess_kurtosis + 6 / (n + 1)) / math.sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    dof = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    cube_root = math.cbrt((1 - 2 / dof) / (1 + standardised * math.sqrt(2 / (dof - 4))))
    return (1 - 2 / (9 * dof) - cube_root) / math.sqrt(2 / (9 * dof))
