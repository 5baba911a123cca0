"""Compare a measure across the groups of one or more factors."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.functions.aggregates import sample_std
from joulebook.functions.distributions import (
    f_sf,
    zero_negligible_p_value,
    studentized_range_sf,
)
from joulebook.functions.sql import all_not_null, any_of, literal
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import number_rows
from joulebook.operators.quantiles import medians, quantiles
from joulebook.operators.reshape import derive_columns, expand, summarize
from joulebook.operators.staging import create_local_df, materialize_summary

_GROUP_KEYS = ["factor", "label"]
_GROUP_AGGREGATES = {
    "n_rows": "count(1)",
    "n": "count(value)",
    "mean": "avg(value)",
    "std": sample_std("value"),
}


@dataclass(frozen=True)
class Factor:
    """A grouping factor. ``label`` is a SQL expression that is null for rows in no group.

    Groups can be limited to the ``top`` most frequent or to those with at least ``min_rows`` rows.
    Rows with a null measure count towards both limits.
    """

    label: str
    top: int | None = None
    min_rows: int = 1


def compare_groups(
    df: DataFrame, factors: Mapping[str, Factor], value: str
) -> DataFrame:
    """Compute count, mean, median and standard deviation per group, ranked by median within each factor."""
    groups_df = medians(
        _explode_factor_labels(df, factors, value),
        _GROUP_KEYS,
        {"median": "value"},
        also=_GROUP_AGGREGATES,
    )
    ranked_df = number_rows(
        _filter_eligible_groups(groups_df, factors),
        ["factor"],
        [F.desc("median"), "label"],
        "place",
    )
    return ranked_df.selectExpr(
        *_GROUP_KEYS, "n", "mean", "median", "std", "int(place) AS place"
    )


def analyse_variance(
    df: DataFrame, factors: Mapping[str, Factor], value: str, alpha: float = 0.05
) -> DataFrame:
    """Run a one-way ANOVA per factor in a single pass over the table."""
    groups_df = _filter_eligible_groups(
        summarize(
            _explode_factor_labels(df, factors, value), _GROUP_KEYS, _GROUP_AGGREGATES
        ),
        factors,
    )
    grand_means_df = materialize_summary(
        summarize(groups_df, ["factor"], {"grand_mean": "sum(n * mean) / sum(n)"})
    )
    aggregates = {
        "n_groups": "count(1)",
        "between": "sum(n * pow(mean - grand_mean, 2))",
        "within": "sum((n - 1) * std * std)",
        "n": "sum(n)",
    }
    totals_df = summarize(
        lookup_join(groups_df, grand_means_df, ["factor"]), ["factor"], aggregates
    )
    factors_df = create_local_df(df.sparkSession, zip(factors), "factor string")
    totals_df = factors_df.join(totals_df, "factor", "left").fillna(0)

    dofs = "(n_groups - 1)", "(n - n_groups)"
    f_stat_expr = f"if(n_groups > 1 AND within > 0, `between` / {dofs[0]} / (within / {dofs[1]}), NULL)"
    results_df = derive_columns(
        derive_columns(totals_df, {"f_stat": f_stat_expr}), {"p": f_sf("f_stat", *dofs)}
    )
    return results_df.selectExpr(
        "factor",
        "n",
        "n_groups",
        "f_stat",
        f"{zero_negligible_p_value('p')} AS p_value",
        f"p < {literal(alpha)} AS significant",
    )


def compare_pairs(
    df: DataFrame, label: str, value: str, top: int = 15, alpha: float = 0.05
) -> DataFrame:
    """Run Tukey's HSD test on each pair of the ``top`` most frequent groups.

    Spark aggregates the table to one row per group; the pairs are built on the driver.
    """
    factors = {"only": Factor(label, top=top)}
    groups_df = _filter_eligible_groups(
        summarize(
            _explode_factor_labels(df, factors, value), _GROUP_KEYS, _GROUP_AGGREGATES
        ),
        factors,
    )
    groups = sorted(groups_df.collect(), key=lambda group: group.label)
    pairs = list(combinations(groups, 2))
    dof = sum(group.n - 1 for group in groups)
    ss_within = sum((group.n - 1) * group.std**2 for group in groups if group.std)

    results = [(None, None, None)] * len(pairs)
    if pairs and ss_within > 0:
        standard_errors = np.sqrt(
            [ss_within / dof / 2 * (1 / a.n + 1 / b.n) for a, b in pairs]
        )
        q = np.abs([b.mean - a.mean for a, b in pairs]) / standard_errors
        p = studentized_range_sf(q, len(groups), dof)
        results = zip(q.tolist(), p.tolist(), (p < alpha).tolist(), strict=True)
    rows = [
        (a.label, b.label, a.n, b.n, b.mean - a.mean, *result)
        for (a, b), result in zip(pairs, results, strict=True)
    ]
    schema = (
        "label_a string, label_b string, n_a bigint, n_b bigint, mean_diff double, "
        "q_stat double, p_adjusted double, reject boolean"
    )
    return create_local_df(df.sparkSession, rows, schema)


def rank_group_means(
    df: DataFrame, label: str, value: str, high_quantile: float = 0.9
) -> DataFrame:
    """Rank groups by mean, setting ``is_high`` for those at or above the given quantile of the means."""
    valid_df = df.where(all_not_null(label, value)).selectExpr(
        f"{label} AS label", f"{value} AS value"
    )
    means_df = materialize_summary(
        summarize(valid_df, ["label"], {"n": "count(1)", "mean": "avg(value)"})
    )
    threshold = quantiles(means_df, [], {"q": "mean"}, [high_quantile]).first().q[0]
    ranked_df = number_rows(means_df, [], [F.round("mean", 6).desc(), "label"], "place")
    return derive_columns(
        ranked_df, {"place": "int(place)", "is_high": f"mean >= {literal(threshold)}"}
    )


def _explode_factor_labels(
    df: DataFrame, factors: Mapping[str, Factor], value: str
) -> DataFrame:
    projections = [
        {
            "factor": literal(name),
            "label": f"string({factor.label})",
            "value": f"double({value})",
        }
        for name, factor in factors.items()
    ]
    return expand(df, projections).where("label IS NOT NULL")


def _filter_eligible_groups(
    groups_df: DataFrame, factors: Mapping[str, Factor]
) -> DataFrame:
    """Keep the groups that satisfy their factor's limits and have at least one non-null value."""
    groups_df = materialize_summary(groups_df)
    conditions = []
    for name, factor in factors.items():
        condition = f"factor = {literal(name)} AND n_rows >= {factor.min_rows}"
        if factor.top is not None:
            top_groups = (
                groups_df.where(condition)
                .orderBy(F.desc("n_rows"), "label")
                .take(factor.top)
            )
            condition += " AND " + any_of(
                f"label = {literal(row.label)}" for row in top_groups
            )
        conditions.append(condition)
    return materialize_summary(groups_df.where(f"n > 0 AND {any_of(conditions)}"))
