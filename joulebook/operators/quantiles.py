"""Exact per-group quantiles that never load a large group into a single task.

Spark's ``percentile`` keeps all distinct values of a group in memory, and ``approx_percentile``
is not exact. This module first computes group sizes, along with any additional aggregates. If all
groups are small, each is sorted within a task. Otherwise it uses iterative histogram refinement: each
pass counts the values per bucket, keeps only the buckets that contain a target rank and subdivides them.
Only counts are shuffled. The search usually converges in two passes and takes at most about five.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from joulebook.functions.sql import array_of, literal, quoted, struct_of
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import materialize_summary, stage

SORTABLE_ROWS = 100_000
BUCKETS_PER_PASS = 4096
QUARTILES = (0.25, 0.5, 0.75)

# Log-scale buckets about 1.6% wide for positive and negative values. Zero maps to the null bucket.
_COARSE_BUCKET = "signum(_value) * (rint(64 * ln(abs(double(_value)))) + 1e6)"
_BUCKET_AGGREGATES = {
    "_size": "count(1)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}
_MEDIAN = "(_s.picks[0] + _s.picks[1]) / 2"

# Maps a SQL expression for the value count to a SQL expression for an array of zero-based ranks.
RanksFn = Callable[[str], str]
Aggregates = Mapping[str, str] | None


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, str],
    probabilities: Sequence[float],
    also: Aggregates = None,
) -> DataFrame:
    """Return one row per group with an array of linearly interpolated quantiles for each named series.

    Nulls are ignored; a series with no values gets null quantiles. ``also`` specifies additional
    aggregates to compute per group.
    """
    probs_expr = array_of(map(float, probabilities))

    def bounding_ranks(n: str) -> str:
        return f"flatten(transform({probs_expr}, _p -> array(floor(_p * ({n} - 1)), ceil(_p * ({n} - 1)))))"

    low = "_s.picks[2 * _i]"
    high = "_s.picks[2 * _i + 1]"
    quantiles_expr = f"transform({probs_expr}, (_p, _i) -> {low} + ({high} - {low}) * (_p * (_s.n - 1) % 1))"
    order_stats_df = _find_values_at_ranks(
        df,
        keys,
        [f"double({expr})" for expr in series.values()],
        bounding_ranks,
        also or {},
    )
    return _pivot_series(order_stats_df, series, quantiles_expr)


def medians(
    df: DataFrame,
    keys: Sequence[str],
    series: Mapping[str, str],
    also: Aggregates = None,
    largest_group: float = math.inf,
) -> DataFrame:
    """Return one row per group with the exact median of each named series.

    If the largest group's row count is known, pass it as ``largest_group``. The group size check
    is skipped when it is at most ``SORTABLE_ROWS``.
    """
    double_exprs = [f"double({expr})" for expr in series.values()]
    find_values = (
        _by_sorting if largest_group <= SORTABLE_ROWS else _find_values_at_ranks
    )
    order_stats_df = find_values(
        df,
        keys,
        double_exprs,
        lambda n: f"array(({n} - 1) DIV 2, {n} DIV 2)",
        also or {},
    )
    return _pivot_series(order_stats_df, series, _MEDIAN)


def quantiles_after_imputation(
    df: DataFrame, series: Mapping[str, str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row with an array per named series: its median, then its quantiles after median imputation.

    Imputed values would sort into the middle of the non-null values, so one search over the latter is enough.
    """
    n_rows = df.count()
    positions = [
        probability * (n_rows - 1) for probability in map(float, probabilities)
    ]
    target_ranks = [
        f"{round_fn(position)}L"
        for position in positions
        for round_fn in (math.floor, math.ceil)
    ]

    def non_null_ranks(n: str) -> str:
        adjusted_ranks = (
            f"least({rank}, greatest({rank} - ({n_rows}L - {n}), {n} DIV 2))"
            for rank in target_ranks
        )
        return f"array(({n} - 1) DIV 2, {n} DIV 2, {', '.join(adjusted_ranks)})"

    value_exprs = [
        f"if({rank} >= _s.n DIV 2 AND {rank} < _s.n DIV 2 + {n_rows}L - _s.n, {_MEDIAN}, _s.picks[{i}])"
        for i, rank in enumerate(target_ranks, 2)
    ]
    quantile_exprs = (
        f"{low} + ({high} - {low}) * {literal(position % 1)}"
        for position, low, high in zip(
            positions, value_exprs[::2], value_exprs[1::2], strict=True
        )
    )
    find_values = (
        partial(_by_sorting, also={}) if n_rows <= SORTABLE_ROWS else _by_histograms
    )
    order_stats_df = find_values(
        df, [], [f"double({expr})" for expr in series.values()], non_null_ranks
    )
    return _pivot_series(
        order_stats_df, series, f"array({_MEDIAN}, {', '.join(quantile_exprs)})"
    )


def order_statistics(
    df: DataFrame, keys: Sequence[str], series: Mapping[str, str], ranks: RanksFn
) -> DataFrame:
    """Return one row per group with each series' values at the given ranks. Out-of-range ranks yield null."""
    return _pivot_series(
        _find_values_at_ranks(df, keys, list(series.values()), ranks, {}),
        series,
        "_s.picks",
    )


def _pivot_series(
    order_stats_df: DataFrame, names: Iterable[str], result_expr: str
) -> DataFrame:
    """Evaluate ``result_expr`` for each series ``_s`` in ``_found``, producing one column per series."""
    results_df = derive_columns(
        order_stats_df, {"_found": f"transform(_found, _s -> {result_expr})"}
    )
    return derive_columns(
        results_df, {name: f"_found[{i}]" for i, name in enumerate(names)}
    ).drop("_found")


def _find_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    series: Sequence[str],
    ranks: RanksFn,
    also: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with ``_found``: each series' count (``n``) and values at the ranks (``picks``)."""
    group_stats_df = materialize_summary(
        summarize(df, keys, {"_group_rows": "count(1)", **also})
    )
    if not group_stats_df.where(f"_group_rows > {SORTABLE_ROWS}").isEmpty():
        combined_df = _by_histograms(df, keys, series, ranks).unionByName(
            group_stats_df, allowMissingColumns=True
        )
        # The histogram search omits all-null groups, but they still need one entry per series.
        series_sql = ", ".join(f"first(_found, true)[{i}]" for i in range(len(series)))
        extra_aggregates = {name: f"first({quoted(name)}, true)" for name in also}
        return summarize(
            combined_df, keys, {"_found": f"array({series_sql})", **extra_aggregates}
        )
    if also and keys:
        return lookup_join(
            _by_sorting(df, keys, series, ranks, {}), group_stats_df, keys
        ).drop("_group_rows")
    return _by_sorting(df, keys, series, ranks, also)


def _by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    series: Sequence[str],
    ranks: RanksFn,
    also: Mapping[str, str],
) -> DataFrame:
    """Compute order statistics by sorting in memory, for groups known to have at most ``SORTABLE_ROWS`` values."""
    sorted_arrays_sql = ", ".join(
        f"sort_array(collect_list({expr}))" for expr in series
    )
    grouped_df = summarize(df, keys, {"_found": f"array({sorted_arrays_sql})", **also})
    n = "bigint(size(_sorted))"
    order_stats_expr = struct_of(
        {"n": n, "picks": f"transform({ranks(n)}, _r -> get(_sorted, int(_r)))"}
    )
    # Pass the arrays through a generator so that the sort runs in generated code, outside the lambda.
    grouped_df = derive_columns(grouped_df, {"_found": "explode_outer(array(_found))"})
    return derive_columns(
        grouped_df, {"_found": f"transform(_found, _sorted -> {order_stats_expr})"}
    )


def _by_histograms(
    df: DataFrame, keys: Sequence[str], series: Sequence[str], ranks: RanksFn
) -> DataFrame:
    """Compute order statistics by histogram refinement, for groups of any size."""
    ids = [*keys, "_series"]
    values_df = df.selectExpr(
        *map(quoted, keys),
        f"posexplode(array({', '.join(series)})) AS (_series, _value)",
    )
    rank_map_df = summarize(
        derive_columns(
            _search(values_df.where("_value IS NOT NULL"), ids, ranks),
            {"_rank": "explode(_ranks)"},
        ),
        [*ids, "_n"],
        {"_at": "map_from_entries(collect_list(struct(_rank, _low)))"},
    )
    order_stats_expr = struct_of(
        {"n": "_n", "picks": f"transform({ranks('_n')}, _r -> _at[_r])"}
    )
    series_sql = ", ".join(
        f"first(if(_series = {i}, _picked, NULL), true)" for i in range(len(series))
    )
    return summarize(
        derive_columns(rank_map_df, {"_picked": order_stats_expr}),
        keys,
        {"_found": f"array({series_sql})"},
    )


def _search(values_df: DataFrame, ids: Sequence[str], ranks: RanksFn) -> DataFrame:
    """Subdivide the buckets containing target ranks until each has one distinct value, ``_low``.

    A bucket covers ``_size`` consecutive sorted values starting at rank ``_first``. ``_start`` is
    the first rank of its parent bucket.
    """
    columns = [quoted(name) for name in ids]
    bucket_keys = [*ids, "_start", "_bucket"]
    values_df = derive_columns(values_df, {"_start": "0L", "_bucket": _COARSE_BUCKET})
    buckets_df = summarize(values_df, bucket_keys, _BUCKET_AGGREGATES)
    buckets_df = derive_columns(
        buckets_df, {"_n": f"sum(_size) OVER (PARTITION BY {', '.join(columns)})"}
    )
    buckets_df = derive_columns(
        buckets_df, {"_ranks": f"array_distinct({ranks('_n')})"}
    )
    resolved_dfs = []
    while True:
        target_buckets_df = materialize_summary(
            _buckets_containing_ranks(buckets_df, columns)
        )
        resolved_dfs.append(
            target_buckets_df.where("_low = _high").select(
                *columns, "_n", "_ranks", "_low"
            )
        )
        unresolved_df = materialize_summary(target_buckets_df.where("_low < _high"))
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)

        sub_bucket_expr = (
            f"floor((_value - _low) / (_high - _low) * {BUCKETS_PER_PASS})"
        )
        values_df = lookup_join(
            values_df, unresolved_df, bucket_keys, "inner"
        ).selectExpr(
            *columns,
            "_value",
            "_first AS _start",
            f"if(_size <= {SORTABLE_ROWS}, _value, {sub_bucket_expr}) AS _bucket",
        )
        if not unresolved_df.where(f"_size > {SORTABLE_ROWS}").isEmpty():
            values_df = stage(values_df)
        parents_df = materialize_summary(
            unresolved_df.selectExpr(*columns, "_first AS _start", "_n", "_ranks")
        )
        buckets_df = lookup_join(
            summarize(values_df, bucket_keys, _BUCKET_AGGREGATES),
            parents_df,
            [*ids, "_start"],
            "inner",
        )


def _buckets_containing_ranks(
    buckets_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(columns)}, _start ORDER BY _low"
    ranked_df = derive_columns(
        buckets_df, {"_first": f"_start + sum(_size) OVER ({window_spec}) - _size"}
    )
    matched_df = derive_columns(ranked_df, {"_rank": "explode(_ranks)"}).where(
        "_rank >= _first AND _rank < _first + _size"
    )
    return summarize(
        matched_df, ranked_df.drop("_ranks").columns, {"_ranks": "collect_list(_rank)"}
    )
