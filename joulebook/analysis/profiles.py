"""Table profiling: column types, value ranges, frequent values and distribution shape."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from joulebook.functions.aggregates import sample_kurtosis, sample_skewness, sample_std
from joulebook.functions.sql import case_when, literal, quoted
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import top_k
from joulebook.operators.quantiles import QUARTILES, quantiles
from joulebook.operators.reshape import derive_columns, expand, melt, summarize
from joulebook.operators.staging import create_local_df, materialize_summary

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def preview(
    df: DataFrame,
    key: str,
    head: int = 50,
    tail: int = 5,
    sample: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the first rows, the last rows and a deterministic uniform sample, based on a unique key."""
    sections = {
        "head": df.orderBy(key).limit(head),
        "tail": df.orderBy(F.desc(key)).limit(tail),
        "sample": df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(sample),
    }
    total_expr = f"{df.count()}L AS total_rows"
    parts = [
        section_df.selectExpr(f"{literal(name)} AS section", "*", total_expr)
        for name, section_df in sections.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def count_columns_by_type(df: DataFrame) -> dict[str, int]:
    """Return the number of columns per data type."""
    return dict(Counter(data_type for _, data_type in df.dtypes))


def profile_columns(df: DataFrame, top: int = 3) -> DataFrame:
    """Profile each column's nulls, range and most frequent values, with one row per frequent value.

    Numeric columns populate the ``_number`` fields and all others the ``_text`` fields.
    """
    n_rows, parts = df.count(), []
    for sql_type, counts_df in _value_counts(df).items():
        suffix, cast_type = (
            ("text", "string") if sql_type == "string" else ("number", "double")
        )
        range_aggregates = {
            f"{agg}_{suffix}": f"{cast_type}({agg}(value))" for agg in ("min", "max")
        }
        ranges_df = summarize(
            counts_df, ["column_no"], {"n_filled": "sum(count)", **range_aggregates}
        )
        top_values_df = top_k(
            counts_df, ["column_no"], [F.desc("count"), "value"], top, "top_rank"
        ).selectExpr(
            "column_no",
            "top_rank",
            f"{cast_type}(value) AS top_{suffix}",
            "count AS top_count",
        )
        parts.append(ranges_df.join(top_values_df, "column_no"))
    stats_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    profile_df = _schema_to_df(df).join(stats_df, "column_no", "left")
    profile_df = profile_df.fillna({"n_filled": 0, "top_rank": 1, "top_count": 0})
    null_exprs = {
        "n_null": f"{n_rows} - n_filled",
        "null_pct": f"try_divide(100D * ({n_rows} - n_filled), {n_rows})",
    }
    return derive_columns(profile_df, null_exprs).drop("column_no", "n_filled")


def infer_column_roles(df: DataFrame) -> DataFrame:
    """Classify columns as binary, numeric or categorical features by data type and cardinality.

    String columns are categorical regardless of cardinality, since a model needs them encoded.
    """
    values_df = reduce(
        DataFrame.union,
        [counts_df.select("column_no") for counts_df in _value_counts(df).values()],
    )
    cardinality_df = summarize(values_df, ["column_no"], {"n_distinct": "count(1)"})
    role_expr = case_when(
        [("data_type = 'string'", "categorical"), ("n_distinct <= 2", "binary")],
        "numeric",
    )
    columns_df = (
        _schema_to_df(df)
        .join(cardinality_df, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )
    return derive_columns(columns_df, {"model_role": role_expr})


def estimate_distinct(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    hashes = ", ".join(
        f"if({name} IS NULL, NULL, xxhash64({name}))"
        for name in map(quoted, df.columns)
    )
    long_df = df.selectExpr(f"posexplode(array({hashes})) AS (column_no, hash)")
    aggregates = {
        "n_filled": "count(hash)",
        "approx_distinct": f"approx_count_distinct(hash, {literal(relative_error)})",
    }
    estimates_df = summarize(long_df, ["column_no"], aggregates)
    return (
        _schema_to_df(df)
        .join(estimates_df, "column_no", "left")
        .select("column_name", *aggregates)
        .fillna(0)
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with null, negative and zero counts, range, quartiles and moments.

    The moments are computed in long format. Hundreds of aggregates in wide format would generate
    too much code for the JVM to compile, and run many times slower.
    """
    series = {name: f"double({quoted(name)})" for name in columns}
    counts = {
        "n": "count(x)",
        "n_missing": "count_if(x IS NULL)",
        "n_negative": "count_if(x < 0)",
        "n_zero": "count_if(x = 0)",
    }
    basic_stats = {"mean": "avg(x)", "minimum": "min(x)", "maximum": "max(x)"}
    shape_stats = {
        "std": sample_std("x"),
        "skewness": sample_skewness("x"),
        "kurtosis": sample_kurtosis("x"),
    }
    long_df = df.selectExpr(
        f"posexplode(array({', '.join(series.values())})) AS (column_no, x)"
    )
    moments_df = summarize(long_df, ["column_no"], counts | basic_stats | shape_stats)

    projections = [
        {"column_no": str(i), "variable": literal(c), "q": quoted(c)}
        for i, c in enumerate(columns)
    ]
    stats_df = expand(quantiles(df, [], series, QUARTILES), projections).join(
        moments_df, "column_no", "left"
    )
    return stats_df.fillna(0, [*counts]).selectExpr(
        "variable",
        *counts,
        "mean",
        "minimum",
        "q[0] AS q1",
        "q[1] AS median",
        "q[2] AS q3",
        "maximum",
        *shape_stats,
    )


def label_frequencies(
    df: DataFrame,
    series: Mapping[str, str],
    top_n: int = 12,
    bottom_n: int = 20,
    rare_threshold_pct: float = 1.0,
) -> DataFrame:
    """Return the most and least frequent labels of each named string expression, with percentages.

    Both ends of the ranking use top-k selection, so the labels in between are never sorted.
    """
    labels_df = melt(df, series).withColumnRenamed("value", "label")
    counts_df = materialize_summary(
        summarize(labels_df, ["variable", "label"], {"n": "count(1)"})
    )
    totals_df = materialize_summary(
        summarize(counts_df, ["variable"], {"total": "sum(n)", "n_labels": "count(1)"})
    )
    frequencies_df = derive_columns(
        lookup_join(counts_df, totals_df, ["variable"]), {"pct": "100D * n / total"}
    )
    frequencies_df = derive_columns(
        frequencies_df, {"is_rare": f"pct < {literal(rare_threshold_pct)}"}
    )
    rare_counts_df = materialize_summary(
        summarize(frequencies_df, ["variable"], {"n_rare": "count_if(is_rare)"})
    )

    top_df = top_k(frequencies_df, ["variable"], [F.desc("n"), "label"], top_n)
    bottom_df = top_k(frequencies_df, ["variable"], ["n", F.desc("label")], bottom_n)
    bottom_df = derive_columns(bottom_df, {"place": "n_labels + 1 - place"}).where(
        f"place > {top_n}"
    )
    return lookup_join(
        top_df.unionByName(bottom_df), rare_counts_df, ["variable"]
    ).select("variable", "label", "place", "n", "pct", "is_rare", "n_labels", "n_rare")


def word_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count words per column, with a weight relative to the column's most frequent word.

    Labels are highly repetitive, so they are counted first and each is tokenized only once.
    """
    label_counts_df = (
        melt(df, {name: quoted(name) for name in columns})
        .groupBy("variable", "value")
        .count()
    )
    word_expr = (
        f"explode(regexp_extract_all(lower(value), {literal(_WORD_PATTERN)}, 0))"
    )
    words_df = derive_columns(label_counts_df, {"word": word_expr})
    counts_df = materialize_summary(
        summarize(words_df, ["variable", "word"], {"n": "sum(count)"})
    )
    max_counts_df = materialize_summary(
        summarize(counts_df, ["variable"], {"most": "max(n)"})
    )
    return derive_columns(
        lookup_join(counts_df, max_counts_df, ["variable"]), {"weight": "n / most"}
    ).drop("most")


def _schema_to_df(df: DataFrame) -> DataFrame:
    rows = [(index, *column) for index, column in enumerate(df.dtypes)]
    return create_local_df(
        df.sparkSession, rows, "column_no int, column_name string, data_type string"
    )


def _value_counts(df: DataFrame) -> dict[str, DataFrame]:
    """Return non-null value counts per column, with one DataFrame per type: bigint, double or string."""
    projections_by_type = defaultdict(list)
    for index, field in enumerate(df.schema):
        sql_type = "string"
        if isinstance(field.dataType, NumericType):
            sql_type = (
                "bigint" if isinstance(field.dataType, IntegralType) else "double"
            )
        projections_by_type[sql_type].append(
            {"column_no": str(index), "value": f"{sql_type}({quoted(field.name)})"}
        )
    return {
        sql_type: expand(df, projections)
        .where("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
        for sql_type, projections in projections_by_type.items()
    }
