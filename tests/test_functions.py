"""Tests for SQL expression builders, aggregates and distribution functions."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from joulebook.functions import aggregates, distributions, sql
from joulebook.functions.digests import fingerprint
from joulebook.operators.reshape import summarize
from tests.support import make_df


def evaluate_expression(spark, expression, values, data_type="double"):
    df = make_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "line\nbreak",
        "≥",
        0.1,
        1e-300,
        -7,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values


def test_clip_lower_preserves_nulls(spark):
    assert evaluate_expression(spark, sql.clip_lower("x", 1.0), [None, -3.0, 5.0]) == [
        None,
        1.0,
        5.0,
    ]


def test_bucketize_uses_right_closed_intervals(spark):
    bucket_expr = sql.bucketize("x", (50, 75), ("low", "middle", "high"))
    assert evaluate_expression(spark, bucket_expr, [50.0, 50.5, 75.0, 99.0, None]) == [
        "low",
        "middle",
        "middle",
        "high",
        None,
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {" 12 ": 12.0, "+.5": 0.5, "3.": 3.0, "-1E2": -100.0}
    invalid = [
        "1d",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "1,000",
        "1 2",
        "",
        ".",
        "5\n",
        "١٢",
    ]
    parsed = evaluate_expression(
        spark, sql.parse_number("x"), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_strip_removes_unicode_whitespace(spark):
    padded = ["\t\N{NO-BREAK SPACE}a  b \n", "  ", None]
    assert evaluate_expression(spark, sql.strip("x"), padded, "string") == [
        "a  b",
        "",
        None,
    ]


def test_round_to_cents_uses_exact_binary_value(spark):
    values = [
        sign * number / 1000 for number in range(0, 30_000, 5) for sign in (1, -1)
    ] + [1e15 + 0.125]
    expected = [
        float(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in values
    ]
    assert evaluate_expression(spark, sql.round_to_cents("x"), values) == expected


def test_constant_column_aggregates_have_no_rounding_error(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS flat", "double(id) AS x")
    aggregations = {
        "std": aggregates.sample_std("flat"),
        "skewness": aggregates.sample_skewness("flat"),
        "kurtosis": aggregates.sample_kurtosis("flat"),
        "pearson": aggregates.pearson("flat", "x"),
        "slope": aggregates.linear_fit("flat", "x")[0],
    }
    assert tuple(summarize(df, [], aggregations).first()) == (0, 0, 0, None, None)


def test_fingerprint_distinguishes_multisets_and_ignores_row_order(spark):
    datasets = {
        "base": [(1, None), (2, 3)],
        "reordered": [(2, 3), (1, None)],
        "moved across": [(None, 1), (2, 3)],
        "moved down": [(1, 3), (2, None)],
        "twice more": [(1, None), (2, 3), (2, 3), (2, 3)],
    }
    rows = [
        {"name": name, "a": a, "b": b}
        for name, pairs in datasets.items()
        for a, b in pairs
    ]
    df = make_df(spark, rows, "name string, a int, b int")
    fingerprints = dict(
        summarize(df, ["name"], {"print": fingerprint(["a", "b"])}).collect()
    )
    assert fingerprints["base"] == fingerprints["reordered"]
    assert len(set(fingerprints.values())) == len(datasets) - 1


def test_normal_cdf_matches_reference(spark):
    points = [*np.linspace(-9, 9, 181), -1e6, 1e6]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in points]
    assert evaluate_expression(
        spark, distributions.normal_cdf("x"), points
    ) == pytest.approx(expected, abs=1e-14)


def test_survival_functions_at_five_percent_critical_values(spark):
    sf_exprs = [
        distributions.chi_square_sf("18.307", "10"),
        distributions.f_sf("3.098", "3", "20"),
        distributions.f_sf("2.605", "3", "100000000000"),
        distributions.kolmogorov_sf("1.3581"),
    ]
    assert list(spark.range(1).selectExpr(*sf_exprs).first()) == pytest.approx(
        [0.05] * 4, abs=1e-4
    )


@pytest.mark.parametrize(
    ("groups", "dof", "critical"),
    [(2, 1, 17.97), (3, 10, 3.877), (10, 30, 4.824), (15, 10**11, 4.796)],
)
def test_studentized_range_sf_at_five_percent_critical_values(groups, dof, critical):
    p_values = distributions.studentized_range_sf(
        np.array([0, critical, 1e6]), groups, dof
    )
    assert p_values == pytest.approx([1, 0.05, 0], abs=2e-4)
