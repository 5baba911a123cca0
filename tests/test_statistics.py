"""Tests for statistics with no SQL equivalent, checked against direct computations on the full dataset."""

import math
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from joulebook.analysis import groups, normality
from joulebook.plans import audits, backtests, emissions, predictors, profiling
from joulebook.plans.sql import load_statement
from joulebook.schema import source_column_names
from tests.support import (
    append_table_file,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_rows,
)

PROPERTY_TYPE_COLUMN = "primary_property_type"


def synthetic_reports():
    """Generate a few hundred reports with ties, nulls, zeros, negative values and extreme edge cases."""
    rng, rows = np.random.default_rng(7), []
    for _ in range(300):
        row = {
            name: float(np.round(rng.lognormal(3, 1)) - 3)
            for name in source_column_names("double")
        }
        type_id = int(rng.integers(17))
        row["total_ghg"] += 10 * type_id
        row |= {
            PROPERTY_TYPE_COLUMN: f"Type {type_id}",
            "building_type": "ab"[type_id % 2],
            "council_district": type_id % 7,
        }
        row |= {
            "neighborhood": " é"[: rng.integers(3)],
            "year_built": int(rng.integers(1950, 2016)),
        }
        rows.append({name: value for name, value in row.items() if rng.random() > 0.05})
    rows += [
        {},
        {PROPERTY_TYPE_COLUMN: "Lone", "total_ghg": 0.0},
        {"year_built": 1790, "total_ghg": -5.0},
        *[rows[0]] * 20,
    ]
    return [
        {**row, "report_id": i, "building_id": i % 50, "data_year": 2016}
        for i, row in enumerate(rows)
    ]


@pytest.fixture(scope="module", params=["made up", "rough"])
def data_dir(request, tmp_path_factory):
    if request.param == "rough":
        return request.getfixturevalue("rough_dir")
    synthetic_dir = tmp_path_factory.mktemp("made_up")
    append_table_file(synthetic_dir, "building_reports", synthetic_reports())
    predictions = [
        {"run_id": i % 3, "report_id": i, "predicted_log": i % 7 or None}
        for i in range(400)
    ]
    append_table_file(
        synthetic_dir, "backtest_predictions", predictions + predictions[:9]
    )
    return str(synthetic_dir)


@pytest.fixture(scope="module")
def reports(data_dir):
    return pd.read_parquet(f"{data_dir}/building_reports.parquet")


@pytest.fixture(scope="module")
def series(reports):
    return {
        "total_ghg": reports.total_ghg.dropna().to_numpy(),
        "log_ghg": np.log1p(reports.total_ghg[reports.total_ghg >= 0].to_numpy()),
        "energy_star": reports.energy_star.dropna().to_numpy(),
    }


def keep_most_frequent_labels(labels, top_n):
    counts = labels.value_counts()
    return labels.where(
        labels.isin(
            sorted(counts.index, key=lambda label: (-counts[label], label))[:top_n]
        )
    )


def test_preview(spark, data_dir, reports):
    rows = collect_rows(profiling.preview_reports(spark, data_dir))
    ids = {
        section: sorted(row["report_id"] for row in rows if row["section"] == section)
        for section in ("head", "tail", "sample")
    }
    sorted_ids = sorted(reports.report_id)
    assert (ids["head"], ids["tail"], len(set(ids["sample"]))) == (
        sorted_ids[:50],
        sorted_ids[-5:],
        20,
    )
    assert ids["sample"][-1] - ids["sample"][0] > len(reports) / 2
    assert {row["total_rows"] for row in rows} == {len(reports)}


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir, reports):
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 46
    for name, n_non_null, approx_distinct in rows:
        assert n_non_null == reports[name].count()
        assert approx_distinct == pytest.approx(
            reports[name].nunique(), rel=0.05, abs=1
        )


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir, reports):
    by_type = dict(list(reports.groupby(PROPERTY_TYPE_COLUMN)))
    for row in audits.approx_group_quartiles(spark, data_dir).collect():
        values = np.sort(by_type[row[PROPERTY_TYPE_COLUMN]][row.variable].dropna())
        assert row.n == len(values)
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row["median"]),
            (0.75, row.q3),
        ):
            min_rank, max_rank = np.clip(
                [
                    math.floor((quantile - 0.001) * row.n),
                    math.ceil((quantile + 0.001) * row.n),
                ],
                1,
                row.n,
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
        assert row.high_fence == (row.q3 + 4 * (row.q3 - row.q1) if row.n > 5 else None)


def test_missingness_by_group(spark, data_dir, reports):
    actual_pdf = audits.missingness_by_group(spark, data_dir).toPandas()
    assert actual_pdf.groupby(["variable", "factor"]).ngroups == 4
    for (variable, factor), group_pdf in actual_pdf.groupby(["variable", "factor"]):
        observed = pd.crosstab(reports[factor], reports[variable].isna())
        expected = np.outer(observed.sum(axis=1), observed.sum()) / observed.sum().sum()
        assert (
            dict(zip(group_pdf.label, group_pdf.n_missing, strict=True))
            == observed[True].to_dict()
        )
        assert group_pdf.chi2.to_numpy() == pytest.approx(
            ((observed - expected) ** 2 / expected).sum().sum()
        )
        assert set(group_pdf.dof) == {len(observed) - 1}
        assert group_pdf.p_value.between(0, 1).all()


def test_density_curves(spark, data_dir, series):
    actual_pdf = (
        emissions.emission_density(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert len(actual_pdf) == 400
    for name, curve in actual_pdf.groupby("variable"):
        values = series[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        exact_density = (
            np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(math.tau)
        )
        assert curve.x.to_numpy() == pytest.approx(grid)
        assert curve.density.to_numpy() == pytest.approx(
            exact_density, abs=1e-3 * exact_density.max()
        )


def test_normal_qq_points(spark, data_dir, series):
    expected = []
    for name in ("total_ghg", "log_ghg"):
        observed = np.quantile(series[name], np.arange(1, 1000) / 1000)
        theoretical = np.array(
            [NormalDist().inv_cdf(point_no / 1000) for point_no in range(1, 1000)]
        )
        reference_line = np.polyval(
            np.polyfit(theoretical[[249, 749]], observed[[249, 749]], 1), theoretical
        )
        points = {
            "point_no": range(1, 1000),
            "theoretical": theoretical,
            "observed": observed,
            "expected": reference_line,
        }
        expected += pd.DataFrame({"variable": name, **points}).to_dict("records")
    assert_same_rows(emissions.emission_qq_points(spark, data_dir), expected)


def test_residual_quantiles_per_run(spark, data_dir):
    matched_pdf = (
        connect_duckdb(data_dir).sql(load_statement("matched_predictions")).df()
    )
    expected = [
        {
            "run_id": run_id,
            "point_no": point_no,
            "observed": residuals.quantile(point_no / 20),
        }
        for run_id, residuals in matched_pdf.groupby("run_id").r
        for point_no in range(1, 20)
    ]
    assert_same_rows(
        backtests.residual_qq_points(spark, data_dir).select(*expected[0]), expected
    )


def test_normality_tests(spark, data_dir, series):
    actual = {
        (row.variable, row.test_name): row
        for row in emissions.normality_tests(spark, data_dir).collect()
    }
    assert len(actual) == 9
    for name, values in series.items():
        n, z = len(values), (np.sort(values) - values.mean()) / values.std()
        normal_cdf = np.array([NormalDist(0, z.std(ddof=1)).cdf(point) for point in z])
        ks_statistic = max(
            (np.arange(1, n + 1) / n - normal_cdf).max(),
            (normal_cdf - np.arange(n) / n).max(),
        )
        assert actual[name, "kolmogorov_smirnov"].statistic == pytest.approx(
            ks_statistic, abs=1e-12
        )
        jarque_bera = n / 6 * ((z**3).mean() ** 2 + ((z**4).mean() - 3) ** 2 / 4)
        assert actual[name, "jarque_bera"].statistic == pytest.approx(jarque_bera)


def test_normality_passes_for_normal_data_and_is_null_for_constant_or_small_samples(
    spark,
):
    df = make_df(
        spark,
        [{"x": x} for x in np.random.default_rng(3).normal(size=2000)],
        "x double",
    )
    rows = normality.assess_normality(
        df, {"normal": "x", "flat": "1D", "few": "if(x > 3, x, NULL)"}
    ).collect()
    assert {(row.variable, row.looks_normal) for row in rows} == {
        ("normal", True),
        ("flat", None),
        ("few", None),
    }


def test_k_squared_matches_the_published_example():
    # The cholesterol example of D'Agostino, Belanger and D'Agostino (1990).
    assert normality.k_squared(62, 1.0235, 4.5774 - 3) == pytest.approx(14.75, abs=0.01)


def test_analysis_of_variance(spark, data_dir, reports):
    neighborhood_counts = reports.neighborhood.map(reports.neighborhood.value_counts())
    factors = {
        "score_band": pd.cut(
            reports.energy_star, [0, 50, 75, 100], include_lowest=True, labels=False
        ),
        PROPERTY_TYPE_COLUMN: keep_most_frequent_labels(
            reports[PROPERTY_TYPE_COLUMN], 15
        ),
        "neighborhood": reports.neighborhood.where(neighborhood_counts >= 10),
        "council_district": reports.council_district,
    }
    rows = emissions.emissions_anova(spark, data_dir).collect()
    assert {row.factor for row in rows} == set(factors)
    for row in rows:
        values = reports.total_ghg.where(factors[row.factor].notna()).dropna()
        means = values.groupby(factors[row.factor]).transform("mean")
        assert (row.n, row.n_groups) == (len(values), means.nunique())
        ss_between = ((means - values.mean()) ** 2).sum()
        ss_within = ((values - means) ** 2).sum()
        assert row.f_stat == pytest.approx(
            ss_between / (row.n_groups - 1) / ss_within * (row.n - row.n_groups)
        )
        assert row.significant == (row.p_value < 0.05)


def test_tukey_pairs(spark, data_dir, reports):
    by_type = reports.total_ghg.groupby(
        keep_most_frequent_labels(reports[PROPERTY_TYPE_COLUMN], 15)
    )
    n, means = by_type.count(), by_type.mean()
    pooled_variance = (by_type.var() * (n - 1)).sum() / (n - 1).sum()
    rows = emissions.tukey_type_pairs(spark, data_dir).collect()
    assert len(rows) == 105
    assert {row.reject for row in rows} == {True, False}
    for type_a, type_b, _, _, mean_diff, q, *_ in rows:
        assert type_a < type_b
        assert mean_diff == pytest.approx(means[type_b] - means[type_a])
        assert q == pytest.approx(
            abs(mean_diff)
            / math.sqrt(pooled_variance / 2 * (1 / n[type_a] + 1 / n[type_b]))
        )


def test_robust_lowess_trend(spark, data_dir, reports):
    x, y = reports[["year_built", "total_ghg"]].dropna().to_numpy().T
    robustness_weights, fitted = np.ones(len(x)), {}
    for _ in range(4):
        for year in np.unique(x):
            distance = np.abs(x - year)
            tricube_weights = (
                np.clip(
                    1 - (distance / np.sort(distance)[3 * len(x) // 10 - 1]) ** 3, 0, 1
                )
                ** 3
            )
            fitted[year] = np.polyfit(
                x - year, y, 1, w=np.sqrt(tricube_weights * robustness_weights)
            )[1]
        abs_residuals = np.abs(y - [fitted[year] for year in x])
        robustness_weights = (
            np.clip(1 - (abs_residuals / (6 * np.median(abs_residuals))) ** 2, 0, 1)
            ** 2
        )
    expected = [
        {"year_built": int(k), "n_reports": int((x == k).sum()), "trend": v}
        for k, v in fitted.items()
    ]
    assert_same_rows(emissions.emissions_year_trend(spark, data_dir), expected)


def test_variance_inflation_and_predictor_ranking(spark, data_dir, reports, workspace):
    design_pdf = reports[
        ["elec_kwh", "gas_kbtu", "site_eui_wn", "gfa_building", "ghg_intensity"]
    ].dropna()
    design_pdf = (design_pdf / design_pdf.std()).assign(const=1.0)
    expected_vifs = {}
    for name, column in design_pdf.items():
        ss_residual = np.linalg.lstsq(design_pdf.drop(columns=name), column)[1][0]
        expected_vifs[name] = (
            len(design_pdf) if name == "const" else len(design_pdf) - 1
        ) / ss_residual
    actual = predictors.variance_inflation(spark, data_dir).collect()
    assert {row.variable: row.vif for row in actual} == pytest.approx(expected_vifs)

    ranking = sorted(
        predictors.predictor_ranking(spark, data_dir, workspace.root).collect(),
        key=lambda r: r.place,
    )
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    for row in ranking:
        pair_pdf = reports[[row.variable, "total_ghg"]].dropna()
        assert row.score == pytest.approx(
            (abs(pair_pdf.corr().iloc[0, 1]) + abs(pair_pdf.rank().corr().iloc[0, 1]))
            / 2
        )
        assert row.vif == pytest.approx(expected_vifs.get(row.variable))
    assert {row.variable: row.reason for row in ranking if row.decision == "Drop"} == {
        "site_energy": "leakage"
    }
    (report_path,) = Path(workspace.latest("reports/predictor_ranking")).glob("*.csv")
    assert pd.read_csv(report_path).place.tolist() == [1, 2, 3, 4, 5, 6]
