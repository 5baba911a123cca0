"""Feature selection jobs that identify predictors of emissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulebook.analysis import correlation
from joulebook.functions.aggregates import pearson
from joulebook.functions.sql import case_when, is_in, literal
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import number_rows
from joulebook.operators.reshape import derive_columns, summary_rows
from joulebook.operators.staging import materialize_summary
from joulebook.schema import EMISSIONS, source_column_names
from joulebook.settings import DEFAULTS, Settings
from joulebook.sources.tables import read_reports, read_reports_repartitioned
from joulebook.sources.workspace import Workspace

_CANDIDATE_PREDICTORS = (
    "elec_kwh",
    "gas_kbtu",
    "site_eui_wn",
    "gfa_building",
    "ghg_intensity",
)
# Total energy leaks the target: it is the sum of the fuels that emissions are computed from.
_LEAKY_PREDICTOR = "site_energy"
# Keep the main fuels even if they are collinear with other candidates.
_REQUIRED_PREDICTORS = ("elec_kwh", "gas_kbtu")

_EMISSION_REGRESSION_PAIRS = (
    (EMISSIONS, "elec_kbtu"),
    (EMISSIONS, "gas_kbtu"),
    (EMISSIONS, "steam_kbtu"),
    (EMISSIONS, "gfa_total"),
    ("ghg_intensity", "gfa_total"),
)
_WEATHER_NORMALISED = ("site_eui", "source_eui", "site_energy")


def target_correlations(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Correlate numeric columns with emissions (Pearson and Spearman) and rank by absolute Spearman."""
    columns = [
        name for name in source_column_names("int", "double") if name != EMISSIONS
    ]
    corr_df = correlation.correlate_with(
        read_reports_repartitioned(spark, data_dir), columns, EMISSIONS
    )
    return derive_columns(
        _rank_by_strength(corr_df, "abs(spearman)"), {"in_top": f"place <= {top}"}
    )


def category_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each string column's Spearman correlation with emissions, ranking labels in sort order."""
    reports_df = read_reports_repartitioned(spark, data_dir)
    columns = source_column_names("string")
    # The prefix preserves label order and reserves the empty string for null, which sorts first.
    label_exprs = {name: f"coalesce('+' || {name}, '')" for name in columns}
    null_flags = [
        {"variable": literal(c), "has_null": f"int(count({c}) < count(1))"}
        for c in columns
    ]
    null_flags = materialize_summary(
        summary_rows(reports_df.where("total_ghg IS NOT NULL"), null_flags)
    )
    corr_df = lookup_join(
        correlation.rank_correlations(reports_df, label_exprs, EMISSIONS),
        null_flags,
        ["variable"],
    )
    return corr_df.selectExpr(
        "variable", "n", "n_values - has_null AS n_labels", "spearman"
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, high_above: float = 0.9
) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and flag highly correlated pairs."""
    reports_df = read_reports(spark, data_dir)
    corr_df = correlation.pairwise_correlations(
        reports_df, source_column_names("int", "double")
    )
    return derive_columns(
        corr_df, {"is_high": f"coalesce(abs(pearson) > {literal(high_above)}, false)"}
    )


def interaction_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate emissions with the age * score and age * area interactions and their individual terms."""
    base_year = settings.features.base_year
    reports_df = read_reports_repartitioned(spark, data_dir)
    reports_df = reports_df.where(
        f"total_ghg >= 0 AND year_built BETWEEN 1 AND {base_year}"
    )
    age_expr = f"double({base_year} - year_built)"
    term_exprs = {}
    log_exprs = {"log_ghg": "log1p(total_ghg)"}
    row_exprs = []
    for interaction, other_column in (
        ("age_score", "energy_star"),
        ("age_area", "gfa_total"),
    ):
        for term, expr in (
            ("age", age_expr),
            ("other", other_column),
            ("product", f"{age_expr} * {other_column}"),
        ):
            name = f"{interaction}_{term}"
            term_exprs[name] = f"if({other_column} > 0, {expr}, NULL)"
            log_exprs[f"log_{name}"] = (
                f"ln({name})" if expr == "gfa_total" else f"log1p({name})"
            )
            labels = {
                "variable": literal(name),
                "study": literal(interaction),
                "term": literal(term),
            }
            row_exprs.append(
                {**labels, "form": "'raw'", "pearson": pearson(name, EMISSIONS)}
            )
            row_exprs.append(
                {
                    **labels,
                    "form": "'log'",
                    "pearson": pearson(f"log_{name}", "log_ghg"),
                }
            )

    pearson_df = summary_rows(
        derive_columns(derive_columns(reports_df, term_exprs), log_exprs), row_exprs
    )
    spearman_df = correlation.rank_correlations(reports_df, term_exprs, EMISSIONS)
    corr_exprs = [
        f"if(n >= 3, {name}, NULL) AS {name}" for name in ("pearson", "spearman")
    ]
    return pearson_df.join(spearman_df, "variable").selectExpr(
        "study", "term", "form", "n", *corr_exprs
    )


def simple_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress emissions on each fuel and on area, and measured energy on weather-normalised energy."""
    pairs = [
        *_EMISSION_REGRESSION_PAIRS,
        *((name, f"{name}_wn") for name in _WEATHER_NORMALISED),
    ]
    regressions_df = correlation.fit_lines(read_reports(spark, data_dir), pairs)
    has_same_unit = is_in("response", _WEATHER_NORMALISED)
    return derive_columns(
        regressions_df, {"max_abs_diff": f"if({has_same_unit}, max_abs_diff, NULL)"}
    )


def building_trait_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress emissions on each unmetered attribute: year built, floor count, building count and score."""
    pairs = [
        (EMISSIONS, name)
        for name in ("year_built", "n_floors", "n_buildings", "energy_star")
    ]
    return correlation.fit_lines(read_reports(spark, data_dir), pairs).drop(
        "max_abs_diff"
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity among the candidate predictors."""
    return correlation.variance_inflation_factors(
        read_reports(spark, data_dir), _CANDIDATE_PREDICTORS
    )


def predictor_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the candidate predictors and recommend which to keep based on collinearity and leakage."""
    reports_df = read_reports_repartitioned(spark, data_dir, out_dir)
    vif_df = materialize_summary(
        variance_inflation(spark, data_dir).select("variable", "vif")
    )
    corr_df = correlation.correlate_with(
        reports_df, [_LEAKY_PREDICTOR, *_CANDIDATE_PREDICTORS], EMISSIONS
    )
    corr_diff = "abs(pearson - spearman)"
    selection_exprs = {
        "score": "(abs(pearson) + abs(spearman)) / 2",
        "nature": case_when(
            [(f"{corr_diff} < 0.05D", "linear"), (f"{corr_diff} >= 0.05D", "monotone")]
        ),
        "reason": case_when(
            [
                (f"variable = {literal(_LEAKY_PREDICTOR)}", "leakage"),
                (
                    f"vif > 10 AND NOT {is_in('variable', _REQUIRED_PREDICTORS)}",
                    "collinear",
                ),
            ]
        ),
    }
    ranking_df = _rank_by_strength(
        derive_columns(lookup_join(corr_df, vif_df, ["variable"]), selection_exprs),
        "score",
    ).selectExpr(
        "variable",
        "place",
        "pearson",
        "spearman",
        "vif",
        "score",
        "nature",
        "if(reason IS NULL, 'Keep', 'Drop') AS decision",
        "reason",
    )
    ranking_df = materialize_summary(ranking_df)
    Workspace(spark, out_dir).publish_report(
        "reports/predictor_ranking", ranking_df, ["place"]
    )
    return ranking_df


def _rank_by_strength(df: DataFrame, strength_expr: str) -> DataFrame:
    order_by = [F.expr(f"round({strength_expr}, 6)").desc_nulls_last(), "variable"]
    return derive_columns(
        number_rows(materialize_summary(df), [], order_by, "place"),
        {"place": "int(place)"},
    )
