"""Jobs that analyze the distribution of emissions by building type, location and age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joulebook.analysis import groups, shapes, trends
from joulebook.analysis.groups import Factor
from joulebook.analysis.normality import assess_normality
from joulebook.features.derived import LOG_EMISSIONS
from joulebook.functions.sql import all_not_null, bucketize, literal, strip
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, expand, summarize
from joulebook.operators.staging import materialize_summary
from joulebook.schema import EMISSIONS, PROPERTY_TYPE
from joulebook.sources.tables import read_reports

# Imputation casts districts to double, so strip the trailing ".0" from their labels.
_DISTRICT = "regexp_replace(string(council_district), '[.]0$', '')"
_EMISSION_SCALES = {EMISSIONS: EMISSIONS, "log_ghg": LOG_EMISSIONS}
_NUM_COMMON_TYPES = 15
_NORMALIZED_NEIGHBORHOOD = f"upper({strip('neighborhood')})"
_SCORE_BAND = bucketize(
    "if(energy_star >= 0 AND energy_star <= 100, energy_star, NULL)",
    (50, 75),
    ("low", "middle", "high"),
)


def emission_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smooth density curves of emissions and of log emissions."""
    return shapes.density_curves(read_reports(spark, data_dir), _EMISSION_SCALES).drop(
        "n"
    )


def emission_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for emissions and log emissions."""
    return shapes.normal_quantile_points(
        read_reports(spark, data_dir), _EMISSION_SCALES
    )


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three normality tests on emissions, log emissions and the ENERGY STAR score."""
    series = _EMISSION_SCALES | {"energy_star": "energy_star"}
    return assess_normality(read_reports(spark, data_dir), series)


def emission_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics by building type, by era and score availability, and by steam use."""
    score_suffix = "if(energy_star IS NULL, '/unscored', '/scored')"
    charts = {
        "building_type": ("building_type", EMISSIONS),
        "era_score": (f"{trends.ERA} || {score_suffix}", "ghg_intensity"),
        "steam": ("if(steam_kbtu > 0, 'steam', 'none')", "ghg_intensity"),
    }
    return _compute_chart_box_stats(read_reports(spark, data_dir), charts)


def emission_spread_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of emissions and emission intensity by score, age, property type and location."""
    reports_df = read_reports(spark, data_dir)
    charts = {
        "score_band": (_SCORE_BAND, EMISSIONS),
        "age_group": (trends.age_group(reports_df), EMISSIONS),
        PROPERTY_TYPE: (PROPERTY_TYPE, EMISSIONS),
        "council_district": (_DISTRICT, EMISSIONS),
        "type_intensity": (PROPERTY_TYPE, "ghg_intensity"),
        "neighborhood_intensity": ("neighborhood", "ghg_intensity"),
        "era_intensity": (trends.ERA, "ghg_intensity"),
    }
    return _compute_chart_box_stats(reports_df, charts)


def top_neighborhood_intensity(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Compute box plot statistics of emissions per square foot for the top neighborhoods by mean emissions."""
    reports_df = derive_columns(
        read_reports(spark, data_dir), {"neighborhood": _NORMALIZED_NEIGHBORHOOD}
    )
    non_null_df = reports_df.where(all_not_null("neighborhood", EMISSIONS))
    means_df = summarize(non_null_df, ["neighborhood"], {"mean_ghg": "avg(total_ghg)"})
    top_neighborhoods_df = materialize_summary(
        means_df.orderBy(F.round("mean_ghg", 6).desc(), "neighborhood").limit(top)
    )
    joined_df = lookup_join(reports_df, top_neighborhoods_df, ["neighborhood"], "inner")
    return shapes.box_figures(joined_df, top_neighborhoods_df.columns, "ghg_intensity")


def group_emission_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median emissions across building types, the most common property types, and districts.

    The building type comparison only uses reports below 2,500 tons, so the few very large sites do not dominate.
    """
    factors = {
        "building_type": Factor("if(total_ghg < 2500, building_type, NULL)"),
        PROPERTY_TYPE: Factor(PROPERTY_TYPE, top=_NUM_COMMON_TYPES),
        "council_district": Factor(_DISTRICT),
    }
    return groups.compare_groups(read_reports(spark, data_dir), factors, EMISSIONS)


def emissions_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ANOVA to test whether mean emissions differ by score band, property type, neighborhood and district."""
    factors = {
        "score_band": Factor(_SCORE_BAND),
        PROPERTY_TYPE: Factor(PROPERTY_TYPE, top=_NUM_COMMON_TYPES),
        "neighborhood": Factor("neighborhood", min_rows=10),
        "council_district": Factor(_DISTRICT),
    }
    return groups.analyse_variance(read_reports(spark, data_dir), factors, EMISSIONS)


def tukey_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Tukey's test to find pairs of common property types whose mean emissions differ significantly."""
    reports_df = read_reports(spark, data_dir)
    pairs_df = groups.compare_pairs(
        reports_df, PROPERTY_TYPE, EMISSIONS, _NUM_COMMON_TYPES
    )
    return pairs_df.withColumnsRenamed({"label_a": "type_a", "label_b": "type_b"})


def neighborhood_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by mean emissions after normalizing their names, and flag the top decile."""
    ranked_df = groups.rank_group_means(
        read_reports(spark, data_dir), _NORMALIZED_NEIGHBORHOOD, EMISSIONS
    )
    return ranked_df.toDF(
        "neighborhood", "n_reports", "mean_ghg", "place", "high_emitter"
    )


def neighborhood_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean emissions by neighborhood and property type."""
    keys = ["neighborhood", PROPERTY_TYPE]
    aggregates = {
        "n_reports": "count(1)",
        "n_values": "count(total_ghg)",
        "mean_ghg": "avg(total_ghg)",
    }
    return summarize(
        read_reports(spark, data_dir).where(all_not_null(*keys)), keys, aggregates
    )


def age_band_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buildings and average their emissions by construction era and by age group."""
    return trends.emissions_by_age(read_reports(spark, data_dir))


def emissions_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust local regression (LOWESS) of emissions on construction year."""
    trend_df = trends.fit_lowess_trend(
        read_reports(spark, data_dir), "year_built", EMISSIONS
    )
    return trend_df.toDF("year_built", "n_reports", "trend")


def emissions_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum emissions on a geographic grid for a heatmap, and compute the map center."""
    return trends.build_heatmap_grid(read_reports(spark, data_dir))


def _compute_chart_box_stats(
    reports: DataFrame, charts: dict[str, tuple[str, str]]
) -> DataFrame:
    """Compute box plot statistics for multiple charts, each defined by (label, value) SQL expressions."""
    row_exprs = [
        {"chart": literal(chart), "label": label, "value": value}
        for chart, (label, value) in charts.items()
    ]
    labeled_df = expand(reports, row_exprs).where("label IS NOT NULL")
    return shapes.box_figures(labeled_df, ["chart", "label"], "value")
