"""Dashboard tables, precomputed for every combination of the two filters.

The filters are construction year and property type, and either may be 'All'. Each card first
aggregates by year and type and only then explodes each row into its four matching combinations,
so the large table is aggregated once rather than four times.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.analysis.trends import MAPPABLE_CONDITION, grid_cell
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import number_rows, top_k
from joulebook.operators.reshape import derive_columns, expand, summarize
from joulebook.operators.staging import materialize_summary

FILTER_COLUMNS = ["year_filter", "type_filter"]
_DIMENSIONS = ["year", "type"]
_MEASURES = ("site_energy", "energy_star", "elec_kbtu", "gas_kbtu")


def prepare_dashboard_rows(cleaned_df: DataFrame) -> DataFrame:
    """Select the mappable reports and fill missing values with defaults."""
    return cleaned_df.where(MAPPABLE_CONDITION).selectExpr(
        "report_id",
        "floor(coalesce(year_built, 0)) AS year",
        "if(primary_property_type != '', primary_property_type, 'Other') AS type",
        "if(neighborhood != '', neighborhood, 'Unknown') AS neighborhood",
        "latitude",
        "longitude",
        "total_ghg",
        *(f"coalesce({name}, 0D) AS {name}" for name in _MEASURES),
    )


def headline_figures(rows: DataFrame) -> DataFrame:
    """Compute report count, emissions, energy and mean score per filter combination."""
    measures = {
        "n": "1",
        "emissions": "total_ghg",
        "energy": "site_energy",
        "score": "energy_star",
    }
    return _sum_by_filter(rows, [], measures).selectExpr(
        *FILTER_COLUMNS,
        "n AS n_reports",
        "emissions AS total_emissions",
        "emissions / n AS mean_emissions",
        "energy AS total_energy",
        "score / n AS mean_score",
    )


def filter_options(rows: DataFrame) -> DataFrame:
    """List the options per ``filter`` except 'All', ranked by ``place``: years descending, types ascending."""
    projections = [
        {"filter": "'year'", "option": "string(year)", "year": "year"},
        {"filter": "'type'", "option": "type", "year": "0L"},
    ]
    options_df = materialize_summary(
        expand(rows, projections).where("option != 'All'").distinct()
    )
    return number_rows(
        options_df, ["filter"], [F.desc("year"), "option"], "place"
    ).drop("year")


def top_neighborhoods(rows: DataFrame, top: int = 15) -> DataFrame:
    """Return the neighbourhoods with the highest total emissions per filter combination."""
    sums_df = _sum_by_filter(rows, ["neighborhood"], {"emissions": "total_ghg"})
    return _top_n_by_sum(sums_df, "neighborhood", top).select(
        *FILTER_COLUMNS, "place", "neighborhood", "emissions"
    )


def type_shares(rows: DataFrame, top: int = 5) -> DataFrame:
    """Compute emission shares of the top property types and 'Others' per filter combination."""
    sums_df = materialize_summary(
        _sum_by_filter(rows, ["type"], {"emissions": "total_ghg"})
    )
    ranks_df = materialize_summary(
        _top_n_by_sum(sums_df, "type", top).drop("emissions")
    )
    breakdown_df = derive_columns(
        lookup_join(sums_df, ranks_df, [*FILTER_COLUMNS, "type"]),
        {
            "place": f"coalesce(place, {top + 1})",
            "label": "if(place IS NULL, 'Others', type)",
        },
    )
    breakdown_df = summarize(
        breakdown_df,
        [*FILTER_COLUMNS, "place", "label"],
        {"emissions": "sum(emissions)"},
    )
    total_expr = "sum(emissions) OVER (PARTITION BY year_filter, type_filter)"
    return derive_columns(breakdown_df, {"share": f"emissions / {total_expr}"})


def decade_mix(rows: DataFrame) -> DataFrame:
    """Sum electricity and gas use per filter combination and construction decade."""
    with_decade_df = derive_columns(rows, {"decade": "int(floor(year / 10) * 10)"})
    return _sum_by_filter(
        with_decade_df, ["decade"], {"elec_kbtu": "elec_kbtu", "gas_kbtu": "gas_kbtu"}
    )


def heat_cells(rows: DataFrame) -> DataFrame:
    """Count reports and sum emissions per filter combination and heatmap cell."""
    cell = grid_cell()
    return _sum_by_filter(
        derive_columns(rows, cell),
        [*cell],
        {"n_reports": "1", "emissions": "total_ghg"},
    )


def scatter_points(rows: DataFrame, points: int = 200) -> DataFrame:
    """Return the first reports by id per filter combination, for the energy vs. emissions scatter plot."""
    candidates_df = top_k(rows, _DIMENSIONS, ["report_id"], points).drop("place")
    selected_df = top_k(
        _explode_filter_options(candidates_df), FILTER_COLUMNS, ["report_id"], points
    )
    return selected_df.select(
        *FILTER_COLUMNS, "report_id", "site_energy", "total_ghg", "energy_star"
    )


def _explode_filter_options(df: DataFrame) -> DataFrame:
    by_year_df = derive_columns(
        df, {"year_filter": "explode(array('All', string(year)))"}
    )
    return derive_columns(
        by_year_df, {"type_filter": "explode(array_distinct(array('All', type)))"}
    )


def _sum_by_filter(
    rows: DataFrame, group_by: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    group_keys = list(dict.fromkeys([*_DIMENSIONS, *group_by]))
    sums_df = summarize(
        rows, group_keys, {name: f"sum({expr})" for name, expr in measures.items()}
    )
    return summarize(
        _explode_filter_options(sums_df),
        [*FILTER_COLUMNS, *group_by],
        {name: f"sum({name})" for name in measures},
    )


def _top_n_by_sum(sums_df: DataFrame, label_column: str, top: int) -> DataFrame:
    """Return the top rows by emissions, rounded for ranking so that summation order cannot break ties."""
    return top_k(
        sums_df, FILTER_COLUMNS, [F.round("emissions", 6).desc(), label_column], top
    )
