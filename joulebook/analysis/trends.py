"""Emission trends by construction year and location."""

import numpy as np
from pyspark.sql import DataFrame

from joulebook.functions.sql import all_not_null, bucketize, literal
from joulebook.operators.joins import lookup_join
from joulebook.operators.quantiles import medians
from joulebook.operators.reshape import derive_columns, summarize, summary_rows
from joulebook.operators.staging import create_local_df, materialize_summary

ERAS = ("Pre-1950", "1950-1979", "1980-1999", "2000-2009", "2010-2016")
AGE_GROUPS = ("New", "Mid-Aged", "Aged", "Old", "Very Old")

# Reports with a null year default to the latest era.
ERA = f"coalesce({bucketize('year_built', (1949, 1979, 1999, 2009), ERAS)}, {literal(ERAS[-1])})"
MAPPABLE_CONDITION = "latitude != 0 AND longitude != 0 AND total_ghg > 0"


def age_group(reports_df: DataFrame) -> str:
    """Build a SQL expression that bins building age into five equal-width groups over the observed range."""
    min_year, max_year = reports_df.selectExpr(
        "double(min(year_built))", "double(max(year_built))"
    ).first()
    if min_year == max_year:
        return (
            f"if(year_built IS NULL, NULL, {literal(AGE_GROUPS[len(AGE_GROUPS) // 2])})"
        )
    bin_edges = [
        (max_year - min_year) * i / len(AGE_GROUPS) for i in range(1, len(AGE_GROUPS))
    ]
    return bucketize(f"({literal(max_year)} - year_built)", bin_edges, AGE_GROUPS)


def emissions_by_age(reports_df: DataFrame) -> DataFrame:
    """Compute report count and mean emissions per era and per age group, including empty groups."""
    aggregates = {
        "n_reports": "count(1)",
        "n_values": "count(total_ghg)",
        "total": "sum(total_ghg)",
    }
    yearly_df = materialize_summary(summarize(reports_df, ["year_built"], aggregates))
    row_specs = []
    for scheme, bands in (("era", ERAS), ("age_group", AGE_GROUPS)):
        for band_no, band in enumerate(bands, start=1):
            band_sums = {
                name: f"sum(if({scheme} = {literal(band)}, {name}, 0))"
                for name in aggregates
            }
            row_specs.append(
                {
                    "scheme": literal(scheme),
                    "band_no": str(band_no),
                    "band": literal(band),
                    "n_reports": f"coalesce({band_sums['n_reports']}, 0)",
                    "mean_ghg": f"try_divide({band_sums['total']}, {band_sums['n_values']})",
                }
            )
    return summary_rows(
        derive_columns(yearly_df, {"era": ERA, "age_group": age_group(yearly_df)}),
        row_specs,
    )


def grid_cell(cells_per_degree: int = 200) -> dict[str, str]:
    """Build SQL expressions for the row and column index of a report's map grid cell."""
    return {
        "cell_y": f"floor(latitude * {cells_per_degree})",
        "cell_x": f"floor(longitude * {cells_per_degree})",
    }


def build_heatmap_grid(reports_df: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Sum emissions on a geographic grid, with the centroid of all mappable reports as the map centre."""
    mappable_df = reports_df.where(MAPPABLE_CONDITION)
    center_lat, center_lon = mappable_df.selectExpr(
        "avg(latitude)", "avg(longitude)"
    ).first()
    cell = grid_cell(cells_per_degree)
    aggregates = {
        "n_reports": "count(1)",
        "emissions": "sum(total_ghg)",
        "mean_latitude": "avg(latitude)",
        "mean_longitude": "avg(longitude)",
        "center_latitude": f"double({literal(center_lat)})",
        "center_longitude": f"double({literal(center_lon)})",
    }
    return summarize(derive_columns(mappable_df, cell), [*cell], aggregates)


def fit_lowess_trend(
    df: DataFrame,
    year: str,
    value: str,
    span_percent: int = 30,
    robust_iterations: int = 3,
) -> DataFrame:
    """Fit Cleveland's robust local regression (LOWESS) of a value on a calendar year.

    Rows with the same year share their distance weights, so each pass aggregates the table to two
    weighted sums per year and fits the local regressions to those. Every pass uses all rows.
    """
    spark = df.sparkSession
    valid_df = df.where(all_not_null(year, value)).selectExpr(
        f"int({year}) AS year", f"double({value}) AS value"
    )

    def collect_yearly_sums(weighted_df: DataFrame) -> np.ndarray:
        sums_df = summarize(
            weighted_df, ["year"], {"w": "sum(weight)", "total": "sum(weight * value)"}
        )
        rows = sorted(sums_df.collect())
        return np.array(rows, np.float64).reshape(-1, 3).T

    years, counts, totals = collect_yearly_sums(
        derive_columns(valid_df, {"weight": "1D"})
    )
    bandwidths = _knn_bandwidths(
        years, counts, max(1, int(counts.sum()) * span_percent // 100)
    )
    trend = _fit_local_regressions(
        years, bandwidths, counts, totals, np.zeros(len(years))
    )

    def build_trend_df() -> DataFrame:
        rows = zip(years.astype(int), counts.astype(int), trend, strict=True)
        return create_local_df(spark, rows, "year int, n bigint, trend double")

    for _ in range(robust_iterations if len(years) else 0):
        residuals_df = derive_columns(
            lookup_join(valid_df, build_trend_df(), ["year"]),
            {"miss": "abs(value - trend)"},
        )
        cutoff = literal(
            6 * medians(residuals_df, [], {"typical": "miss"}).first().typical
        )
        bisquare_expr = f"if(miss < {cutoff}, pow(1 - pow(miss / {cutoff}, 2), 2), if(miss = 0, 1, 0))"
        _, weights, totals = collect_yearly_sums(
            derive_columns(residuals_df, {"weight": bisquare_expr})
        )
        trend = _fit_local_regressions(years, bandwidths, weights, totals, trend)
    return build_trend_df()


def _knn_bandwidths(years: np.ndarray, counts: np.ndarray, k: int) -> list[float]:
    """Return the distance from each year to its k-th nearest observation."""
    bandwidths = []
    for year in years:
        distances = np.abs(years - year)
        order = np.argsort(distances, kind="stable")
        bandwidths.append(
            distances[order[np.searchsorted(np.cumsum(counts[order]), k)]]
        )
    return bandwidths


def _fit_local_regressions(
    years: np.ndarray,
    bandwidths: list[float],
    weights: np.ndarray,
    totals: np.ndarray,
    previous_trend: np.ndarray,
) -> np.ndarray:
    """Return each year's fitted value from a tricube-weighted local linear regression."""
    trend = previous_trend.copy()
    for i, bandwidth in enumerate(bandwidths):
        offsets = years - years[i]
        kernel_weights = (
            np.clip(1 - np.abs(offsets / bandwidth) ** 3, 0, 1) ** 3
            if bandwidth
            else offsets == 0
        )
        local_weights = kernel_weights * weights
        weighted_sums = kernel_weights * totals
        if local_weights.any():
            trend[i] = weighted_sums.sum() / local_weights.sum()
        if np.count_nonzero(local_weights) > 1:
            center = local_weights @ offsets / local_weights.sum()
            offsets -= center
            trend[i] -= (
                center
                * (offsets @ (weighted_sums - local_weights * trend[i]))
                / (local_weights @ offsets**2)
            )
    return trend
