"""Building report column definitions and input table schemas."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame


class SourceColumn(NamedTuple):
    """A report column's internal name, data type and default CSV header."""

    name: str
    data_type: str
    header: str


# The 46 columns of the benchmarking portal's file format, in file order.
SOURCE_COLUMNS = (
    SourceColumn("building_id", "bigint", "OSEBuildingID"),
    SourceColumn("data_year", "int", "DataYear"),
    SourceColumn("building_type", "string", "BuildingType"),
    SourceColumn("primary_property_type", "string", "PrimaryPropertyType"),
    SourceColumn("property_name", "string", "PropertyName"),
    SourceColumn("address", "string", "Address"),
    SourceColumn("city", "string", "City"),
    SourceColumn("state_code", "string", "State"),
    SourceColumn("zip_code", "string", "ZipCode"),
    SourceColumn("tax_parcel_id", "string", "TaxParcelIdentificationNumber"),
    SourceColumn("council_district", "int", "CouncilDistrictCode"),
    SourceColumn("neighborhood", "string", "Neighborhood"),
    SourceColumn("latitude", "double", "Latitude"),
    SourceColumn("longitude", "double", "Longitude"),
    SourceColumn("year_built", "int", "YearBuilt"),
    SourceColumn("n_buildings", "double", "NumberofBuildings"),
    SourceColumn("n_floors", "double", "NumberofFloors"),
    SourceColumn("gfa_total", "double", "PropertyGFATotal"),
    SourceColumn("gfa_parking", "double", "PropertyGFAParking"),
    SourceColumn("gfa_building", "double", "PropertyGFABuilding(s)"),
    SourceColumn("use_types", "string", "ListOfAllPropertyUseTypes"),
    SourceColumn("largest_use_type", "string", "LargestPropertyUseType"),
    SourceColumn("largest_use_gfa", "double", "LargestPropertyUseTypeGFA"),
    SourceColumn("second_use_type", "string", "SecondLargestPropertyUseType"),
    SourceColumn("second_use_gfa", "double", "SecondLargestPropertyUseTypeGFA"),
    SourceColumn("third_use_type", "string", "ThirdLargestPropertyUseType"),
    SourceColumn("third_use_gfa", "double", "ThirdLargestPropertyUseTypeGFA"),
    SourceColumn("years_certified", "string", "YearsENERGYSTARCertified"),
    SourceColumn("energy_star", "double", "ENERGYSTARScore"),
    SourceColumn("site_eui", "double", "SiteEUI(kBtu/sf)"),
    SourceColumn("site_eui_wn", "double", "SiteEUIWN(kBtu/sf)"),
    SourceColumn("source_eui", "double", "SourceEUI(kBtu/sf)"),
    SourceColumn("source_eui_wn", "double", "SourceEUIWN(kBtu/sf)"),
    SourceColumn("site_energy", "double", "SiteEnergyUse(kBtu)"),
    SourceColumn("site_energy_wn", "double", "SiteEnergyUseWN(kBtu)"),
    SourceColumn("steam_kbtu", "double", "SteamUse(kBtu)"),
    SourceColumn("elec_kwh", "double", "Electricity(kWh)"),
    SourceColumn("elec_kbtu", "double", "Electricity(kBtu)"),
    SourceColumn("gas_therms", "double", "NaturalGas(therms)"),
    SourceColumn("gas_kbtu", "double", "NaturalGas(kBtu)"),
    SourceColumn("default_data", "boolean", "DefaultData"),
    SourceColumn("owner_comments", "string", "Comments"),
    SourceColumn("compliance_status", "string", "ComplianceStatus"),
    SourceColumn("outlier", "string", "Outlier"),
    SourceColumn("total_ghg", "double", "TotalGHGEmissions"),
    SourceColumn("ghg_intensity", "double", "GHGEmissionsIntensity"),
)

# Strings treated as null in CSV files.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

PROPERTY_TYPE = "primary_property_type"
EMISSIONS = "total_ghg"

# The name under which the cleaned table is published.
CLEANED_TABLE = "cleaned_reports"


def source_column_names(*data_types: str) -> list[str]:
    """Return the source column names, optionally filtered by data type."""
    return [
        c.name for c in SOURCE_COLUMNS if not data_types or c.data_type in data_types
    ]


SOURCE_SCHEMA = ", ".join(
    f"{column.name} {column.data_type}" for column in SOURCE_COLUMNS
)

REQUEST_SCHEMA = (
    "n_floors int, n_buildings int, age double, energy_star double, "
    "primary_property_type string, building_type string, neighborhood string, "
    "latitude double, longitude double, has_parking int, has_gas int, has_steam int, "
    "gfa_total double, gfa_parking double"
)

TABLE_SCHEMAS = {
    "building_reports": f"report_id bigint, {SOURCE_SCHEMA}",
    "report_files": (
        "delivery_id bigint, portfolio string, file_name string, received_at timestamp, "
        "loaded_by string, csv_text string"
    ),
    "source_columns": (
        "column_name string, header_name string, column_no int, portal_type string, "
        "topic string, description string"
    ),
    "scoring_requests": "request_id bigint, received_at timestamp, payload string",
    "prediction_log": f"log_id bigint, logged_at timestamp, {REQUEST_SCHEMA}, predicted_co2 double",
    "model_runs": (
        "run_id bigint, experiment string, run_name string, started_at timestamp, "
        "run_status string, params array<struct<param_name: string, param_value: string>>, "
        "r2 double, mae double, rmse double, mape double"
    ),
    "backtest_predictions": "run_id bigint, report_id bigint, predicted_log double",
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the DataFrame."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
