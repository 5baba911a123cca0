"""SQL expressions for derived features.

Training, retraining and serving share the formulas but differ in some conventions. Each function
documents its differences so that training-serving skew can be avoided.
"""

from pyspark.sql import DataFrame

from joulebook.functions.sql import clip_lower, bucketize, flag, literal
from joulebook.operators.reshape import derive_columns
from joulebook.settings import DEFAULTS, FeatureSettings

# Source columns needed to derive the serving features and the target from a file record.
RECORD_SOURCE_COLUMNS = (
    "data_year",
    "year_built",
    "n_floors",
    "n_buildings",
    "gfa_total",
    "gfa_parking",
    "energy_star",
    "latitude",
    "longitude",
    "primary_property_type",
    "building_type",
    "neighborhood",
    "total_ghg",
)

# Input features of the serving model, in order.
SERVING_INPUTS = (
    "n_floors",
    "n_buildings",
    "age",
    "energy_star",
    "primary_property_type",
    "building_type",
    "neighborhood",
    "latitude",
    "longitude",
    "is_downtown",
    "distance_to_center",
    "log_gfa",
    "surface_per_building",
    "surface_per_floor",
    "has_parking",
    "parking_share",
    "has_energy_star",
    "has_gas",
    "has_steam",
    "age_energy_star",
)

LOG_EMISSIONS = "if(total_ghg >= 0, log1p(total_ghg), NULL)"

_TRAINING_EPSILON = literal(1e-9)
_SERVING_EPSILON = literal(1e-6)
_MAX_AGE = 200
_DOWNTOWN_PATTERN = r"\A\p{IsWhite_Space}*+(?i:downtown)\p{IsWhite_Space}*+\z"
_AREA = f"({clip_lower('gfa_total', 1.0)} + {_TRAINING_EPSILON})"
_ELEC, _GAS, _STEAM = (
    f"coalesce({fuel}_kbtu, 0D)" for fuel in ("elec", "gas", "steam")
)
_FOSSIL = f"({_GAS} + {_STEAM})"
_GAS_TO_ELEC = f"try_divide({_GAS}, {_ELEC} + 1)"

ENERGY_MIX = {
    "fossil_kbtu": _FOSSIL,
    "fossil_ratio": f"try_divide({_FOSSIL}, coalesce(site_energy, 0D) + 1)",
    "electrification_rate": f"try_divide({_ELEC}, coalesce(site_energy, 0D) + 1)",
    "energy_intensity": f"site_energy / {_AREA}",
    "fossil_intensity": f"{_FOSSIL} / {_AREA}",
    "elec_intensity": f"{_ELEC} / {_AREA}",
    "gas_intensity": f"{_GAS} / {_AREA}",
    "steam_intensity": f"{_STEAM} / {_AREA}",
    "gas_to_elec": _GAS_TO_ELEC,
    "log_gas_to_elec": f"log1p({_GAS_TO_ELEC})",
    "log_elec": f"log1p({_ELEC})",
    "log_gas": f"log1p({_GAS})",
    "log_steam": f"log1p({_STEAM})",
    "log_energy": f"log1p({clip_lower('site_energy', 0.0)})",
    "size_intensity": "gfa_total * site_eui",
    "era": bucketize(
        "year_built", (1949, 1979, 1999), ("<1950", "1950-1980", "1980-2000", ">2000")
    ),
}


def add_report_features(
    cleaned: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Add all derived features to cleaned reports. Out-of-range building ages are set to null."""
    age = f"({settings.base_year} - double(year_built))"
    with_age = derive_columns(
        cleaned, {"age": f"if({age} >= 0 AND {age} <= {_MAX_AGE}, {age}, NULL)"}
    )
    report_exprs = {
        "has_parking": flag("gfa_parking > 0"),
        "parking_share": f"coalesce(gfa_parking, 0D) / {_AREA}",
        "has_gas": flag("gas_kbtu > 0"),
        "has_steam": flag("steam_kbtu > 0"),
        "age_energy_star": "age * energy_star",
        "age_gfa": "age * gfa_total",
    }
    return derive_columns(
        with_age,
        _common_feature_exprs(settings, _TRAINING_EPSILON) | report_exprs | ENERGY_MIX,
    )


def add_record_features(
    records: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Add the serving features and the target ``actual_log`` to raw file records.

    Files have no gas or steam flag, so both are set to 0. A missing ENERGY STAR score is treated
    as 0 in the age interaction term.
    """
    age = "(double(data_year) - year_built)"
    record_exprs = {
        "age": age,
        "has_parking": flag("gfa_parking > 0"),
        "parking_share": f"try_divide(gfa_parking, gfa_total + {_SERVING_EPSILON})",
        "has_gas": "0",
        "has_steam": "0",
        "age_energy_star": f"{age} * coalesce(energy_star, 0D)",
        "actual_log": LOG_EMISSIONS,
    }
    return derive_columns(
        records, _common_feature_exprs(settings, _SERVING_EPSILON) | record_exprs
    )


def add_request_features(
    requests: DataFrame, settings: FeatureSettings = DEFAULTS.features
) -> DataFrame:
    """Add the serving features to valid requests. Parking area is ignored if ``has_parking`` is 0."""
    parking_area = "if(has_parking = 0, 0D, coalesce(gfa_parking, 0D))"
    request_exprs = {
        "n_floors": "double(n_floors)",
        "n_buildings": "double(n_buildings)",
        "parking_share": f"try_divide({parking_area}, gfa_total + {_SERVING_EPSILON})",
        "age_energy_star": "age * energy_star",
    }
    return derive_columns(
        requests, _common_feature_exprs(settings, _SERVING_EPSILON) | request_exprs
    )


def _common_feature_exprs(settings: FeatureSettings, epsilon: str) -> dict[str, str]:
    center_lat, center_lon = map(literal, settings.town_center)
    return {
        "is_downtown": flag(f"neighborhood RLIKE {literal(_DOWNTOWN_PATTERN)}"),
        "distance_to_center": f"sqrt(pow(latitude - {center_lat}, 2) + pow(longitude - {center_lon}, 2))",
        "log_gfa": f"ln({clip_lower('gfa_total', 1.0)})",
        "surface_per_building": f"gfa_total / ({clip_lower('n_buildings', 1.0)} + {epsilon})",
        "surface_per_floor": f"gfa_total / ({clip_lower('n_floors', 1.0)} + {epsilon})",
        "has_energy_star": flag("energy_star IS NOT NULL"),
    }
