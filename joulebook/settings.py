"""Job settings, with defaults that can be overridden from a TOML file or the command line."""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any


@dataclass(frozen=True)
class ScopeSettings:
    """Scope filters that exclude residential buildings from the study."""

    building_type_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"Nonresidential WA": "NonResidential"}
    )
    excluded_building_types: tuple[str, ...] = (
        "Multifamily LR (1-4)",
        "Multifamily MR (5-9)",
        "Multifamily HR (10+)",
    )
    excluded_property_types: tuple[str, ...] = (
        "Residence Hall",
        "Senior Care Community",
        "Low-Rise Multifamily",
    )


@dataclass(frozen=True)
class PhysicalSettings:
    """Thresholds for the physical plausibility checks."""

    min_area: float = 0.0
    min_energy: float = 0.0
    max_use_ratio: float = 1.4
    max_fuel_gap: float = 0.25
    campus_label: str = "Campus"


@dataclass(frozen=True)
class OutlierSettings:
    """Columns and thresholds for outlier detection within each property type."""

    zscore_columns: tuple[str, ...] = (
        "site_energy",
        "site_energy_wn",
        "total_ghg",
        "site_eui_wn",
        "source_eui",
        "source_eui_wn",
        "elec_kwh",
        "elec_kbtu",
    )
    iqr_columns: tuple[str, ...] = (
        "n_floors",
        "ghg_intensity",
        "site_eui",
        "gas_therms",
        "gas_kbtu",
        "steam_kbtu",
        "gfa_total",
        "largest_use_gfa",
        "second_use_gfa",
        "energy_star",
    )
    critical_columns: tuple[str, ...] = ("site_eui", "gfa_total")
    protected_types: tuple[str, ...] = ("University", "Hospital", "Large Office")
    zscore_limit: float = 4.0
    extreme_count_limit: int = 4
    iqr_multiplier: float = 4.0
    min_group_size: int = 6


@dataclass(frozen=True)
class ComplianceSettings:
    """Compliance and completeness requirements for reports, and the sparse columns to drop."""

    allowed_status: str = "Compliant"
    max_missing_cells: int = 14
    dropped_columns: tuple[str, ...] = (
        "second_use_type",
        "second_use_gfa",
        "third_use_type",
        "third_use_gfa",
        "years_certified",
        "owner_comments",
        "outlier",
    )


@dataclass(frozen=True)
class CleaningSettings:
    """The cleaning steps, their order and their thresholds."""

    steps: tuple[str, ...] = (
        "scope_filter",
        "physical_checks",
        "outlier_filter",
        "compliance_filter",
    )
    impute: bool = True
    scope: ScopeSettings = field(default_factory=ScopeSettings)
    physical: PhysicalSettings = field(default_factory=PhysicalSettings)
    outliers: OutlierSettings = field(default_factory=OutlierSettings)
    compliance: ComplianceSettings = field(default_factory=ComplianceSettings)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature engineering and column selection settings for the model table.

    Columns are dropped if they are in ``dropped`` or their name contains any of ``dropped_patterns``.
    Of the rest, those in ``allowed`` are selected, in that order; an empty allowlist keeps them all.
    """

    # Reference year for computing building age.
    base_year: int = 2016
    # Latitude and longitude of the reference point for distance features.
    town_center: tuple[float, float] = (47.6038, -122.3301)
    with_score: bool = True
    dropped: tuple[str, ...] = (
        "building_id",
        "data_year",
        "property_name",
        "address",
        "city",
        "state_code",
        "tax_parcel_id",
        "use_types",
        "years_certified",
        "default_data",
        "owner_comments",
        "compliance_status",
        "extreme_count",
    )
    # Energy consumption and intensity determine emissions, so they would leak the target.
    dropped_patterns: tuple[str, ...] = (
        "kbtu",
        "kwh",
        "therms",
        "eui",
        "site_energy",
        "intensity",
        "ratio",
        "rate",
        "to_elec",
        "log_energy",
        "log_elec",
        "log_gas",
        "log_steam",
    )
    allowed: tuple[str, ...] = (
        "is_mixed_use",
        "has_score",
        "total_ghg",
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


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the train/test split, model training and hyperparameter search.

    ``params`` overrides the model's default hyperparameters. ``grids`` lists the candidate values
    per model and hyperparameter.
    """

    experiment: str = "building_emissions"
    model: str = "forest"
    params: Mapping[str, Any] = field(default_factory=dict)
    scaling: str = "robust"
    searched: tuple[str, ...] = ("ridge",)
    contenders: tuple[str, ...] = ("ridge", "lasso", "forest", "boosting")
    grids: Mapping[str, Mapping[str, list]] = field(default_factory=dict)
    test_share: float = 0.2
    folds: int = 3
    seed: int = 42


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run."""

    cleaning: CleaningSettings = field(default_factory=CleaningSettings)
    features: FeatureSettings = field(default_factory=FeatureSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)

    def changed(self, **sections: Mapping[str, Any]) -> "Settings":
        """Return a copy with nested overrides applied, e.g. ``changed(cleaning={"impute": False})``."""
        return _merge_settings(self, sections, "")


DEFAULTS = Settings()


def load_settings(path: str | None = None, overrides: Iterable[str] = ()) -> Settings:
    """Merge the defaults with an optional TOML file, then overrides such as ``cleaning.impute=false``."""
    settings = DEFAULTS
    if path:
        with open(path, "rb") as file:
            settings = settings.changed(**tomllib.load(file))
    for override in overrides:
        try:
            parsed_override = tomllib.loads(override)
        except tomllib.TOMLDecodeError:
            key, _, raw_value = override.partition("=")
            parsed_override = tomllib.loads(f"{key}='''{raw_value}'''")
        settings = settings.changed(**parsed_override)
    return settings


def _merge_settings(current: Any, override: Any, prefix: str) -> Any:
    if is_dataclass(current) and isinstance(override, Mapping):
        unknown_keys = sorted(set(override) - {f.name for f in fields(current)})
        if unknown_keys:
            raise ValueError(f"Unknown setting: {prefix}{unknown_keys[0]}")
        merged = {
            k: _merge_settings(getattr(current, k), v, f"{prefix}{k}.")
            for k, v in override.items()
        }
        return replace(current, **merged)
    if isinstance(current, dict) and isinstance(override, Mapping):
        nested = {
            k: {**current[k], **v}
            for k, v in override.items()
            if isinstance(current.get(k), dict)
        }
        return {**current, **override, **nested}
    if (type(current), type(override)) in ((tuple, list), (float, int)):
        return type(current)(override)
    if type(current) is not type(override):
        raise ValueError(
            f"Setting {prefix[:-1]} must be a {type(current).__name__}: {override!r}"
        )
    return override
