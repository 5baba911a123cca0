"""The four cleaning steps. Each repairs values, adds flags and marks rows for removal."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from joulebook.functions.sql import (
    any_of,
    count_true,
    flag,
    is_in,
    literal,
    sum_non_null,
)
from joulebook.operators.imputation import fit_cascading_medians
from joulebook.operators.outliers import score_outliers
from joulebook.operators.reshape import derive_columns
from joulebook.operators.rules import RemovalRule, ScreeningResult, apply_rules
from joulebook.schema import PROPERTY_TYPE, source_column_names
from joulebook.settings import CleaningSettings, OutlierSettings

Step = Callable[[DataFrame, CleaningSettings], ScreeningResult]

IMPUTED_COLUMNS = [
    name for name in source_column_names("int", "double") if name != "data_year"
]
NON_NEGATIVE_COLUMNS = ("site_energy", "total_ghg", "elec_kbtu", "gas_kbtu")
FUEL_COLUMNS = ("elec_kbtu", "gas_kbtu", "steam_kbtu")

USE_RATIO = "try_divide(largest_use_gfa, gfa_total)"
FUEL_RELATIVE_ERROR = (
    f"try_divide(abs({sum_non_null(FUEL_COLUMNS)} - site_energy), site_energy)"
)
_INTENSITY = {"site_eui_wn": "try_divide(site_energy_wn, gfa_building)"}
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def screen_scope(reports: DataFrame, settings: CleaningSettings) -> ScreeningResult:
    """Standardise building type labels and mark residential buildings for removal."""
    config = settings.scope
    building_type_excluded = is_in("building_type", config.excluded_building_types)
    property_type_excluded = is_in(PROPERTY_TYPE, config.excluded_property_types)
    rules = [
        RemovalRule(
            "Both Types Excluded",
            f"{building_type_excluded} AND {property_type_excluded}",
        ),
        RemovalRule("BuildingType Excluded", building_type_excluded),
        RemovalRule("PrimaryPropertyType Excluded", property_type_excluded),
    ]
    return apply_rules(
        reports.replace(dict(config.building_type_aliases), subset="building_type"),
        rules,
    )


def screen_physics(reports: DataFrame, settings: CleaningSettings) -> ScreeningResult:
    """Repair weather-normalised values and floor counts, and mark physically impossible reports."""
    config = settings.physical
    repairs = {
        "site_energy_wn": _normalised_or_raw("site_energy"),
        "source_eui_wn": _normalised_or_raw("source_eui"),
        "n_floors": "if(n_floors > 0, n_floors, NULL)",
        "is_zero_floor": flag("n_floors <= 0"),
        "is_campus": flag(f"building_type = {literal(config.campus_label)}"),
    }
    has_negative = any_of(
        f"{name} < {literal(config.min_energy)}" for name in NON_NEGATIVE_COLUMNS
    )
    rules = [
        RemovalRule("Invalid GFA (<= 0)", f"gfa_total <= {literal(config.min_area)}"),
        RemovalRule("Negative Energy/GHG values", has_negative),
        RemovalRule(
            "Incoherent GFA Ratio", f"{USE_RATIO} > {literal(config.max_use_ratio)}"
        ),
        RemovalRule(
            "Energy Sum Mismatch",
            f"{FUEL_RELATIVE_ERROR} > {literal(config.max_fuel_gap)}",
        ),
    ]
    return apply_rules(
        derive_columns(derive_columns(reports, repairs), _INTENSITY), rules
    )


def screen_outliers(
    reports: DataFrame, settings: CleaningSettings, in_detail: bool = False
) -> ScreeningResult:
    """Mark outliers within each property type, exempting types where large values are expected.

    ``in_detail`` retains every variable's score and flag, including IQR flags that do not cause removal.
    """
    config = settings.outliers
    iqr_columns = dict.fromkeys(
        (*config.critical_columns, *(config.iqr_columns if in_detail else ()))
    )
    scored = add_outlier_scores(
        derive_columns(reports, _INTENSITY),
        config,
        config.zscore_columns,
        [*iqr_columns],
    )
    flag_exprs = {
        "iqr_critical": any_of(f"iqr_{name} = 1" for name in config.critical_columns),
        "is_protected": is_in(PROPERTY_TYPE, config.protected_types),
    }
    count_limit = config.extreme_count_limit
    rules = [
        RemovalRule(f"ZScoreSum≥{count_limit}", f"extreme_count >= {count_limit}"),
        RemovalRule("Critical IQR Outlier", "iqr_critical"),
    ]
    flagged = derive_columns(scored, flag_exprs)
    if not in_detail:
        flagged = flagged.select(*reports.columns, "extreme_count", *flag_exprs)
    return apply_rules(
        flagged, rules, exempt="is_protected", dropped_columns=[*flag_exprs]
    )


def screen_compliance(
    reports: DataFrame, settings: CleaningSettings
) -> ScreeningResult:
    """Mark pre-flagged, non-compliant and mostly empty reports, and add presence flags.

    If imputation is enabled, compliant reports without an outlier flag are imputed from the medians
    of that subset, and ``n_null`` counts only the nulls that remain.
    """
    config = settings.compliance
    is_outlier = f"coalesce(outlier RLIKE {literal(_NON_WHITESPACE_PATTERN)}, false)"
    is_compliant = f"compliance_status <=> {literal(config.allowed_status)}"
    is_valid = f"NOT {is_outlier} AND {is_compliant}"
    df = derive_columns(
        reports,
        {
            "is_mixed_use": flag("second_use_type IS NOT NULL"),
            "has_score": flag("energy_star IS NOT NULL"),
            "largest_use_type": f"coalesce(largest_use_type, {PROPERTY_TYPE}, 'Unknown')",
        },
    )
    imputed_counts = {}
    if settings.impute:
        df, imputed_counts = impute_reports(df, df.where(is_valid), where=is_valid)
    unimputed_columns = [
        name for name in source_column_names() if not imputed_counts.get(name)
    ]
    df = derive_columns(
        df, {"n_null": count_true(f"{name} IS NULL" for name in unimputed_columns)}
    )
    rules = [
        RemovalRule("Pre-marked Outlier", is_outlier),
        RemovalRule("Non-Compliant Status", f"NOT {is_compliant}"),
        RemovalRule(
            "Excessive Missing Data",
            f"{is_valid} AND n_null > {config.max_missing_cells}",
        ),
    ]
    dropped_columns = [*config.dropped_columns, "n_null"]
    return apply_rules(
        df, rules, dropped_columns=dropped_columns, imputed_values=imputed_counts
    )


STEPS: dict[str, Step] = {
    "scope_filter": screen_scope,
    "physical_checks": screen_physics,
    "outlier_filter": screen_outliers,
    "compliance_filter": screen_compliance,
}


def add_outlier_scores(
    reports: DataFrame,
    settings: OutlierSettings,
    zscore_columns: Sequence[str] = (),
    iqr_columns: Sequence[str] = (),
) -> DataFrame:
    """Add z-scores and IQR flags by property type, and each row's count of extreme z-scores."""
    scored = score_outliers(
        reports,
        PROPERTY_TYPE,
        zscore_columns,
        iqr_columns,
        settings.zscore_limit,
        settings.iqr_multiplier,
        settings.min_group_size,
    )
    return derive_columns(
        scored,
        {"extreme_count": " + ".join(f"far_{name}" for name in zscore_columns) or "0"},
    )


def impute_reports(
    reports: DataFrame, fit_df: DataFrame | None = None, where: str = "true"
) -> tuple[DataFrame, dict[str, int]]:
    """Impute numeric nulls with the property type's median, falling back to the global median.

    To impute only a subset, pass its predicate as ``where`` and its rows as ``fit_df``. Also returns
    the number of imputed values per column.
    """
    imputer, imputed_counts = fit_cascading_medians(
        reports if fit_df is None else fit_df, PROPERTY_TYPE, IMPUTED_COLUMNS
    )
    rounded_floors = {"n_floors": f"if({where}, rint(n_floors), n_floors)"}
    return derive_columns(imputer.apply(reports, where), rounded_floors), imputed_counts


def _normalised_or_raw(raw: str) -> str:
    """Build SQL for the weather-normalised value, using the raw value if it is missing or far too small."""
    normalised = f"{raw}_wn"
    is_missing = f"{raw} > 0 AND coalesce({normalised}, 0D) = 0"
    is_too_small = f"{raw} > 100 AND {normalised} < {raw} * 0.1D"
    return f"if({is_missing} OR {is_too_small}, {raw}, {normalised})"
