"""Data quality checks on the raw and cleaned reports."""

from pyspark.sql import DataFrame

from joulebook.cleaning.steps import IMPUTED_COLUMNS, impute_reports, screen_outliers
from joulebook.functions.sql import is_in, literal, sum_non_null
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import max_group_size, running_totals
from joulebook.operators.reshape import (
    derive_columns,
    expand,
    melt,
    summarize,
    summary_rows,
)
from joulebook.operators.staging import create_local_df, materialize_summary, stage
from joulebook.schema import PROPERTY_TYPE
from joulebook.settings import CleaningSettings

# Measures that should reconcile, as (reported, expected) expressions.
_EQUIVALENT_MEASURES = {
    "electricity": ("elec_kbtu", "3.412D * elec_kwh"),
    "gas": ("gas_kbtu", "100 * gas_therms"),
    "area": ("gfa_total", "gfa_parking + gfa_building"),
    "uses": (
        "gfa_building",
        sum_non_null(["largest_use_gfa", "second_use_gfa", "third_use_gfa"]),
    ),
}
_LOG_BUCKET = {"bucket": "floor(256 * signum(value) * log1p(abs(value)))"}


def check_unit_consistency(reports: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reconcile fuel usage across units, and floor areas against the sum of their components."""
    checks = []
    for name, (reported, expected) in _EQUIVALENT_MEASURES.items():
        abs_error = f"abs({reported} - ({expected}))"
        ratio = f"try_divide({reported}, {expected})"
        checks.append(
            {
                "check_name": literal(name),
                "n_compared": f"count({abs_error})",
                "n_mismatch": f"count_if({abs_error} > {literal(tolerance)} * abs({reported}))",
                "min_ratio": f"min({ratio})",
                "mean_ratio": f"avg({ratio})",
                "max_ratio": f"max({ratio})",
            }
        )
    return summary_rows(reports, checks)


def audit_outliers(reports: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Count observed, flagged, protected and removed rows per variable and outlier detection method."""

    def build_metrics(
        name: str, method: str, flagged: str, max_abs_z: str
    ) -> dict[str, str]:
        return {
            "variable": literal(name),
            "method": literal(method),
            "n_obs": f"count({name})",
            "n_flagged": f"count_if({flagged})",
            "n_protected": f"count_if({flagged} AND is_protected)",
            "n_removed": f"count_if({flagged} AND reason IS NOT NULL)",
            "max_abs_z": f"double({max_abs_z})",
        }

    config = settings.outliers
    zscore_metrics = [
        build_metrics(c, "zscore", f"far_{c} = 1", f"max(abs(z_{c}))")
        for c in config.zscore_columns
    ]
    iqr_metrics = [
        build_metrics(c, "iqr", f"iqr_{c} = 1", "NULL") for c in config.iqr_columns
    ]
    scored = screen_outliers(reports, settings, in_detail=True).rows
    return summary_rows(scored, zscore_metrics + iqr_metrics)


def check_quality(
    cleaned: DataFrame, raw: DataFrame, settings: CleaningSettings
) -> DataFrame:
    """Return one row per data quality check; ``passed`` is null for informational checks."""

    def build_check(
        name: str, metric: str, pass_condition: str | None = None
    ) -> dict[str, str]:
        passed = (
            f"coalesce({metric} {pass_condition}, false)"
            if pass_condition
            else "boolean(NULL)"
        )
        return {
            "check_name": literal(name),
            "measured": f"double({metric})",
            "passed": passed,
        }

    def eui_error_expr(area_column: str) -> str:
        return f"avg(abs(try_divide(site_energy_wn, {area_column}) - site_eui_wn))"

    null_cells = " + ".join(f"count(1) - count({name})" for name in cleaned.columns)
    is_protected = is_in(PROPERTY_TYPE, settings.outliers.protected_types)
    one_floor_pct = "avg(if(is_campus = 1, if(n_floors = 1, 100, 0), NULL))"
    building_error = eui_error_expr("gfa_building")
    cleaned_checks = [
        build_check("null_cells", null_cells, "= 0"),
        build_check("invalid_gfa", "count_if(gfa_total <= 0)", "= 0"),
        build_check("eui_error_building", building_error, "< 0.001D"),
        build_check(
            "eui_error_total", eui_error_expr("gfa_total"), f"> {building_error}"
        ),
        build_check("building_share", "avg(try_divide(gfa_building, gfa_total))"),
        build_check("protected_rows", f"count_if({is_protected})"),
        build_check("campus_one_floor_pct", one_floor_pct),
    ]
    missing_eui_count = "count_if(site_energy_wn > 0 AND coalesce(site_eui_wn, 0) = 0)"
    raw_checks = [build_check("energy_without_eui", missing_eui_count, "= 0")]
    return summary_rows(cleaned, cleaned_checks).unionByName(
        summary_rows(raw, raw_checks)
    )


def campus_floors(cleaned: DataFrame) -> DataFrame:
    """Count campus reports for each positive floor count."""
    campuses = cleaned.where("is_campus = 1 AND n_floors > 0")
    return summarize(campuses, ["n_floors"], {"n_reports": "count(1)"})


def measure_imputation_shift(reports: DataFrame) -> DataFrame:
    """Compare each column before and after imputation by mean and Kolmogorov-Smirnov distance.

    The difference between the two empirical CDFs is monotonic between consecutive values whose
    frequency imputation changes. Only the narrow buckets containing such a value need per-value
    counts; all others are aggregated per bucket. The distance is still exact.
    """
    deltas = materialize_summary(
        derive_columns(_imputation_frequency_deltas(reports), _LOG_BUCKET)
    )
    changed_buckets = materialize_summary(
        summarize(deltas, ["variable", "bucket"], {"touched": "true"})
    )
    raw = derive_columns(
        melt(reports, {name: f"double({name})" for name in IMPUTED_COLUMNS}),
        _LOG_BUCKET,
    )
    raw = derive_columns(
        lookup_join(raw, changed_buckets, ["variable", "bucket"]),
        {"point": "if(touched, value, NULL)"},
    )
    group_keys = ["variable", "bucket", "point"]
    raw_counts = summarize(raw, group_keys, {"n": "count(1)", "total": "sum(value)"})
    adjustments = deltas.selectExpr(
        "variable", "bucket", "value AS point", "change", "change * value AS moved"
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("n", "total", "change", "moved")
    }
    histogram = stage(
        summarize(
            raw_counts.unionByName(adjustments, allowMissingColumns=True),
            group_keys,
            sum_exprs,
        )
    )

    agg_exprs = {
        "n_before": "sum(n)",
        "n_filled": "sum(change)",
        "mean_before": "sum(total) / sum(n)",
        "mean_after": "sum(total + moved) / sum(n + change)",
    }
    totals = materialize_summary(summarize(histogram, ["variable"], agg_exprs))
    cumsum_exprs = {"upto_before": "n", "upto_after": "n + change"}
    histogram = running_totals(
        histogram,
        ["variable"],
        group_keys[1:],
        cumsum_exprs,
        max_group_size(histogram, ["variable"]),
    )
    ks_agg = {
        "ks_distance": "max(abs(upto_before / n_before - upto_after / (n_before + n_filled)))"
    }
    shift_stats = summarize(
        lookup_join(histogram, totals, ["variable"]), totals.columns, ks_agg
    ).drop("n_before")
    variables = create_local_df(
        reports.sparkSession, zip(IMPUTED_COLUMNS), "variable string"
    )
    return variables.join(shift_stats, "variable", "left").fillna({"n_filled": 0})


def _imputation_frequency_deltas(reports: DataFrame) -> DataFrame:
    """Return the values whose frequency imputation changes, with the count delta in ``change``."""
    imputed, _ = impute_reports(
        derive_columns(reports, {f"filed_{c}": f"double({c})" for c in IMPUTED_COLUMNS})
    )
    pairs = [
        {"variable": literal(c), "before": f"filed_{c}", "after": c}
        for c in IMPUTED_COLUMNS
    ]
    change_counts = (
        expand(imputed, pairs)
        .where("NOT before <=> after")
        .groupBy("variable", "before", "after")
        .count()
    )
    delta_exprs = [
        {"value": "before", "change": "-count"},
        {"value": "after", "change": "count"},
    ]
    return expand(change_counts, delta_exprs, ["variable"]).where("value IS NOT NULL")
