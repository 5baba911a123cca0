"""Anomaly checks that are stricter than the cleaning rules, to measure the impact of tightening them."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from joulebook.cleaning.steps import (
    FUEL_RELATIVE_ERROR,
    NON_NEGATIVE_COLUMNS,
    USE_RATIO,
)
from joulebook.functions.sql import any_of, bucketize, case_when, is_in, literal
from joulebook.operators.reshape import derive_columns, expand, summarize, summary_rows
from joulebook.operators.staging import materialize_summary

# Severity bands for how far the largest use's area exceeds the total: up to 5%, up to 30%, or more.
RATIO_BANDS = ("tolerated", "intermediate", "critical")
_RATIO_BAND = (
    f"if({USE_RATIO} > 1, {bucketize(USE_RATIO, (1.05, 1.3), RATIO_BANDS)}, NULL)"
)
_HAS_MULTIPLE_BUILDINGS = "coalesce(n_buildings > 1, false)"


class AnomalyRule(NamedTuple):
    """A named anomaly condition. If ``removes`` is set, matching reports are rejected and skip later rules."""

    name: str
    removes: bool
    condition: str


ANOMALY_RULES = (
    AnomalyRule(
        "negative_energy", True, any_of(f"{name} < 0" for name in NON_NEGATIVE_COLUMNS)
    ),
    AnomalyRule("invalid_area", True, "gfa_total <= 0"),
    AnomalyRule(
        "zero_floors_campus", False, "n_floors <= 0 AND building_type <=> 'Campus'"
    ),
    AnomalyRule(
        "zero_floors_single", False, "n_floors <= 0 AND NOT building_type <=> 'Campus'"
    ),
    AnomalyRule("bad_status", True, "NOT compliance_status <=> 'Compliant'"),
    AnomalyRule("ratio_critical", True, "band = 'critical'"),
    AnomalyRule(
        "ratio_multi", False, f"band = 'intermediate' AND {_HAS_MULTIPLE_BUILDINGS}"
    ),
    AnomalyRule(
        "ratio_single", True, f"band = 'intermediate' AND NOT {_HAS_MULTIPLE_BUILDINGS}"
    ),
    AnomalyRule("ratio_tolerated", False, "band = 'tolerated'"),
    AnomalyRule("energy_mismatch", True, f"{FUEL_RELATIVE_ERROR} > 0.1D"),
    AnomalyRule("invalid_year", True, "year_built NOT BETWEEN 1900 AND 2015"),
)


def flag_anomalies(reports_df: DataFrame) -> DataFrame:
    """Add the area ratio ``band`` and an ``anomaly`` column naming the first rule that rejects the report."""
    rejection_expr = case_when(
        [(rule.condition, rule.name) for rule in ANOMALY_RULES if rule.removes]
    )
    return derive_columns(
        derive_columns(reports_df, {"band": _RATIO_BAND}), {"anomaly": rejection_expr}
    )


def count_anomalies(flagged_df: DataFrame) -> DataFrame:
    """Count each anomaly among reports not rejected by an earlier rule, plus removed and kept totals."""
    rules = []
    for index, rule in enumerate(ANOMALY_RULES):
        already_rejected = is_in(
            "anomaly",
            [earlier.name for earlier in ANOMALY_RULES[:index] if earlier.removes],
        )
        rules.append(
            rule._replace(condition=f"{rule.condition} AND NOT {already_rejected}")
        )
    rules.append(AnomalyRule("total_removed", True, "anomaly IS NOT NULL"))
    rules.append(AnomalyRule("total_kept", False, "anomaly IS NULL"))
    row_specs = [
        {
            "anomaly": literal(name),
            "removes": literal(removes),
            "n_cases": f"count_if({condition})",
            "pct": f"try_divide(100D * count_if({condition}), count(1))",
        }
        for name, removes, condition in rules
    ]
    return summary_rows(flagged_df, row_specs)


def oversized_uses(reports_df: DataFrame) -> DataFrame:
    """Return reports whose largest use exceeds their total floor area, with ``ratio`` and ``band``."""
    with_ratio_df = derive_columns(
        reports_df.where("gfa_total > 0"), {"ratio": USE_RATIO, "band": _RATIO_BAND}
    )
    return with_ratio_df.where("ratio > 1")


def crosstab_bands_by_status(oversized_df: DataFrame) -> DataFrame:
    """Count reports per compliance status and ratio band, with overall and per-status percentages."""
    counts = {band: f"count_if(band = {literal(band)})" for band in RATIO_BANDS}
    with_status_df = oversized_df.where("compliance_status IS NOT NULL")
    status_counts_df = materialize_summary(
        summarize(with_status_df, ["compliance_status"], {"n": "count(1)", **counts})
    )
    total = status_counts_df.selectExpr("sum(n)").first()[0]
    projections = [
        {
            "band": literal(band),
            "n_reports": band,
            "pct_total": f"100D * {band} / {literal(total)}",
            "pct_status": f"100D * {band} / n",
        }
        for band in RATIO_BANDS
    ]
    return expand(status_counts_df, projections, ["compliance_status"])
