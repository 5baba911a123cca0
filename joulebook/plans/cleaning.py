"""Jobs that run the full cleaning pipeline, or a single step, on the raw reports."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from joulebook.cleaning import checks, steps
from joulebook.cleaning.runs import run_cleaning
from joulebook.operators.staging import materialize_summary, ensure_parallelism
from joulebook.schema import CLEANED_TABLE
from joulebook.settings import DEFAULTS, Settings
from joulebook.sources.csv_export import export_csv, read_export
from joulebook.sources.tables import read_reports, read_reports_repartitioned
from joulebook.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def clean_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the raw reports, impute missing values and publish the cleaned table.

    Also publishes each step's retained rows, removed rows and counts, and records the table's
    fingerprint in the load history.
    """
    workspace = Workspace(spark, out_dir)
    reports_df = read_reports_repartitioned(spark, data_dir, out_dir)
    return run_cleaning(reports_df, settings.cleaning, workspace=workspace).publish(
        workspace
    )


def clean_removed_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the reports removed by cleaning, with step and reason, and publish the full records."""
    run = run_cleaning(read_reports(spark, data_dir, out_dir), settings.cleaning)
    removed_df = Workspace(spark, out_dir).publish(
        "removed_reports", run.removed(), ["step"]
    )
    return removed_df.select(
        "report_id",
        "building_id",
        "primary_property_type",
        "property_name",
        "step",
        "reason",
    )


def clean_step_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count input, matched, removed and remaining rows per cleaning step and rule."""
    reports_df = read_reports(spark, data_dir, out_dir)
    run = run_cleaning(reports_df, settings.cleaning)
    return Workspace(spark, out_dir).publish(
        "cleaning_audit",
        run.audit(),
        dropped_columns=[
            name for name in reports_df.columns if name not in run.cleaned.columns
        ],
        details={name: step.details for name, step in run.steps.items()},
    )


def clean_quality_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run data quality checks on the cleaned table. Failed checks log a warning but do not fail the job."""
    workspace = Workspace(spark, out_dir)
    cleaned_df = read_cleaned_reports(workspace, data_dir, settings)
    results_df = materialize_summary(
        checks.check_quality(
            cleaned_df, read_reports(spark, data_dir, out_dir), settings.cleaning
        )
    )
    for failure in results_df.where("NOT passed").collect():
        logger.warning(
            "Quality check %s failed: measured %s", failure.check_name, failure.measured
        )
    workspace.publish("campus_floors", checks.campus_floors(cleaned_df))
    return results_df


def export_clean_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the cleaned reports as fully quoted CSV, audit the export and read it back."""
    workspace = Workspace(spark, out_dir)
    cleaned_df = run_cleaning(
        read_reports_repartitioned(spark, data_dir, out_dir), settings.cleaning
    ).cleaned
    export_csv(workspace, "cleaned_reports_csv", cleaned_df)
    return read_export(workspace, "cleaned_reports_csv")


def campus_floor_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count cleaned campus reports by number of floors, to check the effect of imputation."""
    return checks.campus_floors(
        read_cleaned_reports(Workspace(spark, out_dir), data_dir, settings)
    )


def scope_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Normalize the building type and flag residential buildings with a removal reason."""
    flagged_df = _run_cleaning_step(spark, data_dir, out_dir, settings, "scope_filter")
    return flagged_df.select(
        "report_id", "building_type", "primary_property_type", "reason"
    )


def physical_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Repair weather-normalized values and floor counts, and flag physically impossible reports."""
    flagged_df = _run_cleaning_step(
        spark, data_dir, out_dir, settings, "physical_checks"
    )
    repaired_columns = ("site_energy_wn", "source_eui_wn", "site_eui_wn", "n_floors")
    return flagged_df.select(
        "report_id", *repaired_columns, "is_zero_floor", "is_campus", "reason"
    )


def group_zscores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute log-scale z-scores of each report's energy metrics within its property type."""
    outlier_settings = settings.cleaning.outliers
    scored_df = steps.add_outlier_scores(
        read_reports(spark, data_dir), outlier_settings, outlier_settings.zscore_columns
    )
    return scored_df.select(
        "report_id",
        *(f"z_{c}" for c in outlier_settings.zscore_columns),
        "extreme_count",
    )


def group_iqr_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag sizes and intensities outside the IQR fences of their property type."""
    outlier_settings = settings.cleaning.outliers
    flagged_df = steps.add_outlier_scores(
        read_reports(spark, data_dir),
        outlier_settings,
        (),
        outlier_settings.iqr_columns,
    )
    return flagged_df.select(
        "report_id", *(f"iqr_{name}" for name in outlier_settings.iqr_columns)
    )


def outlier_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag outliers within each property type, exempting inherently large types."""
    flagged_df = _run_cleaning_step(
        spark, data_dir, out_dir, settings, "outlier_filter"
    )
    return flagged_df.select(
        "report_id", "extreme_count", "iqr_critical", "is_protected", "reason"
    )


def compliance_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mark pre-flagged, non-compliant and mostly null reports for removal, using raw, unimputed values."""
    flagged_df = _run_cleaning_step(
        spark, data_dir, out_dir, settings, "compliance_filter"
    )
    return flagged_df.select(
        "report_id", "is_mixed_use", "has_score", "largest_use_type", "n_null", "reason"
    )


def cascade_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute numeric nulls with the per-type median, falling back to the global median, and record the counts."""
    reports_df = read_reports(spark, data_dir, out_dir)
    imputed_df, n_imputed = steps.impute_reports(
        reports_df, ensure_parallelism(reports_df, "report_id", by_size=True)
    )
    Workspace(spark, out_dir).record("imputation_counts", imputed_values=n_imputed)
    return imputed_df.select("report_id", *steps.IMPUTED_COLUMNS)


def read_cleaned_reports(
    workspace: Workspace, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the published cleaned table. A scratch workspace starts empty, so the table is built first."""
    if workspace.is_scratch:
        reports_df = read_reports_repartitioned(
            workspace.spark, data_dir, workspace.root
        )
        workspace.publish(
            CLEANED_TABLE, run_cleaning(reports_df, settings.cleaning).cleaned
        )
    return workspace.read(CLEANED_TABLE)


def _run_cleaning_step(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    settings: Settings,
    step: str,
) -> DataFrame:
    """Apply one cleaning step to the raw reports and publish its retained and removed rows."""
    step_settings = replace(settings.cleaning, steps=(step,), impute=False)
    reports_df = read_reports_repartitioned(spark, data_dir, out_dir)
    return (
        run_cleaning(
            reports_df,
            step_settings,
            workspace=Workspace(spark, out_dir),
            folder="single_steps",
        )
        .steps[step]
        .rows
    )
