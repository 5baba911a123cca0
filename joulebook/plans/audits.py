"""Jobs that audit the data quality of the raw reports without modifying them."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.analysis import missingness
from joulebook.cleaning import anomalies, checks, duplicates
from joulebook.operators.outliers import approximate_fences
from joulebook.schema import EMISSIONS, PROPERTY_TYPE, source_column_names
from joulebook.settings import DEFAULTS, Settings
from joulebook.sources.tables import read_reports, read_reports_repartitioned
from joulebook.sources.workspace import Workspace


def outlier_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize outlier detection per variable: value count, flagged count and most extreme score."""
    return checks.audit_outliers(read_reports(spark, data_dir), settings.cleaning)


def approx_group_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quartiles and outlier fences per property type in a single pass."""
    outlier_settings = settings.cleaning.outliers
    return approximate_fences(
        read_reports(spark, data_dir),
        PROPERTY_TYPE,
        outlier_settings.iqr_columns,
        outlier_settings.iqr_multiplier,
        outlier_settings.min_group_size,
    )


def anomaly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count anomalies under the stricter rules and publish the reports those rules would remove."""
    workspace = Workspace(spark, out_dir)
    flagged_df = anomalies.flag_anomalies(read_reports(spark, data_dir, out_dir))
    workspace.publish("anomalous_reports", flagged_df.where("anomaly IS NOT NULL"))
    return workspace.publish("anomaly_summary", anomalies.count_anomalies(flagged_df))


def area_ratio_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate compliance status against how much the largest use's area exceeds the total area."""
    oversized_df = anomalies.oversized_uses(read_reports(spark, data_dir, out_dir))
    published_df = Workspace(spark, out_dir).publish("oversized_uses", oversized_df)
    return anomalies.crosstab_bands_by_status(published_df)


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicate reports and duplicates filed under a different building ID."""
    return duplicates.find_duplicates(read_reports(spark, data_dir))


def shared_address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit addresses with multiple reports to distinguish separate buildings from duplicate filings."""
    return duplicates.audit_addresses(read_reports(spark, data_dir))


def unit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check redundant columns for consistency: fuel use in two units, and total versus component areas."""
    return checks.check_unit_consistency(read_reports(spark, data_dir))


def missingness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing scores and emissions per category, and test whether missingness depends on the category."""
    return missingness.missing_by_group(
        read_reports(spark, data_dir),
        ["energy_star", EMISSIONS],
        [PROPERTY_TYPE, "building_type"],
    )


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of missingness between columns."""
    return missingness.correlate_missingness(
        read_reports(spark, data_dir), source_column_names()
    )


def imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate imputation by measuring the distribution shift it causes in each column."""
    return checks.measure_imputation_shift(read_reports_repartitioned(spark, data_dir))
