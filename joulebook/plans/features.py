"""Feature engineering jobs that turn reports into model inputs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from joulebook.cleaning.runs import CleaningRun, run_cleaning
from joulebook.features.derived import ENERGY_MIX
from joulebook.features.table import build_model_table, publish_model_table
from joulebook.functions.sql import to_select_exprs, literal
from joulebook.models.base import PersistableModel
from joulebook.models.layout import unpivot_features
from joulebook.models.preparation import (
    GroupMedianImputer,
    GroupModeImputer,
    LabelEncoder,
    Scaler,
)
from joulebook.models.split import require_disjoint
from joulebook.models.training import TEST_FILTER, TRAIN_FILTER, build_training_data
from joulebook.operators.reshape import expand
from joulebook.operators.staging import run_concurrently, stage
from joulebook.schema import PROPERTY_TYPE
from joulebook.settings import DEFAULTS, Settings
from joulebook.sources import csv_files
from joulebook.sources.history import record_deliveries
from joulebook.sources.tables import (
    read_deliveries,
    read_reports,
    read_reports_repartitioned,
    read_table,
)
from joulebook.sources.workspace import Workspace


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the model table from cleaned, unimputed reports, excluding columns that leak the target."""
    cleaning_settings = replace(settings.cleaning, impute=False)
    cleaned_df = run_cleaning(
        read_reports_repartitioned(spark, data_dir, out_dir), cleaning_settings
    ).cleaned
    features_df = build_model_table(cleaned_df, ["report_id"], settings.features)
    return publish_model_table(
        Workspace(spark, out_dir), features_df, settings.features, data_dir
    )


def files_to_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    csv_dir: str | None = None,
) -> DataFrame:
    """Run the full feature pipeline: load the latest files, clean, impute and derive features.

    Publishes the load history, each cleaning step, the cleaned table and the model table.
    """
    workspace = Workspace(spark, out_dir)
    deliveries_df, headers = read_deliveries(spark, data_dir, csv_dir)

    def clean_records() -> CleaningRun:
        records_df = stage(csv_files.current_records(deliveries_df, headers))
        return run_cleaning(records_df, settings.cleaning, workspace=workspace)

    cleaning_run, _ = run_concurrently(
        spark, [clean_records, lambda: record_deliveries(workspace, deliveries_df)]
    )
    features_df = build_model_table(
        cleaning_run.publish(workspace), csv_files.RECORD_KEY, settings.features
    )
    return publish_model_table(
        workspace, features_df, settings.features, csv_dir or data_dir
    )


def energy_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fuel shares, per-area intensities, log transforms and construction era for each report."""
    return read_reports(spark, data_dir).selectExpr(
        "report_id", *to_select_exprs(ENERGY_MIX)
    )


def group_median_imputer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the prediction log with the reports' medians per property type."""
    columns = ["energy_star", "gfa_total", "gfa_parking"]
    imputer = GroupMedianImputer(PROPERTY_TYPE, columns).fit(
        read_reports(spark, data_dir, out_dir)
    )
    _save_preparation_model(Workspace(spark, out_dir), "median_imputer", imputer)
    return imputer.transform(read_table(spark, data_dir, "prediction_log")).select(
        "log_id", *columns
    )


def group_mode_imputer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing categorical values in the reports with the mode per property type."""
    reports_df = read_reports(spark, data_dir, out_dir)
    columns = ["building_type", "neighborhood", "zip_code", "largest_use_type"]
    imputer = GroupModeImputer(PROPERTY_TYPE, columns).fit(reports_df)
    _save_preparation_model(Workspace(spark, out_dir), "mode_imputer", imputer)
    return imputer.transform(reports_df).select("report_id", *columns)


def scale_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit standard and robust scalers on the reports and apply both to the prediction log."""
    workspace = Workspace(spark, out_dir)
    reports_df = read_reports(spark, data_dir, out_dir)
    size_columns = ["n_floors", "n_buildings", "gfa_total", "gfa_parking"]
    columns = [*size_columns, "energy_star", "latitude", "longitude"]
    row_exprs = [{"variable": literal(name)} for name in columns]
    for scaling in ("standard", "robust"):
        scaler = Scaler(columns, scaling).fit(reports_df)
        _save_preparation_model(workspace, f"{scaling}_scaler", scaler)
        for row, name in zip(row_exprs, columns, strict=True):
            row[f"{scaling}_scaled"] = scaler.scaled(name)
    return expand(read_table(spark, data_dir, "prediction_log"), row_exprs, ["log_id"])


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an encoder on the reports and encode the prediction log; unseen labels set no one-hot slot."""
    encoder = LabelEncoder([PROPERTY_TYPE, "building_type", "neighborhood"])
    model = encoder.fit(read_reports(spark, data_dir, out_dir))
    _save_preparation_model(Workspace(spark, out_dir), "label_encoder", model)
    return model.transform(read_table(spark, data_dir, "prediction_log")).selectExpr(
        "log_id",
        "primary_property_type_slot AS type_slot",
        "building_type_slot AS building_slot",
        "neighborhood_slot",
        f"{model.vocabulary.count()} AS n_slots",
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create a train/test split stratified by property type and assign training rows to folds."""
    split_df = Workspace(spark, out_dir).publish(
        "split_features",
        build_training_data(
            read_reports_repartitioned(spark, data_dir, out_dir), settings
        ).rows,
        partition_by=["split"],
        measures={"train_rows": "count(fold)", "test_rows": "count(1) - count(fold)"},
    )
    require_disjoint(
        split_df.where(TRAIN_FILTER), split_df.where(TEST_FILTER), "report_id"
    )
    return split_df.select("report_id", PROPERTY_TYPE, "split", "fold")


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    scaling: str = "standard",
) -> DataFrame:
    """Impute, scale and encode the model table, fitting on training rows only."""
    training_data = build_training_data(
        read_reports_repartitioned(spark, data_dir, out_dir), settings
    )
    preprocessor = training_data.fit_preparation(scaling)
    _save_preparation_model(Workspace(spark, out_dir), "model_matrix", preprocessor)
    return unpivot_features(
        preprocessor.transform(training_data.rows), ["report_id", "split"]
    )


def _save_preparation_model(
    workspace: Workspace, name: str, model: PersistableModel
) -> None:
    with workspace.new_version(f"preparation/{name}") as version:
        model.save(version.path)
