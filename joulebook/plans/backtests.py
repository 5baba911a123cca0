"""Jobs that backtest predictions from earlier runs against reported emissions."""

from pyspark.sql import DataFrame, SparkSession

from joulebook.analysis.shapes import density_curves, normal_quantile_points
from joulebook.models import evaluation
from joulebook.models.base import LABEL_COL, PREDICTION_COL
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import stage
from joulebook.schema import PROPERTY_TYPE
from joulebook.sources.tables import read_reports, read_table

_RUN_KEY = ["run_id"]


def run_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each run, on the log scale and in tons."""
    return evaluation.full_error_metrics(
        stage(_join_predictions_to_reports(spark, data_dir)), _RUN_KEY
    )


def error_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude and spread of each run's prediction errors by property type."""
    joined_df = stage(_join_predictions_to_reports(spark, data_dir, PROPERTY_TYPE))
    return evaluation.errors_by_group(joined_df, _RUN_KEY, PROPERTY_TYPE)


def worst_predictions(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the predictions with the largest errors in each run, with building details."""
    detail_columns = ("property_name", PROPERTY_TYPE)
    joined_df = _join_predictions_to_reports(
        spark, data_dir, *detail_columns, repeats=False
    )
    top_errors_df = evaluation.top_k_errors(joined_df, _RUN_KEY, "report_id", top)
    return top_errors_df.select(
        *_RUN_KEY,
        "error_rank",
        "report_id",
        *detail_columns,
        LABEL_COL,
        PREDICTION_COL,
        "residual",
    )


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each run's residuals by size and by predicted value."""
    return evaluation.residual_bins(
        stage(_join_predictions_to_reports(spark, data_dir)), _RUN_KEY
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve of each run's residuals, to show the bias and tails of its errors."""
    joined_df = stage(_join_predictions_to_reports(spark, data_dir))
    series = {"residual": evaluation.RESIDUAL}
    return density_curves(joined_df, series, keys=_RUN_KEY).drop("variable")


def residual_qq_points(
    spark: SparkSession, data_dir: str, points: int = 19
) -> DataFrame:
    """Compute normal Q-Q plot points for each run's residuals, to show heavy tails."""
    joined_df = stage(_join_predictions_to_reports(spark, data_dir))
    series = {"residual": evaluation.RESIDUAL}
    return normal_quantile_points(joined_df, series, points, _RUN_KEY).drop("variable")


def _join_predictions_to_reports(
    spark: SparkSession, data_dir: str, *details: str, repeats: bool = True
) -> DataFrame:
    """Join non-null predictions to their report's log emissions and ``details`` columns."""
    predictions_df = read_table(spark, data_dir, "backtest_predictions").where(
        f"{PREDICTION_COL} IS NOT NULL"
    )
    actuals_df = read_reports(spark, data_dir).where("total_ghg >= 0")
    actuals_df = actuals_df.selectExpr(
        "report_id", f"log1p(total_ghg) AS {LABEL_COL}", *details
    )
    return lookup_join(
        predictions_df if repeats else predictions_df.distinct(),
        actuals_df,
        ["report_id"],
        "inner",
    )
