"""Score submitted reports with a trained model."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from joulebook.cleaning.steps import screen_compliance, screen_physics, screen_scope
from joulebook.features.derived import add_report_features
from joulebook.functions.sql import finite_or_null
from joulebook.models.base import PREDICTION_COL
from joulebook.operators.reshape import derive_columns
from joulebook.settings import Settings

_UNSCORABLE_CONDITION = "gfa_total <= 0 OR latitude = 0 OR longitude = 0"


def predict_report_emissions(
    reports_df: DataFrame, model: PipelineModel, settings: Settings
) -> DataFrame:
    """Return in-scope reports with ``predicted_log`` and ``predicted_co2``, each scored from its own fields only.

    Reports get the same corrections and flags as the training data, but cleaning drops none of them. A report
    with a non-positive floor area or a coordinate of 0 gets null predictions.
    """
    cleaning_config = replace(settings.cleaning, impute=False)
    cleaned_df = screen_compliance(
        screen_physics(
            screen_scope(reports_df, cleaning_config).kept, cleaning_config
        ).rows,
        cleaning_config,
    ).rows
    scored_df = model.transform(add_report_features(cleaned_df, settings.features))
    masked_df = derive_columns(
        scored_df,
        {PREDICTION_COL: f"if({_UNSCORABLE_CONDITION}, NULL, {PREDICTION_COL})"},
    )
    return derive_columns(
        masked_df, {"predicted_co2": finite_or_null(f"expm1({PREDICTION_COL})")}
    )
