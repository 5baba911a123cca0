"""Train pipelines from submitted reports: cleaning, splitting, preprocessing and fitting.

To prevent data leakage, all medians, vocabularies and weights are fitted on training rows only.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, Row

from joulebook.cleaning.runs import run_cleaning
from joulebook.features.derived import LOG_EMISSIONS, add_report_features
from joulebook.features.table import select_features
from joulebook.functions.sql import quoted
from joulebook.models.base import LABEL_COL, Regressor
from joulebook.models.evaluation import error_metrics
from joulebook.models.layout import with_features
from joulebook.models.preparation import Preparation, PreparationModel
from joulebook.models.split import assign_split
from joulebook.operators.staging import short_methods, stage
from joulebook.schema import EMISSIONS, PROPERTY_TYPE
from joulebook.settings import Settings

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"


@dataclass(frozen=True)
class Prepared:
    """A fitted preprocessor and the full dataset with precomputed ``features``."""

    scaling: str
    preparation: PreparationModel
    rows: DataFrame

    def without(self, columns: Sequence[str]) -> "Prepared":
        """Return a copy without the given numeric inputs. The remaining inputs need no refitting."""
        full_layout = self.preparation.layout
        reduced_layout = full_layout.without(columns)
        feature_exprs = [
            f"_full[{full_layout.inputs.index(name)}]" for name in reduced_layout.inputs
        ]
        df = with_features(
            self.rows.withColumnRenamed("features", "_full"),
            feature_exprs,
            reduced_layout,
        ).drop("_full")
        return Prepared(
            self.scaling, replace(self.preparation, layout=reduced_layout), df
        )

    def fit(self, regressor: Regressor) -> "Fitted":
        """Fit a model on the training set."""
        return Fitted(self, regressor, regressor.fit(self.rows.where(TRAIN_FILTER)))


@dataclass(frozen=True)
class Fitted:
    """A fitted model, the regressor that produced it and the data to evaluate it on."""

    prepared: Prepared
    regressor: Regressor
    model: Model

    @property
    def pipeline(self) -> PipelineModel:
        """The preprocessor and model as one pipeline, ready to save or apply to new data."""
        return PipelineModel([self.prepared.preparation, self.model])

    def predictions(self, condition: str = "true") -> DataFrame:
        """Return the preprocessed rows matching ``condition``, with ``predicted_log`` added."""
        return self.model.transform(self.prepared.rows.where(condition))

    def test_metrics(self) -> Row:
        """Compute error metrics on the test set."""
        return error_metrics(self.predictions(TEST_FILTER)).first()


@dataclass(frozen=True)
class TrainingData:
    """The feature table with ``actual_log``, ``split`` and ``fold``, and its input column names."""

    rows: DataFrame
    inputs: Sequence[str]
    folds: int

    def fit_preparation(
        self, scaling: str, fit_filter: str = TRAIN_FILTER, for_new_rows: bool = True
    ) -> PreparationModel:
        """Fit the preprocessor on rows matching ``fit_filter``, for use on new data or on this dataset only."""
        dtypes = dict(self.rows.dtypes)
        categorical_cols = [name for name in self.inputs if dtypes[name] == "string"]
        flag_cols = [name for name in self.inputs if name.startswith(("is_", "has_"))]
        numeric_cols = [
            name for name in self.inputs if name not in (*categorical_cols, *flag_cols)
        ]
        non_null_cols = []
        if numeric_cols and not for_new_rows:
            non_null_mask = self.rows.selectExpr(
                *(f"every({quoted(name)} IS NOT NULL)" for name in numeric_cols)
            ).first()
            non_null_cols = list(compress(numeric_cols, non_null_mask))
        return Preparation(
            numeric_cols, categorical_cols, flag_cols, scaling, complete=non_null_cols
        ).fit(self.rows.where(fit_filter))

    def prepare(self, scaling: str, fit_filter: str = TRAIN_FILTER) -> Prepared:
        """Fit the preprocessor and transform all rows. A per-fold preprocessor is not valid for new data."""
        output_cols = (
            "report_id",
            PROPERTY_TYPE,
            "split",
            "fold",
            LABEL_COL,
            "features",
        )
        with short_methods(self.rows.sparkSession):
            preprocessor = self.fit_preparation(
                scaling, fit_filter, for_new_rows=fit_filter == TRAIN_FILTER
            )
            return Prepared(
                scaling,
                preprocessor,
                stage(preprocessor.transform(self.rows).select(*output_cols)),
            )


def build_training_data(reports: DataFrame, settings: Settings) -> TrainingData:
    """Clean the reports, then derive features and assign splits for those with known emissions.

    Imputation is disabled during cleaning because its medians would leak test data into training.
    """
    cleaned = run_cleaning(reports, replace(settings.cleaning, impute=False)).cleaned
    features_df = add_report_features(
        cleaned.where(f"{EMISSIONS} >= 0"), settings.features
    )
    input_cols = select_features(
        features_df.drop("report_id", EMISSIONS).columns, settings.features
    )
    columns = dict.fromkeys(["report_id", PROPERTY_TYPE, *input_cols])
    with short_methods(reports.sparkSession):
        labelled = stage(
            features_df.selectExpr(*columns, f"{LOG_EMISSIONS} AS {LABEL_COL}")
        )
    config = settings.training
    split_df = assign_split(
        labelled,
        "report_id",
        PROPERTY_TYPE,
        config.test_share,
        config.folds,
        config.seed,
    )
    return TrainingData(split_df, input_cols, config.folds)
