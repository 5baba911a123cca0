"""Imputation, scaling and encoding stages, fitted on training data and applied to any DataFrame.

Spark ML has similar stages, but they use approximate medians and the sample standard deviation
and do not support grouping, so they would produce different features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from joulebook.functions.aggregates import variance_or_null
from joulebook.functions.sql import to_select_exprs, literal, quoted
from joulebook.models.base import DataclassEstimator, PersistableModel
from joulebook.models.layout import Layout, with_features
from joulebook.operators.imputation import GroupFillValues, fit_medians, fit_modes
from joulebook.operators.joins import lookup_join
from joulebook.operators.ordering import number_rows
from joulebook.operators.quantiles import (
    QUARTILES,
    medians,
    quantiles,
    quantiles_after_imputation,
)
from joulebook.operators.reshape import derive_columns, expand, summarize
from joulebook.operators.staging import run_concurrently, materialize_summary
from joulebook.schema import PROPERTY_TYPE

SCALINGS = ("standard", "robust", "none")
MISSING_LABEL = "missing"


@dataclass(eq=False)
class GroupImputerModel(PersistableModel):
    """Imputes nulls with fitted per-group values and rounds up integer-valued columns."""

    fill: GroupFillValues
    rounded_up: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ceil_exprs = {name: f"double(ceil({quoted(name)}))" for name in self.rounded_up}
        return derive_columns(self.fill.apply(dataset), ceil_exprs)


@dataclass(eq=False)
class GroupMedianImputer(DataclassEstimator):
    """Computes per-group medians; small and unseen groups fall back to the global median."""

    group: str
    columns: Sequence[str]
    min_group_size: int = 1
    complete: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> GroupImputerModel:
        fill_values, integer_cols = fit_medians(
            dataset, self.group, self.columns, self.min_group_size, self.complete
        )
        return GroupImputerModel(fill_values, integer_cols)


@dataclass(eq=False)
class GroupModeImputer(DataclassEstimator):
    """Computes per-group modes; small and unseen groups fall back to the global mode."""

    group: str
    columns: Sequence[str]
    min_group_size: int = 1

    def _fit(self, dataset: DataFrame) -> GroupImputerModel:
        return GroupImputerModel(
            fit_modes(dataset, self.group, self.columns, self.min_group_size)
        )


@dataclass(eq=False)
class MedianImputerModel(PersistableModel):
    """Imputes nulls with a single fitted value per column."""

    values: Mapping[str, float | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_exprs = {
            k: f"coalesce({quoted(k)}, {literal(v)})" for k, v in self.values.items()
        }
        return derive_columns(dataset, fill_exprs)


@dataclass(eq=False)
class MedianImputer(DataclassEstimator):
    """Computes the exact global median of each column."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        medians_df = medians(dataset, [], {name: quoted(name) for name in self.columns})
        return MedianImputerModel(medians_df.first().asDict())


@dataclass(eq=False)
class ScalerModel(PersistableModel):
    """Centres and scales columns. A column with no non-null training values becomes null."""

    centers: Mapping[str, float | None]
    spreads: Mapping[str, float]

    def scaled(self, column: str) -> str:
        """Return the SQL expression for a column's scaled value."""
        center = literal(self.centers[column])
        spread = literal(self.spreads[column])
        return f"(double({quoted(column)}) - {center}) / {spread}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive_columns(
            dataset, {name: self.scaled(name) for name in self.centers}
        )


@dataclass(eq=False)
class Scaler(DataclassEstimator):
    """Computes mean and population standard deviation ('standard') or median and IQR ('robust')."""

    columns: Sequence[str]
    scaling: str = "standard"

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        column_exprs = {name: quoted(name) for name in self.columns}
        if self.scaling == "standard":
            moments = {
                k: f"array(avg({x}), sqrt({variance_or_null(x)}))"
                for k, x in column_exprs.items()
            }
            stats = summarize(dataset, [], moments).first()
        elif self.scaling == "robust":
            median_iqr_exprs = [
                f"array({x}[1], {x}[2] - {x}[0])" for x in column_exprs.values()
            ]
            stats = (
                quantiles(dataset, [], column_exprs, QUARTILES)
                .selectExpr(*median_iqr_exprs)
                .first()
            )
        elif self.scaling == "none":
            stats = [(0.0, 1.0)] * len(column_exprs)
        else:
            raise ValueError(
                f"Unknown scaling {self.scaling!r}; choose from {SCALINGS}"
            )
        stats_by_column = dict(zip(column_exprs, stats, strict=True))
        return ScalerModel(
            {name: center for name, (center, _) in stats_by_column.items()},
            {name: spread or 1.0 for name, (_, spread) in stats_by_column.items()},
        )


@dataclass(eq=False)
class LabelEncoderModel(PersistableModel):
    """Adds ``<column>_slot``: the one-hot index of the row's category, or null if it is unseen."""

    columns: Sequence[str]
    vocabulary: DataFrame

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for i, name in enumerate(self.columns):
            slots = self.vocabulary.where(f"input = {i}")
            slots = materialize_summary(
                slots.selectExpr(
                    *to_select_exprs({"_label": "label", f"{name}_slot": "slot"})
                )
            )
            dataset = lookup_join(
                derive_columns(dataset, {"_label": _label(name)}), slots, ["_label"]
            )
        return dataset.drop("_label")


@dataclass(eq=False)
class LabelEncoder(DataclassEstimator):
    """Assigns each category a one-hot index, ordered by column and then by code point."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> LabelEncoderModel:
        projections = [
            {"input": str(i), "label": _label(name)}
            for i, name in enumerate(self.columns)
        ]
        labels = number_rows(
            materialize_summary(expand(dataset, projections).distinct()),
            [],
            ["input", "label"],
            "n",
        )
        vocabulary = labels.selectExpr("input", "label", "int(n - 1) AS slot")
        return LabelEncoderModel(self.columns, materialize_summary(vocabulary))


@dataclass(eq=False)
class PreparationModel(PersistableModel):
    """Adds the ``features`` column and leaves the other columns unchanged.

    ``inputs`` is the expected input schema. Missing input columns and values that cannot be cast
    to the expected type are treated as null.
    """

    inputs: Mapping[str, str]
    steps: Sequence[PersistableModel]
    layout: Layout

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_aliases = {
            name: f"_untouched_{i}" for i, name in enumerate(dataset.columns)
        }
        cast_exprs = {
            k: f"try_cast({passthrough_aliases.get(k, 'NULL')} AS {v})"
            for k, v in self.inputs.items()
        }
        df = derive_columns(dataset.toDF(*passthrough_aliases.values()), cast_exprs)
        for step in self.steps:
            df = step.transform(df)

        inputs = self.layout.inputs
        n_numeric = self.layout.n_numbers
        numeric_exprs = [f"coalesce({quoted(name)}, 0D)" for name in inputs[:n_numeric]]
        slot_exprs = [
            f"coalesce({quoted(f'{name}_slot')}, -1)" for name in inputs[n_numeric:]
        ]
        df = with_features(df, numeric_exprs + slot_exprs, self.layout)
        return df.selectExpr(*to_select_exprs(passthrough_aliases), "features")


@dataclass(eq=False)
class Preparation(DataclassEstimator):
    """Fits the preprocessing steps that turn input columns into features.

    Numeric columns are imputed and scaled, categorical ones are imputed and encoded, and flags pass through.
    Without a ``group``, numeric nulls get the global median and categorical nulls form their own category.
    ``complete`` lists numeric columns that are never null at transform time, so their group medians are skipped.
    """

    numbers: Sequence[str]
    labels: Sequence[str] = ()
    flags: Sequence[str] = ()
    scaling: str = "robust"
    group: str | None = PROPERTY_TYPE
    min_group_size: int = 1
    complete: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        numeric_steps, categorical_steps = run_concurrently(
            dataset.sparkSession,
            [lambda: self._fit_numbers(dataset), lambda: self._fit_labels(dataset)],
        )
        numeric_cols = [*self.numbers, *self.flags]
        slots = (
            sorted(categorical_steps[-1].vocabulary.collect())
            if categorical_steps
            else []
        )
        layout = Layout(
            numeric_cols
            + [f"{self.labels[slot.input]}={slot.label}" for slot in slots],
            numeric_cols + [self.labels[slot.input] for slot in slots],
            len(numeric_cols),
        )
        string_cols = [*self.labels, *([self.group] if self.group else [])]
        input_schema = dict.fromkeys(numeric_cols, "double") | dict.fromkeys(
            string_cols, "string"
        )
        return PreparationModel(input_schema, numeric_steps + categorical_steps, layout)

    def _fit_numbers(self, dataset: DataFrame) -> list[PersistableModel]:
        if not self.numbers:
            return []
        if self.group:
            imputer = GroupMedianImputer(
                self.group, self.numbers, self.min_group_size, self.complete
            ).fit(dataset)
        elif self.scaling == "robust":
            return _fit_median_imputer_and_robust_scaler(dataset, self.numbers)
        else:
            imputer = MedianImputer(self.numbers).fit(dataset)
        return [
            imputer,
            Scaler(self.numbers, self.scaling).fit(imputer.transform(dataset)),
        ]

    def _fit_labels(self, dataset: DataFrame) -> list[PersistableModel]:
        if not self.labels:
            return []
        impute_cols = [name for name in self.labels if name != self.group]
        if not (self.group and impute_cols):
            return [LabelEncoder(self.labels).fit(dataset)]
        imputer = GroupModeImputer(self.group, impute_cols, self.min_group_size).fit(
            dataset
        )
        return [imputer, LabelEncoder(self.labels).fit(imputer.transform(dataset))]


def _fit_median_imputer_and_robust_scaler(
    dataset: DataFrame, columns: Sequence[str]
) -> list[PersistableModel]:
    """Fit a :class:`MedianImputer` followed by a robust :class:`Scaler` from a single quantile computation."""
    stats = quantiles_after_imputation(
        dataset, {name: quoted(name) for name in columns}, QUARTILES
    ).first()
    fill_values, centers, spreads = {}, {}, {}
    for name, (median, q1, center, q3) in stats.asDict().items():
        fill_values[name], centers[name] = median, center
        spreads[name] = 1.0 if center is None else q3 - q1 or 1.0
    return [MedianImputerModel(fill_values), ScalerModel(centers, spreads)]


def _label(column: str) -> str:
    return f"coalesce(string({quoted(column)}), {literal(MISSING_LABEL)})"
