"""Base classes that make plain dataclasses work as stages of a ``pyspark.ml`` pipeline."""

import importlib
import io
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import fields, is_dataclass
from itertools import count
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from joulebook.operators.reshape import derive_columns
from joulebook.operators.staging import create_local_df
from joulebook.sources import folders

LABEL_COL = "actual_log"
PREDICTION_COL = "predicted_log"


class DataclassEstimator(Estimator):
    """An estimator whose hyperparameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Regressor(DataclassEstimator):
    """An estimator that predicts ``actual_log`` from ``features``. The fitted model adds ``predicted_log``."""

    @classmethod
    def try_candidates(
        cls, candidates: Sequence[Self], train_df: DataFrame, eval_df: DataFrame
    ) -> DataFrame:
        """Fit each candidate and add their predictions to ``eval_df`` as a ``predictions`` array column.

        Subclasses that can share work between candidates override this or :meth:`fit_all`.
        """
        prediction_cols = [f"_candidate_{i}" for i in range(len(candidates))]
        for name, model in zip(
            prediction_cols, cls.fit_all(candidates, train_df), strict=True
        ):
            eval_df = model.transform(eval_df).withColumnRenamed(PREDICTION_COL, name)
        return derive_columns(
            eval_df, {"predictions": f"array({', '.join(prediction_cols)})"}
        ).drop(*prediction_cols)

    @classmethod
    def fit_all(cls, candidates: Sequence[Self], train_df: DataFrame) -> list[Model]:
        """Fit one model per candidate."""
        return [candidate.fit(train_df) for candidate in candidates]


class PersistableModel(Model, MLWritable, MLReadable):
    """A fitted dataclass model that is saved and loaded field by field, standalone or in a pipeline."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: PersistableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        state = _serialise(self.model, self.sparkSession, path, count())
        metadata = {"class": state["class"], "uid": self.model.uid}
        folders.write_text(self.sparkSession, f"{path}/state.json", json.dumps(state))
        folders.write_text(
            self.sparkSession, f"{path}/metadata/part-00000", json.dumps(metadata)
        )


class _ModelReader(MLReader):
    def load(self, path: str) -> PersistableModel:
        state = json.loads(folders.read_text(self.sparkSession, f"{path}/state.json"))
        return _deserialise(state, self.sparkSession, path)


def _serialise(
    value: Any, spark: SparkSession, path: str, part_numbers: Iterator[int]
) -> Any:
    """Convert a value to a JSON-compatible form.

    Non-local DataFrames and structured arrays may be large, so they are written to separate files under ``path``.
    """

    def serialise_entries(entries: Mapping[str, Any]) -> dict[str, Any]:
        return {
            name: _serialise(entry, spark, path, part_numbers)
            for name, entry in entries.items()
        }

    if isinstance(value, DataFrame):
        if value.isLocal():
            return {"schema": value.schema.jsonValue(), "rows": value.collect()}
        folder = f"part-{next(part_numbers)}"
        value.write.parquet(f"{path}/{folder}")
        return {"schema": value.schema.jsonValue(), "folder": folder}
    if is_dataclass(value):
        field_values = {
            field.name: getattr(value, field.name) for field in fields(value)
        }
        return {
            "class": _qualified_class_name(value),
            "fields": serialise_entries(field_values),
        }
    if isinstance(value, np.ndarray) and value.dtype.names:
        name = f"part-{next(part_numbers)}.npy"
        buffer = io.BytesIO()
        np.save(buffer, value)
        folders.write_bytes(spark, f"{path}/{name}", buffer.getvalue())
        return {"records": name}
    if isinstance(value, np.ndarray):
        return {"array": value.tolist()}
    if isinstance(value, Mapping):
        return {"entries": serialise_entries(value)}
    if isinstance(value, list | tuple):
        return [_serialise(item, spark, path, part_numbers) for item in value]
    return value


def _deserialise(state: Any, spark: SparkSession, path: str) -> Any:
    match state:
        case {"schema": schema, "rows": rows}:
            return create_local_df(spark, rows, StructType.fromJson(schema))
        case {"schema": schema, "folder": folder}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{folder}"
            )
        case {"class": name, "fields": field_values}:
            return _resolve_class(name)(
                **_deserialise({"entries": field_values}, spark, path)
            )
        case {"records": name}:
            return np.load(io.BytesIO(folders.read_bytes(spark, f"{path}/{name}")))
        case {"array": values}:
            return np.array(values)
        case {"entries": entries}:
            return {
                name: _deserialise(entry, spark, path)
                for name, entry in entries.items()
            }
        case list():
            return [_deserialise(item, spark, path) for item in state]
    return state


def _qualified_class_name(value: Any) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _resolve_class(name: str) -> type:
    module, _, class_name = name.rpartition(".")
    cls = getattr(importlib.import_module(module), class_name)
    if not is_dataclass(cls):
        raise ValueError(f"{name} is not a part of a model")
    return cls
