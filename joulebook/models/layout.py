"""Layout of the ``features`` column that preprocessing produces for the models.

One-hot indicators are sparse, so the column stores the numeric features followed by one index per
categorical input: the position of its active indicator, or -1 for a category unseen in training.
Feature names are stored in the column metadata.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.functions.sql import array_of
from joulebook.operators.matrices import as_matrix


@dataclass(frozen=True)
class Layout:
    """Feature names and source columns. The first ``n_numbers`` features are numeric; the rest are one-hot."""

    names: Sequence[str]
    sources: Sequence[str]
    n_numbers: int

    @property
    def inputs(self) -> list[str]:
        """The source column of each element in the ``features`` array."""
        return list(dict.fromkeys(self.sources))

    @property
    def entries(self) -> list[int]:
        """The index in the ``features`` array at which each feature is stored."""
        index_by_source = {name: i for i, name in enumerate(self.inputs)}
        return [index_by_source[source] for source in self.sources]

    def without(self, columns: Sequence[str]) -> "Layout":
        """Return a layout that excludes the given numeric input columns."""
        dropped = [i for i in range(self.n_numbers) if self.sources[i] in columns]
        retained = [i for i in range(len(self.names)) if i not in dropped]
        return Layout(
            [self.names[i] for i in retained],
            [self.sources[i] for i in retained],
            self.n_numbers - len(dropped),
        )

    def expand(self, features: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow batch of ``features`` to a dense matrix with one column per feature."""
        return self.unpack(as_matrix(features))

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Convert a packed feature matrix to a dense matrix with one column per feature."""
        matrix = np.zeros((len(packed), len(self.names)))
        matrix[:, : self.n_numbers] = packed[:, : self.n_numbers]
        category_indices = packed[:, self.n_numbers :].astype(int)
        rows, cols = np.nonzero(category_indices >= 0)
        matrix[rows, self.n_numbers + category_indices[rows, cols]] = 1
        return matrix

    def cross_products(
        self, features: pa.Array, extra_columns: np.ndarray
    ) -> np.ndarray:
        """Compute the Gram matrix of the features and extra columns. Per-row cost is independent of cardinality."""
        packed = as_matrix(features)
        width = len(self.names) + extra_columns.shape[1]
        numeric_values = np.column_stack([packed[:, : self.n_numbers], extra_columns])
        numeric_indices = np.r_[: self.n_numbers, len(self.names) : width]
        category_indices = packed[:, self.n_numbers :].astype(int).T
        # Unseen categories accumulate in an extra row and column, which are dropped from the result.
        indicators = np.where(
            category_indices >= 0, category_indices + self.n_numbers, width
        )
        gram = np.zeros((width + 1, width + 1))
        gram[np.ix_(numeric_indices, numeric_indices)] = (
            numeric_values.T @ numeric_values
        )
        for indices in indicators:
            sums = np.stack(
                [np.bincount(indices, column, width + 1) for column in numeric_values.T]
            )
            gram[numeric_indices] += sums
            gram[:, numeric_indices] += sums.T
            np.add.at(gram, (indices, indicators), 1)
        return gram[:-1, :-1]


def with_features(df: DataFrame, exprs: Sequence[str], layout: Layout) -> DataFrame:
    """Add the ``features`` column from SQL expressions for the numeric values and category indices."""
    features = F.expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")
    return df.select("*", features.alias("features", metadata=asdict(layout)))


def get_layout(df: DataFrame) -> Layout:
    """Read the layout from the ``features`` column metadata."""
    return Layout(**df.schema["features"].metadata)


def unpivot_features(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``features`` into (``feature``, ``feature_value``) rows, omitting indicators that are 0."""
    layout = get_layout(df)
    is_numeric = f"place < {layout.n_numbers}"
    feature_index = f"if({is_numeric}, place, {layout.n_numbers} + int(entry))"
    exploded_df = df.selectExpr(*id_cols, "posexplode(features) AS (place, entry)")
    return exploded_df.where(f"{is_numeric} OR entry >= 0").selectExpr(
        *id_cols,
        f"{array_of(layout.names)}[{feature_index}] AS feature",
        f"if({is_numeric}, entry, 1D) AS feature_value",
    )
