"""Convert preprocessed features to Spark ML vectors."""

import math

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.models.base import LABEL_COL
from joulebook.models.layout import get_layout
from joulebook.operators.matrices import as_lists
from joulebook.sources.folders import enable_checkpoints

VECTOR_COLUMN = "feature_vector"
PARTITION_ROWS = 250_000
MIN_PARTITIONS = 2
# Round the partition count up to a multiple of this, provided each partition has enough rows to justify a task.
WAVE_PARTITIONS = 12
MIN_PARTITION_ROWS = 25_000


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add a ``feature_vector`` column that any Spark ML regressor accepts.

    Indicators are marked as binary attributes so that trees can split on them even when they are rare.
    """
    layout = get_layout(df)
    n_numeric = layout.n_numbers
    n_features = len(layout.names)

    @F.arrow_udf("array<double>")
    def to_dense(features: pa.Array) -> pa.Array:
        return as_lists(layout.expand(features))

    indices_by_type = {
        "numeric": range(n_numeric),
        "binary": range(n_numeric, n_features),
    }
    attrs = {
        attr_type: [{"idx": i} for i in indices]
        for attr_type, indices in indices_by_type.items()
        if indices
    }
    metadata = {"ml_attr": {"attrs": attrs, "num_attrs": n_features}}
    return df.select(
        "*",
        array_to_vector(to_dense("features")).alias(VECTOR_COLUMN, metadata=metadata),
    )


def checkpoint_training_vectors(train_df: DataFrame) -> DataFrame:
    """Checkpoint feature vectors and labels to the shared directory to keep repeated training passes cheap.

    Spark ML samples rows by position. Partitioning and sort order here depend only on the data, so a
    given seed produces the same model regardless of storage layout or core count.
    """
    if not (n_rows := train_df.count()):
        raise ValueError("There are no rows to train on")
    enable_checkpoints(train_df.sparkSession)
    target_partitions = WAVE_PARTITIONS * math.ceil(
        n_rows / PARTITION_ROWS / WAVE_PARTITIONS
    )
    n_partitions = max(
        MIN_PARTITIONS, min(n_rows // MIN_PARTITION_ROWS, target_partitions)
    )
    sorted_df = train_df.repartition(
        n_partitions, LABEL_COL, "features"
    ).sortWithinPartitions(LABEL_COL, "features")
    return with_feature_vector(sorted_df).select(VECTOR_COLUMN, LABEL_COL).checkpoint()
