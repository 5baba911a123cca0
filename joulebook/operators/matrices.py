"""Sum fixed-shape NumPy aggregates, such as cross-product matrices, over a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from joulebook.operators.staging import stage

FAN_IN = 32
# Small enough that a block's intermediate results fit in the CPU cache.
BLOCK_ROWS = 512
_ROW_GROUP_BYTES = 8 * 2**20

Batches = Iterator[pa.RecordBatch]


def sum_batches(
    df: DataFrame,
    agg_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``agg_func`` to each Arrow batch and sum the resulting arrays."""
    return sum_partitions(
        df, lambda batches: sum(map(agg_func, batches), np.zeros(shape)), shape
    )


def stage_blocks(
    df: DataFrame, to_matrix: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Stage a DataFrame as small matrix blocks so that repeated :func:`sum_blocks` passes skip row conversion."""

    def serialize_blocks(batches: Batches) -> Batches:
        for matrix in map(to_matrix, filter(len, batches)):
            blocks = np.array_split(
                matrix.astype(np.float64), math.ceil(len(matrix) / BLOCK_ROWS)
            )
            yield pa.record_batch(
                {
                    "n_rows": [*map(len, blocks)],
                    "block": [block.tobytes() for block in blocks],
                }
            )

    return stage(
        df.mapInArrow(serialize_blocks, "n_rows long, block binary"),
        {"parquet.block.size": _ROW_GROUP_BYTES},
    )


def sum_blocks(
    blocks: DataFrame,
    agg_func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``agg_func`` to each block from :func:`stage_blocks` and sum the resulting arrays."""

    def aggregate_partition(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            for n_rows, block in zip(
                batch["n_rows"].to_pylist(), batch["block"], strict=True
            ):
                total += agg_func(np.frombuffer(block.as_buffer()).reshape(n_rows, -1))
        return total

    return sum_partitions(blocks, aggregate_partition, shape)


def sum_partitions(
    df: DataFrame, agg_func: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``agg_func`` to each partition and sum the resulting arrays.

    Partial sums are merged by tree aggregation, so no process receives more than about ``FAN_IN``
    of them, regardless of the partition count.
    """

    def serialize(total: np.ndarray) -> Batches:
        yield pa.record_batch({"total": pa.array([total.astype(np.float64).tobytes()])})

    def sum_serialized(blobs: Iterator[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(blob).reshape(shape) for blob in blobs), np.zeros(shape)
        )

    def merge_partials(batches: Batches) -> Batches:
        return serialize(
            sum_serialized(
                blob for batch in batches for blob in batch["total"].to_pylist()
            )
        )

    partials = df.mapInArrow(
        lambda batches: serialize(agg_func(batches)), "total binary"
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partials = partials.repartition(n_partitions).mapInArrow(
            merge_partials, "total binary"
        )
    return sum_serialized(row.total for row in partials.collect())


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rebatch_matrices(
    batches: Iterator[pa.Array], min_rows: int
) -> Iterator[np.ndarray]:
    """Combine Arrow array batches into matrices, in order. All but the last have at least ``min_rows`` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(as_matrix(batch))
        if sum(map(len, buffer)) >= min_rows:
            yield np.concatenate(buffer)
            buffer.clear()
    if buffer:
        yield np.concatenate(buffer)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array of doubles per row."""
    rows = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
    return rows.cast(pa.list_(pa.float64()))
