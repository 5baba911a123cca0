"""Apply vectorised functions to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 2 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    output_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing existing columns with the same names.

    ``compute`` takes one Arrow array per input and returns one array per output column. Each call
    receives about ``slice_size`` bytes or elements of the first input. No shuffle is required.
    """
    output_fields = StructType.fromDDL(output_ddl).fields
    output_types = [to_arrow_type(field.dataType) for field in output_fields]
    replaced_names = {field.name.lower() for field in output_fields}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in replaced_names
    ]
    n_columns = len(df.columns)
    n_passthrough = len(passthrough_indices)

    # Rename columns by position so that the caller's column names cannot collide or need quoting.
    renamed_df = df.select("*", *inputs).toDF(
        *(f"c{i}" for i in range(n_columns + len(inputs)))
    )
    input_df = renamed_df.select(
        *(f"c{i}" for i in passthrough_indices), *renamed_df.columns[n_columns:]
    )
    schema = StructType(
        [*(df.schema.fields[i] for i in passthrough_indices), *output_fields]
    )
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_passthrough, slice_size):
            results = map(
                _as_array, compute(*batch.columns[n_passthrough:]), output_types
            )
            yield pa.record_batch(
                [*batch.columns[:n_passthrough], *results], names=names
            )

    return input_df.mapInArrow(process_batches, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: int | str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        starts = find_run_starts(
            lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // size
        )
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, a pseudorandom bijection."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _as_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
