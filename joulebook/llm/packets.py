"""Pack many small records into a few binary rows to reduce shuffle size.

One Spark row per word would be several times larger than the corpus itself. A packet instead holds all
records from one input slice for one shard, transposed into byte planes so that the low-entropy
bytes compress well during the shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from joulebook.llm.batches import find_run_starts
from joulebook.operators.staging import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Serialise records into one ``shard int, packet binary`` row per destination shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    shard_starts = find_run_starts(shards)
    packets = [chunk.T.tobytes() for chunk in np.split(record_bytes, shard_starts)[1:]]
    return pa.record_batch(
        {
            "shard": pa.array(shards[shard_starts], pa.int32()),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def unpack(packets: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialise packets into a single array of records."""
    byte_planes = [
        np.frombuffer(packet.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for packet in packets
    ]
    return np.frombuffer(b"".join(chunk.T.tobytes() for chunk in byte_planes), dtype)


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared directory and have Spark delete its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
