"""Near-duplicate document detection using SimHash fingerprints and bit-sliced comparison.

Documents with equal fingerprints are collapsed into one node before comparison. Two fingerprints
within Hamming distance r match on at least one of any r + 1 disjoint bit sets, so only buckets that match
on such a set are searched. Oversized buckets are split again on their remaining bits. No match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joulebook.llm.batches import (
    with_arrow_columns,
    find_run_starts,
    expand_ranges,
    text_or_empty,
)
from joulebook.llm.components import label_components, with_connected_components
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import stage

BITS = 64
HASH_SEED = 42
_BUCKET_KEYS = ["mask", "key"]
_ALL_LANES = np.uint64(2**BITS - 1)
_SHINGLES_PER_BATCH = 65_536


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate matching criteria. ``bucket_limit`` only bounds the work per task."""

    shingle_words: int = 3
    max_distance: int = 2
    bucket_limit: int = 4_096


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, whose bits are those set in more than half of the text's shingle hashes.

    ASCII letters are lower-cased, and repeated shingles count each time. A text shorter than a
    shingle is treated as one shingle. Null texts and texts without words get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.frombuffer(packed, np.int64)]

    return with_arrow_columns(
        docs, [text_or_empty()], fingerprint_batch, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, or null for a row with a
    null id. Texts without words are matched like any other, and duplicate rows are preserved.
    """
    fingerprints = stage(
        with_fingerprints(docs.select("doc_id", "text"), settings.shingle_words).drop(
            "text"
        )
    )
    by_fingerprint = fingerprints.where("doc_id IS NOT NULL").groupBy(
        F.col("fingerprint").alias("node")
    )
    nodes = stage(
        by_fingerprint.agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
    )
    components = with_connected_components(
        nodes, link_similar_fingerprints(nodes.select("node"), settings)
    )
    component_lookup = stage(
        components.where("component_id < last_id").selectExpr(
            "node AS fingerprint", "component_id"
        )
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    return lookup_join(fingerprints, component_lookup, ["fingerprint"]).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, keep the one whose text sorts first. All rows with a null id are kept.
    """
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    id_summary = (
        find_near_duplicate_groups(docs, settings)
        .groupBy("doc_id")
        .agg(is_canonical, F.count("*").alias("n_rows"))
    )
    affected_ids = stage(
        id_summary.where("doc_id IS NOT NULL AND (NOT leads OR n_rows > 1)")
    )
    unaffected_docs = lookup_join(
        docs, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = affected_ids.where("leads").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates = lookup_join(docs, duplicate_ids, ["doc_id"], "left_semi")
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    )
    return unaffected_docs.union(
        duplicates.select(F.struct("*").alias("row"), row_num.alias("place"))
        .where("place = 1")
        .select("row.*")
    )


def link_similar_fingerprints(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all distinct ``node`` pairs within ``max_distance``."""
    buckets = (
        _assign_bounded_buckets(nodes, settings)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
    )
    return buckets.mapInArrow(
        partial(_find_spanning_edges, radius=settings.max_distance), "a long, b long"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs i < j < ``ends[i]`` of fingerprints within Hamming distance ``radius``.

    A block of 64 fingerprints is stored as 64 bit planes, one word per bit position, so each word
    operation updates 64 distances. The distances are vertical counters, initialised to overflow
    when they exceed the radius. A block is pruned once all its counters have overflowed.
    """
    planes = _to_bit_planes(fingerprints)
    rows = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < ends)
    first_block = (rows + 1) // BITS
    n_blocks = (ends[rows] - 1) // BITS - first_block + 1
    query, block = np.repeat(rows, n_blocks), expand_ranges(first_block, n_blocks)
    active_lanes = _lane_mask_from(query + 1 - block * BITS) & ~_lane_mask_from(
        ends[query] - block * BITS
    )

    n_digits = max(radius.bit_length(), 1)
    initial_counts = np.full(len(query), 2**n_digits - 1 - radius, np.uint64)
    digits = [_broadcast_bit(initial_counts, digit) for digit in range(n_digits)]
    for bit in range(0, BITS, 2):
        query_fingerprints = fingerprints[query]
        x, y = (
            planes[plane, block] ^ _broadcast_bit(query_fingerprints, plane)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once and propagates a single carry.
        partial_sum = digits[0] ^ x
        digits[0], carry = partial_sum ^ y, (digits[0] & x) | (partial_sum & y)
        for digit in range(1, n_digits):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        active_lanes &= ~carry
        if not active_lanes.all():
            remaining = np.flatnonzero(active_lanes)
            query, block, active_lanes, *digits = (
                values[remaining] for values in (query, block, active_lanes, *digits)
            )
    match_idx, lane = np.nonzero(_unpack_bits(active_lanes))
    return query[match_idx], block[match_idx] * BITS + lane


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += _unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.int32
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _assign_bounded_buckets(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that every pair within ``max_distance`` shares a bucket."""
    n_bands = settings.max_distance + 1
    # A bucket above this size has enough unmasked bits to be split again.
    max_size = max(settings.bucket_limit, 2**settings.max_distance)
    bucketed = _split_buckets(
        nodes.withColumn("mask", F.lit(0).cast("long")), [0], n_bands
    )
    completed = []
    while True:
        oversized = stage(
            bucketed.groupBy(*_BUCKET_KEYS)
            .count()
            .where(F.col("count") > max_size)
            .drop("count")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, bucketed)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        completed.append(lookup_join(bucketed, oversized, _BUCKET_KEYS, "left_anti"))
        bucketed = stage(
            _split_buckets(
                lookup_join(bucketed, oversized, _BUCKET_KEYS, "left_semi"),
                masks,
                n_bands,
            ).distinct()
        )


def _split_buckets(df: DataFrame, masks: list[int], n_bands: int) -> DataFrame:
    """Explode each row into ``n_bands`` buckets, each extending its mask with a disjoint band of the unmasked bits."""
    map_entries = []
    for mask in masks:
        free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        band_masks = np.array(
            [
                sum(1 << bit for bit in free_bits[band::n_bands])
                for band in range(n_bands)
            ],
            np.uint64,
        )
        map_entries += [
            F.lit(mask).cast("long"),
            F.lit((band_masks.view(np.int64) | mask).tolist()).cast("array<long>"),
        ]
    exploded = df.select(
        "node", F.explode(F.create_map(*map_entries)[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn("key", F.expr("node & mask"))


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within sorted buckets, emitting at most one edge per fingerprint and bucket."""
    for nodes, starts in _iter_complete_buckets(batches):
        sizes = np.diff(starts, append=len(nodes))
        pairs = find_hamming_pairs(
            nodes.view(np.uint64), np.repeat(starts + sizes, sizes), radius
        )
        roots = nodes[label_components(*pairs, len(nodes))]
        yield pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket start offsets, buffering each batch's last bucket as it may be incomplete."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack(
            [buffer, [batch[name].to_numpy() for name in ("node", *_BUCKET_KEYS)]]
        )
        starts = find_run_starts(buffer[1], buffer[2])
        yield buffer[0, : starts[-1]], starts[:-1]
        buffer = buffer[:, starts[-1] :]
    yield buffer[0], find_run_starts(buffer[1], buffer[2])


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where word ``[bit, block]`` holds that bit of each fingerprint in the block."""
    columns = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    return (
        np.packbits(columns.ravel(), bitorder="little")
        .view(np.uint64)
        .reshape(BITS, -1)
    )


def _broadcast_bit(values: np.ndarray, bit: int) -> np.ndarray:
    return (values >> bit & 1) * _ALL_LANES


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << first_lane.clip(0, BITS - 1).astype(np.uint64),
        0,
    )
