"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping blocks of half a window, rounded up, so that every window
contains a whole block. These anchors are indexed, and the block-length n-gram starting at each word
probes the index. Each hit and its matching anchor are extended left and right into the windows that
contain them. Matching extensions are duplicates, and overlapping ones are merged into maximal passages.

Extensions are matched on a 128-bit key, and each is compared only with the earliest document with that key.
A passage shared by a million documents therefore costs a million records rather than one per pair. N-grams
that are frequent within an input slice are resolved map-side, so hot keys do not skew any shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from joulebook.llm.batches import (
    with_arrow_columns,
    to_list_array,
    factorize,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
    slice_batches,
    expand_ranges,
)
from joulebook.llm.packets import pack, stage_and_clean_shuffle, unpack
from joulebook.llm.words import ByteCounter, Pieces, is_whitespace, split_words
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import stage

TEXT_BYTES_PER_SHARD = 8 * 2**20
HOT_KEY_THRESHOLD = 8

_TEXT_KEY = ["doc_id", "edition"]
_POSITION_DTYPE = np.dtype([("doc", "i8"), ("edition", "i8"), ("word", "i4")])
_PROBE_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("key", "u4")])
_EXTENSION_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("key", "u8"), ("check", "u8")])
_PACKET_SCHEMA = "shard int, packet binary, settled boolean"
_SPAN_SCHEMA = "doc_id long, edition long, spans array<struct<start:int,end:int>>"


def find_duplicate_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Return ``doc_id``, ``edition`` and ``spans`` for texts that share a window with a document with a smaller id.

    Spans are the maximal ranges of duplicated words, zero-based and end-exclusive. ``edition`` is 0
    for a unique id; for rows that share an id, it is the ``xxhash64`` of each row's text.
    """
    return _find_duplicate_spans(_with_editions(docs), window_words)


def remove_duplicate_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller ``doc_id``.

    Adds or replaces ``edition``, ``removed_spans`` (null if none), ``n_words`` (before removal) and
    ``n_removed``. Windows are matched on the original input, and whitespace outside removed spans is kept.
    No rows are dropped. Null texts, texts shorter than a window and rows with a null id are unchanged.
    Rows that share an id are never matched against each other, and each gets the spans of its own text.
    """
    keyed_docs = _with_editions(docs.drop("removed_spans"))
    spans = _find_duplicate_spans(keyed_docs, window_words).withColumnRenamed(
        "spans", "removed_spans"
    )
    docs_with_spans = keyed_docs.join(spans, _TEXT_KEY, "left")
    input_cols = [F.col("text").cast("string"), F.col("removed_spans")]
    return with_arrow_columns(
        docs_with_spans,
        input_cols,
        _remove_spans_batch,
        "text string, n_words long, n_removed long",
    )


def _with_editions(docs: DataFrame) -> DataFrame:
    duplicate_ids = stage(
        docs.groupBy("doc_id")
        .count()
        .where("count > 1")
        .withColumnRenamed("count", "edition")
    )
    if duplicate_ids.isEmpty():
        return docs.withColumn("edition", F.lit(0).cast("long"))
    flagged_docs = lookup_join(docs.drop("edition"), duplicate_ids, ["doc_id"])
    return flagged_docs.withColumn(
        "edition", F.expr("if(edition IS NULL, 0, xxhash64(string(text)))")
    )


def _find_duplicate_spans(docs: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window has at least one word")
    texts = docs.select(
        F.col("doc_id").cast("long"), "edition", F.col("text").cast("string")
    ).dropna()
    # Deduplicate identical rows first; otherwise all their copies would send their hits to one shard.
    texts = texts.where("edition = 0").union(texts.where("edition != 0").distinct())
    n_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    search = _AnchorSearch(
        window_words, max(n_cores, math.ceil(n_bytes / TEXT_BYTES_PER_SHARD))
    )

    probes = texts.mapInArrow(search.probes, _PACKET_SCHEMA)
    hits = stage_and_clean_shuffle(
        search.resolve(probes, _PROBE_DTYPE, search.probe_index, length=1)
    )
    extensions = texts.join(hits, _TEXT_KEY).mapInArrow(
        search.extensions, _PACKET_SCHEMA
    )
    return stage_and_clean_shuffle(
        search.resolve(
            extensions, _EXTENSION_DTYPE, _has_earlier_copy, length=window_words
        )
    )


@dataclass(frozen=True)
class _AnchorSearch:
    window: int
    n_shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each block-length n-gram to its index shard. N-grams at block boundaries are the anchors."""
        for batch in slice_batches(batches, "text"):
            words = split_words(batch["text"])
            n_ngrams = (words.counts - self.block + 1).clip(0)
            doc_offsets = lengths_to_offsets(words.counts)[:-1]
            starts = expand_ranges(doc_offsets, n_ngrams)
            keys = _rolling_hashes(_hash_words(words)[0], starts, self.block)
            text_keys = (
                np.repeat(batch[name].to_numpy(), n_ngrams) for name in _TEXT_KEY
            )
            probes = _records(
                _PROBE_DTYPE,
                *text_keys,
                starts - np.repeat(doc_offsets, n_ngrams),
                keys
            )

            # Treating an n-gram as a hit is always safe, because its extensions are still compared.
            buckets = (keys >> 43).astype(np.intp)
            is_hot = np.bincount(buckets)[buckets] > HOT_KEY_THRESHOLD
            send_to_index = ~is_hot
            send_to_index[
                np.flatnonzero(is_hot)[self._stand_ins(probes[is_hot], keys[is_hot])]
            ] = True
            yield self._settled(probes[is_hot])
            yield self._open(probes.compress(send_to_index), keys[send_to_index])

    def probe_index(self, probes: np.ndarray) -> np.ndarray:
        """Flag a shard's n-grams that match an anchor in an earlier document, and the anchors they match."""
        is_anchor = probes["word"] % self.block == 0
        index = pa.array(probes["key"][is_anchor]).unique()
        entry = (
            pc.index_in(pa.array(probes["key"]), index).fill_null(len(index)).to_numpy()
        )
        doc_ids = probes["doc"].copy()
        min_anchor_doc = np.full(len(index) + 1, 2**63 - 1)
        max_probe_doc = np.full(len(index) + 1, -(2**63))
        np.minimum.at(min_anchor_doc, entry[is_anchor], doc_ids[is_anchor])
        np.maximum.at(max_probe_doc, entry, doc_ids)
        return (min_anchor_doc[entry] < doc_ids) | (
            is_anchor & (doc_ids < max_probe_doc[entry])
        )

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extend each hit into all windows containing it, and shard by key those not resolved within their slice."""
        for batch in slice_batches(batches, "text"):
            words, hits = split_words(batch["text"]), batch["spans"].flatten()
            doc_offsets = lengths_to_offsets(words.counts)[:-1]
            row_idx = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["spans"]).to_numpy()
            )
            range_starts = (
                hits.field("start").to_numpy() - (self.window - self.block)
            ).clip(0)
            range_ends = np.minimum(
                hits.field("end").to_numpy(), words.counts[row_idx] - self.window + 1
            )
            is_window_start = np.zeros(len(words.codes), bool)
            is_window_start[
                expand_ranges(
                    doc_offsets[row_idx] + range_starts,
                    (range_ends - range_starts).clip(0),
                )
            ] = True

            starts = np.flatnonzero(is_window_start)
            row_idx = words.rows[starts]
            keys = (
                _rolling_hashes(hashes, starts, self.window)
                for hashes in _hash_words(words)
            )
            text_keys = (batch[name].to_numpy()[row_idx] for name in _TEXT_KEY)
            windows = _records(
                _EXTENSION_DTYPE, *text_keys, starts - doc_offsets[row_idx], *keys
            )
            is_duplicate = _has_earlier_copy(windows)
            yield self._settled(windows[is_duplicate])
            yield self._open(windows[~is_duplicate], windows["key"][~is_duplicate])

    def resolve(
        self,
        packets: DataFrame,
        dtype: np.dtype,
        predicate: Callable[[np.ndarray], np.ndarray],
        length: int,
    ) -> DataFrame:
        """Filter each shard's unresolved records by ``predicate``, then merge all ``length``-word matches into spans."""

        def filter_shard(shard: pa.Table) -> pa.Table:
            unresolved = unpack(
                shard["packet"].filter(pc.invert(shard["settled"])), dtype
            )
            resolved = unpack(shard["packet"].filter(shard["settled"]), _POSITION_DTYPE)
            return pa.Table.from_batches(
                [
                    self._settled(unresolved[predicate(unresolved)]),
                    self._settled(resolved),
                ]
            )

        def build_spans(shard: pa.Table) -> pa.Table:
            return _merge_spans(unpack(shard["packet"], _POSITION_DTYPE), length)

        return self._by_shard(
            self._by_shard(packets).applyInArrow(filter_shard, _PACKET_SCHEMA)
        ).applyInArrow(build_spans, _SPAN_SCHEMA)

    def _by_shard(self, packets: DataFrame) -> GroupedData:
        return packets.repartitionById(self.n_shards, "shard").groupBy("shard")

    def _stand_ins(self, probes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the indices of each n-gram's earliest anchor and latest probe, the only records other slices need."""
        ascending = np.lexsort((probes["doc"], keys))
        anchors = ascending[probes["word"][ascending] % self.block == 0]
        descending = ascending[::-1]
        return np.concatenate(
            [order[find_run_starts(keys[order])] for order in (anchors, descending)]
        )

    def _open(self, records: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        packets = pack(records, (keys >> 32) * self.n_shards >> 32)
        return packets.append_column("settled", pa.repeat(False, len(packets)))

    def _settled(self, records: np.ndarray) -> pa.RecordBatch:
        positions = _records(
            _POSITION_DTYPE, *(records[name] for name in _POSITION_DTYPE.names)
        )
        packets = pack(
            positions,
            splitmix64(positions["doc"] ^ positions["edition"]) % self.n_shards,
        )
        return packets.append_column("settled", pa.repeat(True, len(packets)))


def _records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _hash_words(words: Pieces) -> np.ndarray:
    """Return two rows of independent 64-bit hashes, with one column per word."""
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T.take(words.codes, axis=1)


def _rolling_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash of the ``length`` words from each start offset."""
    sums = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset, factor in enumerate(splitmix64(np.arange(length)) | 1):
        sums += hashes[offset : offset + len(sums)] * factor
    return splitmix64(sums[starts])


def _has_earlier_copy(windows: np.ndarray) -> np.ndarray:
    """Flag the windows that also occur in a document with a smaller id."""
    group_ids = factorize(
        factorize(windows["key"]) * len(windows) + factorize(windows["check"])
    )
    doc_ids = windows["doc"].copy()
    min_doc_ids = np.full(len(windows), 2**63 - 1)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def _merge_spans(positions: np.ndarray, length: int) -> pa.Table:
    order = np.lexsort([positions[name] for name in reversed(_POSITION_DTYPE.names)])
    doc_ids, editions, word_offsets = (
        positions[name][order] for name in _POSITION_DTYPE.names
    )
    first_idx = find_run_starts(
        doc_ids, editions, np.cumsum(np.diff(word_offsets, prepend=0) > length)
    )
    last_idx = first_idx + np.diff(first_idx, append=len(word_offsets)) - 1
    spans = pa.StructArray.from_arrays(
        [word_offsets[first_idx], word_offsets[last_idx] + length], ["start", "end"]
    )
    text_offsets = find_run_starts(doc_ids[first_idx], editions[first_idx])
    key_idx = first_idx[text_offsets]
    span_lists = to_list_array(spans, np.append(text_offsets, len(spans)))
    return pa.table(
        {"doc_id": doc_ids[key_idx], "edition": editions[key_idx], "spans": span_lists}
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list:
    pairs = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
    cleaned = pa.array(
        [
            _remove_spans(text, text_spans) if text and text_spans else text
            for text, text_spans in pairs
        ],
        pa.binary(),
    )
    n_words = ByteCounter(texts.fill_null("")).words()
    return [cleaned, n_words, n_words - ByteCounter(cleaned).words()]


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove word spans, keeping the whitespace before each one, or the whitespace after it if that has a newline."""
    boundaries = np.flatnonzero(
        np.diff(is_whitespace(np.frombuffer(text, np.uint8)), prepend=True, append=True)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    segments, position = [], 0
    for span in spans:
        start_word, end_word = span["start"], span["end"]
        if end_word >= len(starts):
            byte_range = (ends[start_word - 1] if start_word else 0, len(text))
        elif start_word and b"\n" in text[ends[end_word - 1] : starts[end_word]]:
            byte_range = (ends[start_word - 1], ends[end_word - 1])
        else:
            byte_range = (starts[start_word], starts[end_word])
        segments.append(text[position : byte_range[0]])
        position = byte_range[1]
    return b"".join([*segments, text[position:]])
