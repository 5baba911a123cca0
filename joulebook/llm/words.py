"""Tokenise texts into words and lines. A word is a run of characters other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from joulebook.llm.batches import factorize, utf8_bytes


class Pieces(NamedTuple):
    """The dictionary-encoded tokens (words or lines) of a batch of texts, in order."""

    vocabulary: pa.Array
    """The distinct tokens."""
    codes: np.ndarray
    """The vocabulary index of each token."""
    counts: np.ndarray
    """The number of tokens in each text."""
    rows: np.ndarray
    """The row index of the text that each token belongs to."""

    @classmethod
    def of(cls, token_lists: pa.Array) -> "Pieces":
        """Build an instance from an array with one token list per text."""
        encoded = token_lists.flatten().dictionary_encode()
        counts = (
            pc.list_value_length(token_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts,
            np.repeat(np.arange(len(token_lists)), counts),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(np.int64)

    def seen_before(self) -> np.ndarray:
        """Return a mask of the tokens that duplicate an earlier token in the same text."""
        pair_ids = factorize(self.rows * len(self.vocabulary) + self.codes)
        return np.diff(np.maximum.accumulate(pair_ids), prepend=-1) == 0

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Return a mask of the tokens covered by an n-gram of length ``width`` that repeats within its text."""
        covered = np.zeros(len(self.codes), bool)
        end_rows = self.rows[width - 1 :]
        starts = np.flatnonzero(self.rows[: len(end_rows)] == end_rows)
        ngram_ids = self.rows[starts]
        base = len(self.vocabulary)
        for offset in range(width):
            if (int(ngram_ids.max(initial=0)) + 1) * base >= 2**63:
                ngram_ids = factorize(ngram_ids)
            ngram_ids = ngram_ids * base + self.codes[starts + offset]
        ngram_ids = factorize(ngram_ids)
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        for offset in range(width):
            covered[repeated_starts + offset] = True
        return covered


def split_words(texts: pa.Array) -> Pieces:
    """Split each text into words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return Pieces.of(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def split_lines(texts: pa.Array) -> Pieces:
    """Split each text on line feeds. An empty text yields one empty line."""
    return Pieces.of(pc.split_pattern(texts, "\n"))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class ByteCounter:
    """Counts character classes in each text of a batch, using its UTF-8 bytes."""

    def __init__(self, texts: pa.Array):
        self.data, self._offsets = utf8_bytes(texts)
        self._filled = np.flatnonzero(np.diff(self._offsets))

    def where(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        counts = np.zeros(len(self._offsets) - 1, np.int64)
        counts[self._filled] = np.add.reduceat(
            mask, self._offsets[self._filled], dtype=np.int32
        )
        return counts

    def among(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each text."""
        table = bytes(chr(value) in characters for value in range(256))
        return self.where(np.frombuffer(self.data.tobytes().translate(table), bool))

    def word_characters(self) -> np.ndarray:
        """Count the non-whitespace code points in each text."""
        return self.where(~is_whitespace(self.data) & (self.data & 0xC0 != 0x80))

    def words(self) -> np.ndarray:
        """Count the words in each text."""
        is_space = is_whitespace(self.data)
        follows_boundary = np.roll(is_space, 1)
        follows_boundary[self._offsets[self._filled]] = True
        return self.where(follows_boundary & ~is_space)


def contains_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a mask of the texts that contain a match for an RE2 pattern."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def normalise_whitespace(text: Column) -> Column:
    """Collapse runs of whitespace to a single space and trim the result. Null becomes an empty string."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")),
        F.lit(""),
    )
