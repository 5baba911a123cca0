r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The output matches the regex below, which these tokenizers hard-code. Boundaries are computed from the
classes of adjacent characters, vectorised over a batch of texts.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from joulebook.llm.batches import to_list_array, expand_ranges, utf8_bytes
from joulebook.llm.words import Pieces

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = slice(0xD800, 0xE000)


class PreTokenizer:
    """Splits texts into words. Each special token is a single word and a hard boundary for the surrounding text."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"\A(?!)"
        )
        self._kinds = _build_char_class_table()

    def split(self, texts: pa.Array) -> Pieces:
        """Return the words of each text as UTF-8 bytes."""
        data, offsets = utf8_bytes(texts)
        matches_per_text = (
            self._special.finditer(data, start, end)
            for start, end in zip(offsets, offsets[1:])
        )
        special_spans = np.array(
            [match.span() for matches in matches_per_text for match in matches],
            np.int64,
        ).reshape(-1, 2)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True

        is_word_start = _mark_word_starts(
            data, self._kind_of_each_byte(data), is_hard_boundary
        )
        is_word_start[
            expand_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, *map(pa.py_buffer, (word_offsets, data))],
        )
        return Pieces.of(to_list_array(words, word_offsets.searchsorted(offsets)))

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes[non_ascii_idx] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes


def _build_char_class_table() -> np.ndarray:
    """Classify every code point. Letters and numbers use Arrow, whose Unicode version matches the tokenizers library."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    code_points = np.delete(np.arange(len(char_classes)), _SURROGATES)
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[list(WHITE_SPACE)] = _SPACE
    return char_classes


def _mark_word_starts(
    data: np.ndarray, char_classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word start positions. No word or lookahead crosses a hard boundary."""
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. If it is an ASCII space, it prefixes the next word.
    last_space_idx = np.flatnonzero(
        (char_classes == _SPACE) & is_word_start[1:] & ~is_hard_boundary[1:]
    )
    is_word_start[last_space_idx + 1] = data[last_space_idx] != ord(" ")
    while (is_continuation_byte := data[last_space_idx] & 0xC0 == 0x80).any():
        last_space_idx -= is_continuation_byte
    is_word_start[last_space_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for i in range(1, len(contraction)):
            positions = positions[~is_hard_boundary[positions + i]]
            positions = positions[data[positions + i] == contraction[i]]
        is_word_start[positions + 1], is_word_start[positions + len(contraction)] = (
            False,
            True,
        )
    return is_word_start
