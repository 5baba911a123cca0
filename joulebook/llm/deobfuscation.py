"""Restore words obfuscated with homoglyphs, spacing or repeated characters.

The observed text is modelled as the output of a noisy channel. Each character contributes one
lattice arc per candidate interpretation, and Viterbi decoding finds the lowest-cost path under the
channel model and a character language model trained on the corpus. All costs are in nats.
"""

import string
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.llm.batches import (
    with_arrow_columns,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    slice_batches,
    expand_ranges,
    text_or_empty,
)
from joulebook.llm.words import Pieces, contains_pattern, split_words

# Maps digits, symbols and Cyrillic or Greek letters to the Latin letters they may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "і": "i",
    "α": "a",
    "ο": "o",
}
# Characters treated as ordinary punctuation at the start or end of a word.
OUTER_PUNCTUATION = "!\"#%&'()*,-./:;<=>?[]_{}«»¡¿–—‘’“”„…"

# The model's alphabet: a word boundary, a to z, one class for digits, and four classes for other letters.
ORDER, N_SYMBOLS = 4, 32
_BREAK, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_N_CONTEXTS = N_SYMBOLS ** (ORDER - 1)
_PRIOR_COUNT = 8.0
_ACCENTED_LATIN = range(0xC0, 0x250)

_SUSPECT_CHAR_PATTERN = rf"[\PL{''.join(filter(str.isalpha, HOMOGLYPHS))}]"
_MIXED_WORD_PATTERN = f"[a-z]{_SUSPECT_CHAR_PATTERN}|{_SUSPECT_CHAR_PATTERN}[a-z]"

Arc = tuple[str, int, float]


@dataclass(frozen=True)
class NoisyChannel:
    """Edit costs of the noisy channel, and thresholds for selecting text spans to decode.

    Decoding applies to words that mix letters with other characters, runs of at least ``min_spaced``
    single-character words, and words with a tripled letter or a doubled letter whose language model
    cost exceeds ``odd_doubling``.
    """

    look_alike: float = 2.0
    separator: float = 2.0
    first_repeat: float = 3.0
    further_repeat: float = 0.5
    literal_sign: float = 2.0
    min_spaced: int = 3
    odd_doubling: float = 8.0


class Restorer:
    """Deobfuscates words using a character n-gram language model and a noisy channel model."""

    def __init__(self, counts: np.ndarray, channel: NoisyChannel = NoisyChannel()):
        self._symbols = _build_symbol_table()
        self._costs = _smoothed_costs(counts)
        self._channel = channel

    @classmethod
    def fit(cls, docs: DataFrame, channel: NoisyChannel = NoisyChannel()) -> "Restorer":
        """Fit the model by counting character n-grams in a fixed-size table of about a million entries."""
        symbols = _build_symbol_table()

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(N_SYMBOLS**ORDER)
            for batch in slice_batches(batches, 0):
                words = split_words(batch[0])
                code_points, word_indices = _to_code_points(
                    _normalise_words(words.vocabulary)
                )
                totals += np.bincount(
                    _encode_ngrams(symbols[code_points]),
                    np.bincount(words.codes)[word_indices],
                    len(totals),
                )
            yield pa.record_batch(
                {"gram": np.flatnonzero(totals), "n": totals[totals > 0]}
            )

        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            count_ngrams, "gram long, n double"
        )
        ngram_counts = (
            partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        )
        return cls(
            np.bincount(
                ngram_counts["gram"].to_numpy(),
                ngram_counts["n"].to_numpy(),
                N_SYMBOLS**ORDER,
            ),
            channel,
        )

    def restore(self, texts: pa.Array) -> Pieces:
        """Return each text's restored pieces, lowercased and without punctuation. A piece holds zero or more words."""
        words = split_words(texts)
        normalised = _normalise_words(words.vocabulary)
        is_suspect = pa.array(
            contains_pattern(normalised, _MIXED_WORD_PATTERN)
            | self._repeats_oddly(normalised)
        )
        decoded_words = pc.replace_with_mask(
            normalised, is_suspect, self._decode_all(normalised.filter(is_suspect))
        )

        is_single_char = (pc.utf8_length(normalised).to_numpy() == 1)[words.codes]
        starts = find_run_starts(words.rows, is_single_char)
        lengths = np.diff(starts, append=len(is_single_char))
        is_spaced = is_single_char[starts] & (lengths >= self._channel.min_spaced)
        starts, lengths = starts[is_spaced], lengths[is_spaced]
        spaced_runs = pc.binary_join(
            to_list_array(
                normalised.take(words.codes[expand_ranges(starts, lengths)]),
                lengths_to_offsets(lengths),
            ),
            " ",
        )

        codes = words.codes.copy()
        codes[starts] = len(decoded_words) + np.arange(len(starts))
        codes, rows = (
            np.delete(values, expand_ranges(starts + 1, lengths - 1))
            for values in (codes, words.rows)
        )
        vocabulary = pa.concat_arrays([decoded_words, self._decode_all(spaced_runs)])
        return Pieces(vocabulary, codes, np.bincount(rows, minlength=len(texts)), rows)

    def decode(self, observed: str) -> str:
        """Return the lowest-cost decoding of a lowercase text span, using the Viterbi algorithm."""
        costs = memoryview(self._costs)
        best = {_BREAK: (0.0, None)}
        for arcs in self.lattice(observed):
            prev_best, best = best, {}
            for context, (path_cost, path) in prev_best.items():
                for output_char, symbol, arc_cost in arcs:
                    state, total_cost = context, path_cost + arc_cost
                    if output_char:
                        ngram = context * N_SYMBOLS + symbol
                        state = ngram % _N_CONTEXTS if symbol else _BREAK
                        total_cost = total_cost + costs[ngram]
                    if state not in best or total_cost < best[state][0]:
                        best[state] = (total_cost, (path, output_char))
        path, reversed_chars = best[_BREAK][1], []
        while path:
            path, output_char = path
            reversed_chars.append(output_char)
        return " ".join("".join(reversed(reversed_chars)).split())

    def lattice(self, observed: str) -> Iterator[list[Arc]]:
        """Yield the ``(output character, symbol, channel cost)`` arcs for each character and for the end of input."""
        channel = self._channel
        symbols = memoryview(self._symbols)
        n_repeats = 0
        for i, char in enumerate(observed):
            symbol = symbols[ord(char)]
            arcs = [
                (
                    char if symbol else " ",
                    symbol,
                    0.0 if char.isalpha() or char == " " else channel.literal_sign,
                )
            ]
            arcs += [
                (letter, symbols[ord(letter)], channel.look_alike)
                for letter in HOMOGLYPHS.get(char, "")
            ]
            n_repeats = n_repeats + 1 if i and char == observed[i - 1] else 0
            if n_repeats:
                arcs.append(
                    (
                        "",
                        _BREAK,
                        (
                            channel.first_repeat
                            if n_repeats == 1
                            else channel.further_repeat
                        ),
                    )
                )
            elif symbol == _BREAK:
                arcs.append(("", _BREAK, channel.separator))
            yield arcs
        yield [(" ", _BREAK, 0.0)]

    def cost(self, text: str) -> float:
        """Return the negative log-likelihood of lowercase text under the language model alone."""
        return float(
            self._costs[
                _encode_ngrams(self._symbols[_to_code_points(pa.array([text]))[0]])
            ].sum()
        )

    def _decode_all(self, spans: pa.Array) -> pa.Array:
        encoded = spans.dictionary_encode()
        return pa.array(
            map(self.decode, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    def _repeats_oddly(self, words: pa.Array) -> np.ndarray:
        code_points, word_indices = _to_code_points(words)
        symbols = self._symbols[code_points]
        ngrams = _encode_ngrams(symbols)
        repeat_indices = np.flatnonzero(
            (code_points == np.roll(code_points, 1))
            & (symbols != _BREAK)
            & (symbols != _DIGIT)
        )
        surprisal = (
            self._costs[ngrams[repeat_indices]]
            + self._costs[ngrams[repeat_indices + 1]]
        )
        is_suspect = (
            code_points[repeat_indices + 1] == code_points[repeat_indices]
        ) | (surprisal > self._channel.odd_doubling)
        return (
            np.bincount(word_indices[repeat_indices[is_suspect]], minlength=len(words))
            > 0
        )


def deobfuscate_texts(docs: DataFrame, restorer: Restorer) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated words of ``text``, lowercased and joined by single spaces.

    Null and empty texts produce an empty string. Any existing ``restored`` column is replaced.
    """

    def restore_batch(texts: pa.Array) -> list[pa.Array]:
        pieces = restorer.restore(texts)
        is_non_empty = (pc.binary_length(pieces.vocabulary).to_numpy() > 0)[
            pieces.codes
        ]
        piece_lists = to_list_array(
            pieces.vocabulary.take(pieces.codes[is_non_empty]),
            lengths_to_offsets(pieces.total(is_non_empty)),
        )
        return [pc.binary_join(piece_lists, " ")]

    return with_arrow_columns(docs, [text_or_empty()], restore_batch, "restored string")


def _join_lines(words: pa.Array) -> str:
    lines = pa.concat_arrays([words.cast(pa.string()), pa.array([""])])
    return pc.binary_join(to_list_array(lines, [0, len(lines)]), "\n")[0].as_py()


def _normalise_words(words: pa.Array) -> pa.Array:
    """Apply NFKC normalisation, lowercase the words, and strip leading and trailing punctuation."""
    normalised = unicodedata.normalize("NFKC", _join_lines(words))
    return pc.utf8_trim(
        pc.split_pattern(pc.utf8_lower(pa.array([normalised])), "\n").flatten()[:-1],
        OUTER_PUNCTUATION,
    )


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the newline-terminated words and the word index of each code point."""
    code_points = np.frombuffer(_join_lines(words).encode("utf-32-le"), np.uint32)
    return code_points, np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 1
    )


def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from code point to model symbol. Accented Latin letters map to their base letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full(len(code_points), _BREAK, np.uint8)
    for run in regex.finditer(r"([\p{L}\p{M}]+)|\p{N}+", characters):
        span = slice(*run.span())
        table[span] = (
            _OTHER_LETTERS + code_points[span] % (N_SYMBOLS - _OTHER_LETTERS)
            if run[1]
            else _DIGIT
        )
    for code_point in (*string.ascii_lowercase.encode(), *_ACCENTED_LATIN):
        if (
            base := unicodedata.normalize("NFD", chr(code_point))[0]
        ) in string.ascii_lowercase:
            table[code_point] = 1 + string.ascii_lowercase.index(base)
    return table


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode the n-gram ending at each symbol as an integer, without crossing word boundaries."""
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        lagged_symbols = np.roll(symbols, lag)
        in_word &= lagged_symbols != _BREAK
        ngrams += (lagged_symbols * in_word).astype(np.int32) * N_SYMBOLS**lag
    return ngrams


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Return each symbol's negative log-probability per context, using the next lower n-gram order as the prior."""
    counts = np.append(0.0, counts[1:]).reshape((N_SYMBOLS,) * ORDER)
    probabilities = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
    for n_marginalised in reversed(range(ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(n_marginalised)))
        probabilities = (marginal_counts + _PRIOR_COUNT * probabilities) / (
            marginal_counts.sum(axis=-1, keepdims=True) + _PRIOR_COUNT
        )
    # Index 0 represents consecutive word boundaries, which are not counted and have zero cost.
    return np.append(0.0, -np.log(probabilities.ravel()[1:])).astype(np.float32)
