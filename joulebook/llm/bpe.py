"""Byte-level BPE encoding and decoding of text columns, using a tokenization automaton.

The automaton is compiled once and serialised with the tasks. Its size depends only on the vocabulary.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joulebook.llm.batches import (
    with_arrow_columns,
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    utf8_bytes,
    text_or_empty,
)
from joulebook.llm.presplit import PreTokenizer
from joulebook.llm.token_automaton import NO_TOKEN, TokenAutomaton

DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes that map to their own code point in tokenizer files. The rest map to code points from 256 up.
PRINTABLE_BYTES = (range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))

# Words are deduplicated within a slice before encoding, so larger slices save work.
_SLICE_BYTES = 4 * 2**20


class BpeTokenizer:
    """A byte-level BPE tokenizer built from a config in the Hugging Face ``tokenizers`` format."""

    def __init__(self, config: dict):
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        self._specials = {
            token["content"]: token["id"] for token in config.get("added_tokens") or []
        }
        token_bytes = [b""] * (
            max(chain(vocabulary.values(), self._specials.values())) + 1
        )
        for token, token_id in (vocabulary | self._specials).items():
            token_bytes[token_id] = (
                token.encode()
                if token in self._specials
                else bytes(map(byte_decoder.__getitem__, token))
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]

        self.automaton = TokenAutomaton(
            token_bytes, [vocabulary[character] for character in byte_decoder], merges
        )
        self._labels = pa.array(token_bytes, pa.binary())
        self._splitter = PreTokenizer(self._specials)

    @classmethod
    def load(cls, path: str | None = None) -> "BpeTokenizer":
        """Load and compile a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(json.loads(file.read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = self._splitter.split(texts)
        special_tokens = pa.array(
            [token.encode() for token in self._specials], words.vocabulary.type
        )
        special_indices = (
            pc.index_in(words.vocabulary, special_tokens).fill_null(-1).to_numpy()
        )

        data, offsets = utf8_bytes(words.vocabulary)
        token_at_offset = self.automaton.walk(
            data,
            offsets,
            np.array([*self._specials.values(), NO_TOKEN])[special_indices],
        )
        token_starts = np.flatnonzero(token_at_offset != NO_TOKEN)
        word_bounds = token_starts.searchsorted(offsets)
        n_tokens = np.diff(word_bounds)[words.codes]
        return to_list_array(
            token_at_offset[token_starts][
                expand_ranges(word_bounds[words.codes], n_tokens)
            ],
            lengths_to_offsets(words.total(n_tokens)),
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each list of token ids to a string by concatenating the tokens' bytes."""
        ids = token_ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._labels))),
            ids,
            None,
        )
        data, offsets = utf8_bytes(self._labels.take(valid_ids).fill_null(b""))
        text_bounds = offsets[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(text_bounds, text_bounds[1:])
        ]


def encode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, replacing it if it exists.

    Null and empty texts produce no tokens. Special tokens in the text are recognised, but none are
    inserted. There is no truncation, padding or shuffle, and duplicate rows are preserved.
    """
    return with_arrow_columns(
        docs,
        [text_or_empty()],
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column, replacing it if it exists.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    return with_arrow_columns(
        df, [F.col("token_ids")], lambda ids: [tokenizer.decode(ids)], "decoded string"
    )


def round_trip_tokens(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> list:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)]

    return with_arrow_columns(
        docs,
        [text_or_empty()],
        encode_and_decode,
        "token_ids array<int>, decoded string",
        _SLICE_BYTES,
    )


def digest_columns() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digest columns for comparing round-trip results."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _build_byte_decoder() -> dict[str, int]:
    printable = set(chain(*PRINTABLE_BYTES))
    non_printable = [value for value in range(256) if value not in printable]
    return {chr(value): value for value in printable} | {
        chr(256 + i): value for i, value in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    """Raise ``ValueError`` for unsupported options that would otherwise silently produce incorrect ids."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in config.get("added_tokens") or []
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
