"""Test the tokenization automaton against the tokenizers library and a reference BPE implementation."""

import hashlib
import os
import random
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from joulebook.llm import bpe, jobs
from joulebook.llm.batches import lengths_to_offsets
from joulebook.llm.presplit import PreTokenizer
from joulebook.llm.token_automaton import NO_TOKEN, TokenAutomaton
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    make_df_with_extra_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'ll",
    "'",
    "  ",
    "the",
    *" \n\x1c\x85\xa00=é🙂",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)))


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.BpeTokenizer.load()


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        index = 0
        while index < len(tokens) - 1:
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
            index += 1
    return tokens


def test_job_matches_tokenizers_library(spark, corpus, corpus_dir, library):
    expected = []
    for row in corpus:
        ids = encode_token_ids(library, row["text"])
        serialized_ids, decoded = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_ids, decoded)
        ]
        expected.append(
            dict(
                doc_id=row["doc_id"],
                n_tokens=len(ids),
                ids_sha256=digests[0],
                decoded_sha256=digests[1],
            )
        )
    assert_same_rows(jobs.tokenize_documents(spark, corpus_dir), expected)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        min_size=1,
    )
)
def test_encoding_arbitrary_text_matches_library_and_round_trips(
    library, tokenizer, texts
):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == [encode_token_ids(library, text) for text in texts]
    assert tokenizer.decode(token_ids) == texts


def test_pre_tokenizer_matches_library_on_all_unicode_characters(library):
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    words = PreTokenizer([]).split(pa.array([text]))
    expected = [
        text[start:end].encode()
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert words.vocabulary.take(words.codes).to_pylist() == expected


def test_encodes_concatenated_tokens_and_long_character_runs(library, tokenizer):
    rng = random.Random(0)
    texts = [
        library.decode(rng.choices(range(50_000), k=4)).replace(" ", "")
        for _ in range(5_000)
    ]
    texts += [char * length for char in "a-=. \n0" for length in range(1, 140)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [b"\0", b"\1"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(
            range(len(vocab)), [4.0 ** -len(token) for token in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [
        bytes(word) for length in range(1, 9) for word in product((0, 1), repeat=length)
    ]
    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = lengths_to_offsets([len(word) for word in words])
    actual = TokenAutomaton(vocab, [0, 1], merges).walk(
        data, offsets, np.full(len(words), NO_TOKEN)
    )
    assert actual[actual != NO_TOKEN].tolist() == [
        token for word in words for token in reference_bpe_merge(word, merges)
    ]


def test_decoding_edge_case_ids_matches_library(spark, library, tokenizer):
    id_lists = [
        None,
        [],
        [50_256],
        [158, 64],
        [172, 253, 247],
        [64, 99_999, None, -1, 65],
    ]
    rows = [{"place": index, "token_ids": ids} for index, ids in enumerate(id_lists)]
    df = make_df(spark, rows, "place int, token_ids array<int>")
    filtered_id_lists = [
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    ]
    decoded = [
        row["decoded"] for row in collect_rows(bpe.decode(df, tokenizer).sort("place"))
    ]
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in filtered_id_lists
    ]


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(
    spark, library, tokenizer
):
    rows = documents([generate_text(1, 100_000), None]) * 2
    encoded = collect_rows(
        bpe.encode(
            make_df_with_extra_columns(spark, rows, ["token_ids", "a.b"]), tokenizer
        )
    )
    assert [row["token_ids"] for row in encoded] == [
        encode_token_ids(library, row["text"]) for row in rows
    ]


def test_handles_empty_input(spark, tokenizer):
    assert (
        collect_rows(
            bpe.round_trip_tokens(make_df(spark, [], DOCUMENTS_SCHEMA), tokenizer)
        )
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeTokenizer.load(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton([b"a", b"aaa", b"aa"], [0], [(2, 0, 1), (0, 0, 2)])
