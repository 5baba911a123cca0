"""Tests for duplicate passage removal against a brute-force sliding-window reference."""

import hashlib
import random

import pytest

from joulebook.llm import jobs
from joulebook.llm.substrings import remove_duplicate_passages, find_duplicate_passages
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    make_df_with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows


def reference_deduplicate_substrings(rows, width):
    seen, retained_words = set(), {}
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        words = split_words(row["text"])
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        covered = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        retained_words[row["doc_id"]] = [
            word for index, word in enumerate(words) if index not in covered
        ]
        seen.update(windows)
    return retained_words


def make_numbered_words(prefix, n_words):
    return " ".join(f"{prefix}{index}" for index in range(n_words))


def test_job_matches_brute_force_reference(spark, corpus, corpus_dir):
    retained_words = reference_deduplicate_substrings(corpus, 13)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": len(split_words(row["text"])),
            "n_removed": len(split_words(row["text"]))
            - len(retained_words[row["doc_id"]]),
            "kept_sha256": hashlib.sha256(
                " ".join(retained_words[row["doc_id"]]).encode()
            ).hexdigest(),
        }
        for row in corpus
    ]
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(jobs.cut_repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("width", "alphabet"), [(13, "ab"), (6, "abcde"), (1, "abcdefghijklmnopqrstuvwxyz")]
)
def test_handles_high_frequency_words_and_unordered_ids(
    spark, tiny_batches, width, alphabet
):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(alphabet, k=rng.randint(0, 200))) for _ in range(60)
    ] + ["a " * 300] * 3
    rows = [
        {"doc_id": rng.getrandbits(64) - 2**63, "text": text}
        for text in texts + texts[:1] * 30
    ]
    result = collect_rows(
        remove_duplicate_passages(make_df(spark, rows, DOCUMENTS_SCHEMA), width)
    )
    assert {
        row["doc_id"]: split_words(row["text"]) for row in result
    } == reference_deduplicate_substrings(rows, width)


def test_detects_full_windows_at_every_offset_and_ignores_shorter_matches(spark):
    texts = []
    for offset in range(7):
        texts.append(
            f"{make_numbered_words(f'lead{offset}_', offset)} {make_numbered_words(f'shared{offset}_', 13)}"
        )
        texts += [
            f"before {make_numbered_words(f'shared{offset}_', n_words)} after{n_words}"
            for n_words in (13, 12)
        ]
        texts[-1] = texts[-1].replace("before", "other")
    result = collect_rows(
        remove_duplicate_passages(
            make_df(spark, documents(texts), DOCUMENTS_SCHEMA)
        ).sort("doc_id")
    )
    assert [row["removed_spans"] for row in result] == [
        None,
        [{"start": 1, "end": 14}],
        None,
    ] * 7


def test_preserves_whitespace_edge_case_rows_and_extra_columns(spark):
    passage = make_numbered_words("w", 60)
    long_text = generate_text(1, 400_000)
    rows = documents(
        [
            passage,
            f"Head  line {passage}\nnext\tline",
            f"{passage} tail",
            None,
            "",
            long_text,
            long_text,
        ]
    )
    rows += [rows[0], {"doc_id": None, "text": passage}]
    docs = make_df_with_extra_columns(
        spark, rows, ["spans", "removed_spans", "n_words", "shard", "a.b"]
    )
    result = sorted(
        collect_rows(remove_duplicate_passages(docs)),
        key=lambda row: str(row["doc_id"]),
    )
    expected = [
        passage,
        passage,
        "Head  line\nnext\tline",
        "tail",
        None,
        "",
        long_text,
        "",
        passage,
    ]
    assert [row["text"] for row in result] == expected
    assert [row["n_removed"] for row in result] == [0, 0, 60, 60, 0, 0, 0, 400_000, 0]
    assert {(row["spans"], row["a.b"]) for row in result} == {("spans", "a.b")}


def test_rows_with_duplicate_ids_use_spans_from_their_own_text(spark):
    passage = make_numbered_words("w", 20)
    other = make_numbered_words("own", 30)
    texts = [
        (1, passage),
        (2, f"{passage} tail"),
        (2, other),
        (2, f"{other} {passage}"),
        (2, None),
        (3, f"head {other}"),
    ]
    docs = make_df_with_extra_columns(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts],
        ["edition", "count"],
    )
    expected_texts = [
        (1, passage),
        (2, "tail"),
        (2, other),
        (2, other),
        (2, None),
        (3, "head"),
    ]
    expected = [{"doc_id": doc_id, "text": text} for doc_id, text in expected_texts]
    assert_same_rows(remove_duplicate_passages(docs).select("doc_id", "text"), expected)


def test_heavily_duplicated_row_yields_one_span_list(spark):
    first_row, repeated_row = documents(
        [make_numbered_words("w", 20), f"head {make_numbered_words('w', 20)}"]
    )
    result = find_duplicate_passages(
        make_df(spark, [first_row, *[repeated_row] * 5_000], DOCUMENTS_SCHEMA)
    )
    assert collect_rows(result.drop("edition")) == [
        {"doc_id": 1, "spans": [{"start": 1, "end": 21}]}
    ]


def test_empty_input(spark):
    assert (
        collect_rows(remove_duplicate_passages(make_df(spark, [], DOCUMENTS_SCHEMA)))
        == []
    )
