"""Tests for deobfuscation against exhaustive search, and for toxicity scores against held-out labels.

The insults and their obfuscated variants are synthetic test data.
"""

import zlib
from itertools import product

import pytest

from joulebook.llm import jobs
from joulebook.llm.deobfuscation import deobfuscate_texts
from joulebook.llm.toxicity import fit_toxicity_model
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df_with_extra_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id long, label int"
INSULTS = ["idiot", "stupid", "moron", "scum"]
OBFUSCATED_TEXTS = {
    "1d10t": "idiot",
    "$TUP!D!!": "stupid",
    "the m o r o n, on": "the moron on",
    "s.c.u.m": "scum",
    "stuuuuupid": "stupid",
    "iddiot": "idiot",
    "m 0 r 0 n": "moron",
    "ＳＣＵＭ": "scum",
    "m\u043er\u043en": "moron",
    "id\u200biot": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n) + f" {INSULTS[n % 4]} {INSULTS[n // 4 % 4]}" * (n < 60)
        for n in range(240)
    ]
    labels = [{"doc_id": n, "label": int(n < 60)} for n in range(240)] + [
        {"doc_id": 70},
        {"label": 1},
    ]
    return fit_toxicity_model(
        make_df(spark, documents(texts + EDGE_CASE_TEXTS), DOCUMENTS_SCHEMA),
        make_df(spark, labels * 2, LABELS_SCHEMA),
    )


def transform_and_collect_column(spark, texts, transform, column):
    return [
        row[column]
        for row in collect_rows(
            transform(make_df(spark, documents(texts), DOCUMENTS_SCHEMA)).sort("doc_id")
        )
    ]


def test_restores_obfuscated_text_and_only_normalizes_plain_text(spark, model):
    plain = generate_text(999)
    cases = OBFUSCATED_TEXTS | {
        plain: " ".join(plain.lower().replace(".", "").split()),
        "In 2016 ...": "in 2016",
        None: "",
    }
    restored = transform_and_collect_column(
        spark, cases, lambda docs: deobfuscate_texts(docs, model.restorer), "restored"
    )
    assert restored == list(cases.values())


@pytest.mark.parametrize(
    "seen", ["1d10t", "s.c.u.m", "m 0 r 0 n", "kaaal0", "th3-m*r", "$$"]
)
def test_viterbi_finds_minimum_cost_path(model, seen):
    restorer, candidates = model.restorer, []
    for path in product(*restorer.lattice(seen)):
        text = " ".join("".join(output for output, _, _ in path).split())
        candidates.append(
            (restorer.cost(text) + sum(cost for _, _, cost in path), text)
        )
    assert restorer.decode(seen) == min(candidates)[1]


def test_obfuscated_insults_score_like_plain_insults_even_at_end_of_long_text(
    spark, model
):
    long_text = generate_text(5, 300_000)
    texts = [
        "idiot stupid",
        "1d10t s t u p i d",
        f"{long_text} idiiiot $tupid",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    plain, obfuscated, long_toxic, *non_toxic = transform_and_collect_column(
        spark, texts, model.score, "score"
    )
    assert (
        long_toxic >= plain == obfuscated > 0.5 > max(non_toxic) >= min(non_toxic) > 0
    )


def test_handles_duplicate_rows_and_column_collisions(spark, model):
    scored = collect_rows(
        model.score(
            make_df_with_extra_columns(
                spark, documents(["scum moron"]) * 2, ["score", "label", "a.b"]
            )
        )
    )
    assert scored[0] == scored[1]
    assert scored[0]["score"] > 0.5


def test_job_is_accurate_on_held_out_labels(spark, small_dir):
    scored = {
        row["doc_id"]: row
        for row in collect_rows(jobs.score_toxicity(spark, small_dir))
    }
    assert scored.keys() == {
        row["doc_id"] for row in read_table_rows(small_dir, "documents")
    }
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)
    labeled_rows = [
        label | scored[label["doc_id"]]
        for label in read_table_rows(small_dir, "labels")
    ]
    outcomes = [
        (row["toxic"], row["predicted"]) for row in labeled_rows if row["held_out"]
    ]
    assert (
        outcomes.count((1, 1))
        >= 2 * (outcomes.count((1, 0)) + outcomes.count((0, 1))) + 1
    )


@pytest.mark.parametrize("texts", [[], [None, "one idiot"]])
def test_model_fit_without_labels_returns_constant_low_score(spark, texts):
    docs = make_df(spark, documents(texts), DOCUMENTS_SCHEMA)
    scores = [
        row["score"]
        for row in collect_rows(
            fit_toxicity_model(docs, make_df(spark, [], LABELS_SCHEMA)).score(docs)
        )
    ]
    assert scores == pytest.approx([0.1] * len(texts), abs=0.01)
