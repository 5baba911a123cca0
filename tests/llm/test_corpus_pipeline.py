"""Test the corpus pipeline stages in sequence on synthetic documents."""

from collections import Counter

import corpus_pipeline
from joulebook.operators.staging import stage
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_df_with_extra_columns,
)
from tests.support import make_df, collect_rows

CONFLICTING_COLUMNS = [
    "kept",
    "n_words",
    "fingerprint",
    "size",
    "rate",
    "others",
    "token_ids",
    "a.b",
]


def test_each_stage_applies_its_transformation(spark):
    first = generate_text(1, 4_000)
    second = generate_text(2)
    third = generate_text(3)
    texts = [
        first,
        first + " More.",
        f"Home | News | Shop\n{second}",
        "spam " * 90,
        f"{third}\n{second}",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_df_with_extra_columns(
        spark, documents(texts, source="web", lang="xx"), CONFLICTING_COLUMNS
    )
    results = []
    input_dtypes = docs.dtypes
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(apply_stage(spark, docs, ""))
        results.append(collect_rows(docs))

    filtered, near_deduped, substring_deduped, mixed, encoded = results
    assert {row["doc_id"]: row["text"] for row in filtered} == {
        0: first,
        1: texts[1],
        2: second,
        4: texts[4],
    }
    assert sorted(row["doc_id"] for row in near_deduped) == [0, 2, 4]
    assert {row["doc_id"]: row["text"] for row in substring_deduped} == {
        0: first,
        2: second,
        4: third,
    }
    assert all(
        row in substring_deduped
        and row["n_chars"] == len(row["text"])
        and row["size"] == "size"
        for row in mixed
    )
    assert all(1 <= mixed.count(row) <= 2 for row in substring_deduped)
    assert Counter(row["doc_id"] for row in encoded) == Counter(
        row["doc_id"] for row in mixed
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in encoded)


def test_each_stage_handles_edge_case_and_duplicate_rows(spark):
    docs = make_df_with_extra_columns(
        spark, [*documents(EDGE_CASE_TEXTS) * 2, {"doc_id": None}], CONFLICTING_COLUMNS
    )
    counts = {
        name: apply_stage(spark, docs, "").count()
        for name, apply_stage in corpus_pipeline.STAGES
    }
    assert 23 <= counts.pop("source_mixing") <= 46
    assert counts == {
        "quality_rules": 0,
        "simhash_near_dedup": 10,
        "substring_dedup": 23,
        "bpe_encoding": 23,
    }


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
