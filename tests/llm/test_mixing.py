"""Tests for source mixing against a reference that iteratively redistributes excess budget."""

import math
from collections import Counter

import pytest

from joulebook.llm import jobs
from joulebook.llm.mixing import MixSettings, mix_sources
from tests.llm.samples import DOCUMENTS_SCHEMA, make_df_with_extra_columns, split_words
from tests.support import assert_same_rows, make_df, collect_rows


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        share = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: capped.get(source, share * weights[source]) for source in sizes
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in sizes
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def source_sizes(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.get("source")] += len(split_words(row["text"]))
    return sizes


def make_skewed_rows(n_rows):
    sources = ["hot", "hot", "hot", "Zeta", "é", None, "", "b"]
    return [
        {"doc_id": n, "text": "w " * (5 + n % 7), "source": sources[n % len(sources)]}
        for n in range(n_rows)
    ]


def test_job_reports_every_document_with_its_target(spark, corpus, corpus_dir):
    sizes = source_sizes(corpus)
    targets = reference_targets(sizes)
    result = jobs.mix_to_weights(spark, corpus_dir)
    expected = [
        {
            "doc_id": row["doc_id"],
            "size": len(split_words(row["text"])),
            "source_size": sizes[row.get("source")],
            "target": targets[row.get("source")],
        }
        for row in corpus
    ]
    assert_same_rows(result.select(*expected[0]), expected)
    for row in collect_rows(result):
        rate = row["target"] / row["source_size"]
        assert math.floor(rate) <= row["n_copies"] <= math.ceil(rate) <= 2
        assert row["taken"] == row["size"] * row["n_copies"]


def test_job_reports_duplicate_and_null_id_rows_individually(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": "a b c", "source": "web"}
        for doc_id in (7, 7, 7, None, None, None)
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sampled_sizes = [
        row["taken"] for row in collect_rows(jobs.mix_to_weights(spark, str(tmp_path)))
    ]
    assert len(sampled_sizes) == len(rows) and set(sampled_sizes) <= {3, 6}


def test_sampled_source_sizes_approximate_targets(spark):
    rows = make_skewed_rows(20_000)
    sampled_sizes = source_sizes(
        collect_rows(mix_sources(make_df(spark, rows, DOCUMENTS_SCHEMA)))
    )
    assert sampled_sizes == pytest.approx(
        reference_targets(source_sizes(rows)), rel=0.03
    )


def test_mix_is_independent_of_partitioning_and_query_plan(spark, request):
    docs = make_df(spark, make_skewed_rows(1_000), DOCUMENTS_SCHEMA)
    baseline = collect_rows(mix_sources(docs))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(mix_sources(docs.repartition(5)), baseline)


def test_handles_named_weights_edge_case_rows_and_column_collisions(spark):
    texts = {"a": "w " * 300_000, None: "x y", "empty": None, "unlisted": "z"}
    rows = [
        {"doc_id": None, "text": text, "source": source}
        for source, text in texts.items()
    ] * 2
    docs = make_df_with_extra_columns(
        spark, rows, ["size", "Rate", "target", "copy_no", "n_copies", "weight", "a.b"]
    )
    mixed = collect_rows(
        mix_sources(
            docs,
            MixSettings({"a": 1, None: 1, "empty": 1}, budget_share=9, max_repeats=3),
        )
    )
    assert Counter((row["source"], row["copy_no"]) for row in mixed) == {
        (source, copy_no): 2 for source in ("a", None) for copy_no in (1, 2, 3)
    }
    assert {(row["weight"], row["a.b"]) for row in mixed} == {("weight", "a.b")}


def test_empty_input(spark):
    assert collect_rows(mix_sources(make_df(spark, [], DOCUMENTS_SCHEMA))) == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixSettings(weights=(1, -1))
