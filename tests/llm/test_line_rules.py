"""Test the quality rules against a reference implementation and on hand-written synthetic lines."""

import re
from collections import Counter

from joulebook.llm import jobs
from joulebook.llm.line_rules import LINE_RULES, LineRules, apply_line_rules
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    make_df_with_extra_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, collect_rows, read_table_rows


def reference_metrics(row):
    words = split_words(row["text"])
    text = row["text"] or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def run_line_rules(spark, texts, rules=LineRules()):
    return collect_rows(
        apply_line_rules(
            make_df(spark, documents(texts), DOCUMENTS_SCHEMA), rules
        ).sort("doc_id")
    )


def test_job_matches_reference_metrics(spark, corpus, corpus_dir):
    expected = [reference_metrics(row) for row in corpus]
    assert_same_rows(
        jobs.check_line_quality(spark, corpus_dir).select(*expected[0]), expected
    )


def test_filter_results_agree_with_quality_labels(spark, small_dir):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.check_line_quality(spark, small_dir))
    }
    confusion_matrix = Counter(
        (label["quality"], results_by_id[label["doc_id"]]["kept"])
        for label in read_table_rows(small_dir, "labels")
        if not results_by_id[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False] > 0
    assert not any(row["kept"] for row in results_by_id.values() if row["base_failed"])


def test_failing_lines_are_removed_and_counted_by_rule(spark):
    body = generate_text(1)
    cases = {
        "Home | News | About our team | Contact.": "navigation",
        "» Read more": "navigation",
        "This site uses cookies.": "boilerplate",
        body.split("\n")[0]: "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "win$$$ big### today.": "punctuation",
        'She asked: "Is 5% of $20 enough?"': None,
        "Write to us. someone@example.com": None,
        "这是一个句子。": None,
        "": None,
    }
    for (line, rule), row in zip(
        cases.items(),
        run_line_rules(spark, [f"{body}\n{line}" for line in cases]),
        strict=True,
    ):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == (
            [rule] if rule else []
        ), line
        assert row["clean_text"] == (body if rule else f"{body}\n{line}")
        assert row["kept"]


def test_rejects_document_when_removed_fraction_exceeds_limit(spark):
    body = generate_text(2)
    n_chars = sum(map(len, split_words(body)))
    at_limit, above_limit = run_line_rules(
        spark, [f"{body}\n{'x' * n_chars}", f"{body}\n{'x' * (n_chars + 1)}"]
    )
    assert (
        at_limit["lost_share"],
        at_limit["kept"],
        above_limit["kept"],
        above_limit["base_failed"],
    ) == (0.5, True, False, False)


def test_supports_empty_word_lists(spark):
    (row,) = run_line_rules(
        spark,
        ["All rights reserved.\nHome."],
        LineRules(navigation_labels=(), boilerplate_phrases=()),
    )
    assert row["lost_share"] == 0


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(spark):
    rows = documents([generate_text(3, 400_000), "ab cd ef " * 30, None]) * 2
    result_df = apply_line_rules(
        make_df_with_extra_columns(spark, rows, ["KEPT", "n_words", "c0", "a.b"])
    )
    expected = [
        reference_metrics(row) | {"c0": "c0", "kept": row["doc_id"] == 0}
        for row in rows
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert run_line_rules(spark, []) == []
    assert [
        (row["kept"], row["clean_text"]) for row in run_line_rules(spark, [None, ""])
    ] == [(False, "")] * 2
