"""Test quadratic discriminant analysis (QDA) against the textbook formula and held-out labels."""

import numpy as np
import pytest

from joulebook.llm import jobs
from joulebook.llm.discriminant import (
    STATISTICS,
    Shrinkage,
    fit_quality_model,
    with_text_statistics,
)
from joulebook.llm.tables import CORPUS_SCHEMAS
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    make_df_with_extra_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id long, label int"


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(
    spark, corpus, tiny_dir
):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(tiny_dir, "labels")
    }
    labels = make_df(
        spark,
        [{"doc_id": doc_id, "label": label} for doc_id, label in labels_by_id.items()],
        LABELS_SCHEMA,
    )
    features_df = with_text_statistics(make_df(spark, corpus, DOCUMENTS_SCHEMA))
    rows = collect_rows(
        fit_quality_model(features_df, labels, Shrinkage(0.25, 0.5, 0.05)).score(
            features_df
        )
    )

    feature_matrix = np.array([row["statistics"] for row in rows])
    samples_by_class = [
        feature_matrix[[labels_by_id.get(row["doc_id"]) == label for row in rows]]
        for label in (0, 1)
    ]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class
    ) / len(labels_by_id)
    log_scores = []
    for samples in samples_by_class:
        blended_cov = 0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_cov
        covariance = (
            0.5 * blended_cov
            + 0.5 * np.diag(np.diag(blended_cov))
            + 0.05 * np.eye(len(STATISTICS))
        )
        deviations = feature_matrix - samples.mean(axis=0)
        squared_mahalanobis = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(covariance), deviations
        )
        log_scores.append(
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + squared_mahalanobis) / 2
        )
    assert [row["score"] for row in rows] == pytest.approx(
        np.exp(log_scores[1] - np.logaddexp(*log_scores)), abs=1e-9
    )


def test_statistics_for_known_text_and_null_text(spark):
    rows = collect_rows(
        with_text_statistics(
            make_df(spark, documents(["Abcd 1é!\nAbcd 1é!", None]), DOCUMENTS_SCHEMA)
        ).sort("doc_id")
    )
    actual = dict(zip(STATISTICS, rows[0]["statistics"], strict=True))
    assert [
        np.expm1(actual.pop(name)) for name in ("words", "word_length", "line_length")
    ] == pytest.approx([4, 3.5, 2])
    expected_word_line_ratios = dict.fromkeys(
        ("short_words", "repeated_words", "repeated_lines"), 0.5
    )
    expected_char_ratios = dict.fromkeys(("capitals", "digits", "exclamations"), 1 / 7)
    ratios = {name: np.sin(value) ** 2 for name, value in actual.items()}
    assert ratios == pytest.approx(
        expected_word_line_ratios
        | expected_char_ratios
        | {"repeated_pairs": 1, "stops": 0, "symbols": 0}
    )
    assert rows[1]["statistics"] == [0] * len(STATISTICS)


def test_job_is_accurate_on_held_out_data_without_label_leakage(
    spark, small_dir, tmp_path
):
    scored = {
        row["doc_id"]: row for row in collect_rows(jobs.score_quality(spark, small_dir))
    }
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored.values())
    labels = [
        label | scored[label["doc_id"]]
        for label in read_table_rows(small_dir, "labels")
    ]
    for quality in (0, 1):
        is_correct = [
            row["predicted"] == quality
            for row in labels
            if row["held_out"] and row["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.9

    flipped_labels = [
        row | {"quality": row["quality"] ^ row["held_out"]} for row in labels
    ]
    make_df(spark, flipped_labels, CORPUS_SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_same_rows(jobs.score_quality(spark, str(tmp_path)), list(scored.values()))


def test_handles_one_example_per_class_long_texts_duplicate_rows_and_conflicting_columns(
    spark,
):
    rows = documents([generate_text(1, 300_000), "SPAM!! " * 99]) * 2
    features_df = with_text_statistics(
        make_df_with_extra_columns(spark, rows, ["statistics", "score", "label", "a.b"])
    )
    labels = make_df(
        spark,
        [{"doc_id": 0, "label": 1}, {"doc_id": 1, "label": 0}, {"doc_id": 1}],
        LABELS_SCHEMA,
    )
    scored = collect_rows(fit_quality_model(features_df, labels).score(features_df))
    assert [(round(row["score"]), row["label"]) for row in scored] == [
        (1, "label"),
        (0, "label"),
    ] * 2


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, texts):
    features_df = with_text_statistics(
        make_df(spark, documents(texts), DOCUMENTS_SCHEMA)
    )
    model = fit_quality_model(
        features_df, make_df(spark, [{"doc_id": 0, "label": 1}], LABELS_SCHEMA)
    )
    assert [
        row["score"] for row in collect_rows(model.score(features_df))
    ] == pytest.approx([2 / 3] * len(texts))
