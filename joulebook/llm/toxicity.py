"""Toxicity scoring on deobfuscated text.

The score comes from a logistic regression over features of the restored text. A feature is the first,
second or third occurrence of a term, which is a whole word or a word prefix. Weights are non-negative,
so adding benign text cannot lower the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.llm.batches import (
    with_arrow_columns,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    expand_ranges,
    text_or_empty,
)
from joulebook.llm.deobfuscation import NoisyChannel, Restorer
from joulebook.llm.labels import clean_labels, sigmoid
from joulebook.llm.words import Pieces, split_words
from joulebook.operators.staging import stage

STEM_LENGTHS = (4, 5, 7)
MAX_OCCURRENCES = 3
_MAX_SWEEPS = 200


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    The language model is fitted on all texts. The weights are fitted on at most ``max_examples`` labelled
    rows, sampled by a hash of their ids. Up to ``max_cues`` features are selected from those whose
    association with the label reaches ``min_evidence`` (a G-test statistic).
    """

    channel: NoisyChannel = NoisyChannel()
    max_examples: int = 10_000
    max_cues: int = 1_000
    min_evidence: float = 10.0
    sparsity: float = 0.05
    shrinkage: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A text restorer and classifier. ``weights`` has one row per term, with the log odds each occurrence adds to ``bias``."""

    restorer: Restorer
    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that ``text`` as a whole is toxic.

        It depends only on the text. Null and empty texts get the minimum score, that of a text with no features.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features, occurrence_idx = _extract_features(
                self.restorer.restore(texts), self.terms
            )
            return [
                sigmoid(
                    self.bias
                    + np.bincount(
                        features.rows,
                        self.weights[features.codes, occurrence_idx],
                        len(texts),
                    )
                )
            ]

        return with_arrow_columns(docs, [text_or_empty()], score_batch, "score double")


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``docs`` and ``labels``, which has ``doc_id`` and ``label`` (1 for toxic, 0 for non-toxic).

    Other label values are ignored, and labelled texts are deduplicated. Unless both classes are present,
    no features are selected and every text scores the smoothed fraction of toxic examples.
    """
    restorer = Restorer.fit(docs, settings.channel)
    examples = _build_training_examples(docs, labels, restorer, settings.max_examples)
    features = _select_features(examples, settings)
    terms = pa.array(dict.fromkeys(term for term, _ in features), pa.string())
    # The extra row handles out-of-vocabulary terms.
    feature_lookup = np.full((len(terms) + 1, MAX_OCCURRENCES), -1, np.int32)
    for feature_id, (term, occurrence_idx) in enumerate(features):
        feature_lookup[terms.index(term).as_py(), occurrence_idx] = feature_id

    def encode_features(
        term_lists: pa.Array, occurrence_lists: pa.Array
    ) -> list[pa.Array]:
        term_ids = (
            pc.index_in(term_lists.flatten(), terms).fill_null(len(terms)).to_numpy()
        )
        ids = feature_lookup[term_ids, occurrence_lists.flatten().to_numpy()]
        return [
            to_list_array(
                ids[ids >= 0],
                lengths_to_offsets(ids >= 0)[
                    lengths_to_offsets(term_lists.value_lengths().to_numpy())
                ],
            )
        ]

    encoded = with_arrow_columns(
        examples, [F.col("term"), F.col("earlier")], encode_features, "cues array<int>"
    )
    table = encoded.select("digest", "label", "cues").toArrow().sort_by("digest")
    weights, bias = _fit_weights(
        table["cues"].combine_chunks(),
        table["label"].to_numpy(),
        len(features),
        settings,
    )
    return ToxicityModel(
        restorer, terms, np.append(weights, 0.0)[feature_lookup[:-1]], bias
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, restorer: Restorer, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled ids, deduplicate their texts and extract features as two parallel arrays."""
    sampled_labels = (
        clean_labels(labels).sort(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    one_per_id = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    deduplicated = (
        one_per_id.drop("doc_id")
        .distinct()
        .withColumn("digest", F.xxhash64("label", "text"))
    )
    # The data is small but CPU-intensive to process, so partition by core count rather than by size.
    repartitioned = deduplicated.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "digest"
    )

    def featurise_batch(texts: pa.Array) -> list[pa.Array]:
        features, occurrence_idx = _extract_features(restorer.restore(texts))
        return [
            to_list_array(values, lengths_to_offsets(features.counts))
            for values in (features.vocabulary.take(features.codes), occurrence_idx)
        ]

    return stage(
        with_arrow_columns(
            repartitioned,
            [F.col("text")],
            featurise_batch,
            "term array<string>, earlier array<byte>",
        ).drop("text")
    )


def _extract_features(
    pieces: Pieces, vocabulary: pa.Array | None = None
) -> tuple[Pieces, np.ndarray]:
    """Return each text's feature terms and their zero-based occurrence indices, limited to ``vocabulary`` if given.

    Whole words have a trailing space to distinguish them from stems.
    """
    words = split_words(pieces.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    stems = [
        pc.if_else(lengths >= n, pc.utf8_slice_codeunits(words.vocabulary, 0, n), None)
        for n in STEM_LENGTHS
    ]
    candidate_terms = pa.concat_arrays(
        [pc.binary_join_element_wise(words.vocabulary, "", " "), *stems]
    )
    vocabulary = (
        candidate_terms.unique().drop_null() if vocabulary is None else vocabulary
    )
    word_term_ids = (
        pc.index_in(candidate_terms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(stems) + 1, -1)
        .T[words.codes]
    )

    n_terms = words.total((word_term_ids >= 0).sum(axis=1))
    matched_idx = np.flatnonzero(n_terms[pieces.codes])
    codes = pieces.codes[matched_idx]
    term_ids = word_term_ids[word_term_ids >= 0][
        expand_ranges(lengths_to_offsets(n_terms)[codes], n_terms[codes])
    ]
    row_term_keys = np.sort(
        np.repeat(pieces.rows[matched_idx], n_terms[codes]) << 32 | term_ids
    )
    run_starts = find_run_starts(row_term_keys)
    term_counts = np.diff(run_starts, append=len(row_term_keys)).clip(
        max=MAX_OCCURRENCES
    )
    rows, term_ids = np.divmod(np.repeat(row_term_keys[run_starts], term_counts), 2**32)
    features = Pieces(
        vocabulary, term_ids, np.bincount(rows, minlength=len(pieces.counts)), rows
    )
    return features, expand_ranges(np.zeros_like(term_counts), term_counts)


def _select_features(
    examples: DataFrame, settings: ToxicitySettings
) -> list[tuple[str, int]]:
    """Select the features significantly associated with the toxic class, in descending order of G statistic."""
    base_rate = examples.select(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    features = examples.select("label", F.inline(F.arrays_zip("term", "earlier")))
    counts = features.groupBy("term", "earlier").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n_texts")
    )
    n_toxic = F.col("toxic")
    n_texts = F.col("n_texts")
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / (n_texts * expected_rate))
        ).otherwise(0.0)
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n_texts - n_toxic, 1 - base_rate),
        )
    )
    significant = counts.where(
        (n_toxic > n_texts * base_rate) & (g_statistic >= settings.min_evidence)
    )
    return (
        significant.sort(g_statistic.desc(), "term", "earlier")
        .limit(settings.max_cues)
        .select("term", "earlier")
        .collect()
    )


def _fit_weights(
    features: pa.ListArray,
    labels: np.ndarray,
    n_features: int,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by coordinate descent."""
    feature_ids = features.flatten().to_numpy()
    sorted_rows = pc.list_parent_indices(features).to_numpy()[
        np.argsort(feature_ids, kind="stable")
    ]
    rows_by_feature = np.split(
        sorted_rows, lengths_to_offsets(np.bincount(feature_ids, minlength=n_features))
    )[1:-1]
    weights = np.zeros(n_features)
    bias = 0.0
    margins = np.zeros(len(labels))
    for _ in range(_MAX_SWEEPS):
        # A pseudo-example with no features and a label of 0.1 keeps the bias finite for any labels.
        probs = sigmoid(bias + np.append(margins, 0.0))
        updates = [
            np.clip((labels.sum() + 0.1 - probs.sum()) / (probs @ (1 - probs)), -1, 1)
        ]
        bias += updates[0]
        for feature_id, rows in enumerate(rows_by_feature):
            probs = sigmoid(bias + margins[rows])
            gradient = (
                (labels[rows] - probs).sum()
                - settings.sparsity
                - settings.shrinkage * weights[feature_id]
            )
            step = max(
                min(gradient / (probs @ (1 - probs) + settings.shrinkage), 1),
                -1,
                -weights[feature_id],
            )
            weights[feature_id] += step
            margins[rows] += step
            updates.append(step)
        if np.abs(updates).max() < 1e-2:
            break
    return weights, float(bias)
