"""Quality classifier using regularised quadratic discriminant analysis (QDA) on document statistics.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and towards its
diagonal (Friedman, 1989). Good prose has low variance and junk has high variance, so an outlier in any
direction scores low, even if no training example deviated in that direction.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.llm.batches import with_arrow_columns, to_list_array, text_or_empty
from joulebook.llm.labels import clean_labels, sigmoid
from joulebook.llm.words import ByteCounter, split_lines, split_words

# Character classes whose proportions are used as features.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<=>@[\\]^_{|}~",
}
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "short_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
    *CHARACTER_CLASSES,
)
_SHORT_WORD_LENGTH = 3
_GRAM_MATRIX_SIZE = (len(STATISTICS) + 1) ** 2


@dataclass(frozen=True)
class Shrinkage:
    """Covariance shrinkage weights (towards the pooled covariance, then the diagonal) and the variance floor."""

    to_pooled: float = 0.3
    to_diagonal: float = 0.1
    floor: float = 3e-3


@dataclass(frozen=True)
class ClassDensity:
    """A weighted Gaussian density, with the covariance stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_peak: float

    @classmethod
    def of(
        cls, weight: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        """Build a density, factorising the covariance once for reuse during scoring."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(weight) - np.log(factor.diagonal()).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log_peak`` minus half the squared Mahalanobis distance, omitting a constant shared by all classes."""
        return self.log_peak - 0.5 * (
            ((features - self.mean) @ self.inverse_factor.T) ** 2
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class densities for poor and good documents."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that a row is good given its ``statistics``."""

        def compute_scores(statistics: pa.Array) -> list[np.ndarray]:
            features = _to_feature_matrix(statistics)
            return [
                sigmoid(
                    self.good.log_density(features) - self.poor.log_density(features)
                )
            ]

        return with_arrow_columns(
            features_df, [F.col("statistics")], compute_scores, "score double"
        )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace ``statistics``, the features of each full ``text`` in ``STATISTICS`` order.

    Counts and lengths are log-transformed and proportions are arcsine-transformed to stabilise variance.
    A null text is treated as empty, and all its statistics are 0.
    """
    return with_arrow_columns(
        docs, [text_or_empty()], _compute_text_statistics, "statistics array<double>"
    )


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> QualityModel:
    """Fit on all rows of ``features_df`` that join to ``labels`` on ``doc_id`` with a ``label`` of 1 (good) or 0.

    Tasks emit only Gram matrices. Duplicate rows each count. If either class has no examples,
    every row is scored with the smoothed proportion of good examples.
    """
    training_df = features_df.select("doc_id", "statistics").join(
        clean_labels(labels), "doc_id"
    )
    gram_cells = (
        training_df.mapInArrow(_compute_gram_matrices, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    gram = np.bincount(
        gram_cells[0].to_numpy(), gram_cells[1].to_numpy(), 2 * _GRAM_MATRIX_SIZE
    ).reshape(2, len(STATISTICS) + 1, -1)
    counts = gram[:, 0, 0]
    if not counts.all():
        standard_normal = np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
        return QualityModel(
            *(ClassDensity.of(count + 1, *standard_normal) for count in counts)
        )

    means = gram[:, 0, 1:] / counts[:, None]
    scatter_matrices = gram[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
    pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()
    densities = []
    for count, mean, scatter in zip(counts, means, scatter_matrices):
        shrunk_cov = (
            1 - shrinkage.to_pooled
        ) * scatter / count + shrinkage.to_pooled * pooled_cov
        diagonal = np.diag(
            shrinkage.to_diagonal * shrunk_cov.diagonal() + shrinkage.floor
        )
        densities.append(
            ClassDensity.of(
                count + 1, mean, (1 - shrinkage.to_diagonal) * shrunk_cov + diagonal
            )
        )
    return QualityModel(*densities)


def _compute_text_statistics(texts: pa.Array) -> list[pa.Array]:
    words = split_words(texts)
    lines = split_lines(texts)
    counter = ByteCounter(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    line_lengths = pc.utf8_length(lines.vocabulary).to_numpy()[lines.codes]
    n_chars = words.total(word_lengths)
    statistics = {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(n_chars / words.counts.clip(1)),
        "line_length": np.log1p(words.counts / lines.counts),
        "short_words": _arcsine_proportion(
            words.total(word_lengths <= _SHORT_WORD_LENGTH), words.counts
        ),
        "repeated_words": _arcsine_proportion(
            words.total(words.seen_before()), words.counts
        ),
        "repeated_pairs": _arcsine_proportion(
            words.total(words.in_repeated_window(2)), words.counts
        ),
        "repeated_lines": _arcsine_proportion(
            lines.total(line_lengths * lines.seen_before()), lines.total(line_lengths)
        ),
        **{
            name: _arcsine_proportion(counter.among(characters), n_chars)
            for name, characters in CHARACTER_CLASSES.items()
        },
    }
    features = np.column_stack([statistics[name] for name in STATISTICS])
    return [
        to_list_array(features.ravel(), np.arange(len(features) + 1) * len(STATISTICS))
    ]


def _arcsine_proportion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(counts / totals.clip(1)))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's Gram matrix over the features, with a column of ones prepended."""
    gram = np.zeros((2, _GRAM_MATRIX_SIZE))
    for batch in batches:
        design_matrix = np.column_stack(
            [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
        )
        for label in (0, 1):
            class_rows = design_matrix[batch["label"].to_numpy() == label]
            gram[label] += (class_rows.T @ class_rows).ravel()
    yield pa.record_batch({"cell": np.arange(gram.size), "total": gram.ravel()})
