"""Support vector regression with an RBF kernel, approximated so that cost is linear in the row count.

The exact method needs the kernel between all pairs of rows. The Nystroem approximation (Williams and Seeger,
2001) restricts the solution to combinations of the kernels of a few hundred landmark rows, while every
row contributes to the loss. Each pass over the table takes a Newton-like step for all candidates at once.
"""

import logging
from collections import ChainMap, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.models.base import LABEL_COL, PREDICTION_COL, Regressor, PersistableModel
from joulebook.models.layout import Layout, get_layout
from joulebook.models.linear import Moments, compute_moments
from joulebook.operators.matrices import as_lists, as_matrix, stage_blocks, sum_blocks
from joulebook.operators.staging import run_concurrently
from joulebook.sources.folders import scratch_scope

logger = logging.getLogger(__name__)

# The hinge of the loss is smoothed symmetrically, over a width of epsilon clipped to these bounds.
_SMOOTHING = (1e-6, 0.1)
_MAX_PASSES = 40
_POOL_PER_LANDMARK = 4
# Stop iterating once a step's expected improvement is below this fraction of the objective.
_TOLERANCE = 3e-3


@dataclass(eq=False)
class RBFKernel:
    """Computes the similarity ``exp(-gamma * squared distance)`` to each landmark."""

    landmarks: np.ndarray
    gamma: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        exponents = (
            np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))]) @ self._factors
        )
        return np.exp(exponents.clip(-60, 0, out=exponents), out=exponents)

    @cached_property
    def _factors(self) -> np.ndarray:
        """The matrix that maps ``[row, squared norm, 1]`` to the kernel exponents in a single product."""
        squared_norms = (self.landmarks**2).sum(axis=1)
        return -self.gamma * np.vstack(
            [-2 * self.landmarks.T, np.ones(len(squared_norms)), squared_norms]
        )


@dataclass(eq=False)
class KernelModel(PersistableModel):
    """Predicts an intercept plus a weighted sum of the kernel similarities to the landmarks."""

    kernel: RBFKernel
    weights: np.ndarray
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = _with_predictions(dataset, [self])
        return scored_df.withColumn(PREDICTION_COL, F.col("predictions")[0]).drop(
            "predictions"
        )


@dataclass(eq=False)
class KernelSVR(Regressor):
    """Minimizes ``cost`` times the ``epsilon``-insensitive loss plus half the squared norm.

    ``gamma`` is a number, 'auto' for ``1 / n_features``, or 'scale' for ``1 / n_features`` divided
    by the variance of all feature values.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    gamma: float | str = "scale"
    n_landmarks: int = 512
    seed: int = 42

    @classmethod
    def try_candidates(
        cls, candidates: Sequence[Self], train: DataFrame, rows: DataFrame
    ) -> DataFrame:
        return _with_predictions(rows, cls.fit_all(candidates, train))

    @classmethod
    def fit_all(cls, candidates: Sequence[Self], train: DataFrame) -> list[KernelModel]:
        """Fit all candidates. Those with the same kernel share every pass over the data."""
        labeled_df = train.select("features", LABEL_COL)
        moments = compute_moments(train)
        candidates_by_kernel = defaultdict(list)
        for candidate in candidates:
            candidates_by_kernel[
                candidate._gamma(moments), candidate.n_landmarks, candidate.seed
            ].append(candidate)
        landmarks = {
            sample_params: _select_landmarks(labeled_df, *sample_params)
            for sample_params in {key[1:] for key in candidates_by_kernel}
        }
        with scratch_scope(train.sparkSession):
            blocks = stage_blocks(
                labeled_df,
                lambda batch: np.column_stack(
                    [as_matrix(batch["features"]), batch[LABEL_COL]]
                ),
            )
            fit_tasks = [
                partial(
                    _fit_candidates,
                    blocks,
                    get_layout(labeled_df),
                    group,
                    RBFKernel(landmarks[key[1:]], key[0]),
                )
                for key, group in candidates_by_kernel.items()
            ]
            models = ChainMap(*run_concurrently(train.sparkSession, fit_tasks))
        return [models[candidate] for candidate in candidates]

    def _gamma(self, moments: Moments) -> float:
        if self.gamma == "auto":
            return 1 / len(moments.mean_x)
        if self.gamma == "scale":
            variance = np.diag(moments.xx).mean() / moments.n + moments.mean_x.var()
            return float(1 / (len(moments.mean_x) * variance)) if variance > 0 else 1.0
        return float(self.gamma)

    def _fit(self, dataset: DataFrame) -> KernelModel:
        return self.fit_all([self], dataset)[0]


def _select_landmarks(df: DataFrame, n_landmarks: int, seed: int) -> np.ndarray:
    """Select the distinct rows with the smallest hashes. Shuffle all rows only if the pool is mostly duplicates."""
    features_df = df.select("features")
    row_hash = F.xxhash64(F.lit(seed), "features")
    for pool_df in (
        features_df.orderBy(row_hash).limit(_POOL_PER_LANDMARK * n_landmarks),
        features_df,
    ):
        if (
            len(
                sample := pool_df.distinct()
                .orderBy(row_hash)
                .limit(n_landmarks)
                .toArrow()
            )
            == n_landmarks
        ):
            break
    return get_layout(df).expand(sample["features"])


def _fit_candidates(
    blocks: DataFrame,
    layout: Layout,
    candidates: Sequence[KernelSVR],
    kernel: RBFKernel,
) -> dict[KernelSVR, KernelModel]:
    """Fit candidates iteratively, starting from the squared-loss solution. Arrays have one column per candidate."""
    cost, epsilon = np.array([(c.cost, c.epsilon) for c in candidates], np.float64).T
    n_landmarks = len(kernel.landmarks)

    moments = Moments(
        sum_blocks(
            blocks, partial(_gram_matrix, layout, kernel), (n_landmarks + 2,) * 2
        )
    )
    basis, spectrum = _orthogonal_basis(kernel, moments)
    penalty_mask = np.append(np.ones(len(spectrum) - 1), 0)[:, None]

    def evaluate(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the objective, its gradient and the mean curvature of the loss."""
        block_loss_fn = partial(_loss_sums, layout, kernel, basis @ coefs, epsilon)
        totals = sum_blocks(blocks, block_loss_fn, (n_landmarks + 3, len(cost)))
        objective = cost * totals[-2] + (penalty_mask * coefs**2).sum(axis=0) / 2
        gradient = cost * (basis.T @ totals[:-2]) + penalty_mask * coefs
        return objective, gradient, np.maximum(totals[-1] / moments.n, 0.1)

    projected_labels = np.append(
        basis[:-1, :-1].T @ moments.xy, moments.n * moments.mean_y
    )[:, None]
    coefs, damping = cost * projected_labels / (
        cost * spectrum + penalty_mask
    ), np.ones(len(cost))
    current = evaluate(coefs)
    for _ in range(_MAX_PASSES):
        objective, gradient, curvature = current
        step = gradient / (damping * cost * curvature * spectrum + penalty_mask)
        if np.all((step * gradient).sum(axis=0) <= _TOLERANCE * objective):
            break
        trial = evaluate(coefs - step)
        improved = trial[0] < objective
        coefs, damping = coefs - improved * step, np.where(
            improved, damping, 2 * damping
        )
        current = [
            np.where(improved, new, old)
            for new, old in zip(trial, current, strict=True)
        ]
    else:
        logger.warning(
            "The kernel model had not converged after %d passes", _MAX_PASSES
        )

    solutions = zip(candidates, (basis @ coefs).T, strict=True)
    return {
        candidate: KernelModel(kernel, weights[:-1], float(weights[-1]))
        for candidate, weights in solutions
    }


def _orthogonal_basis(
    kernel: RBFKernel, moments: Moments
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-norm basis functions that are uncorrelated over the rows, and their sums of squares.

    In this basis a Newton step needs no linear solve. Each column holds weights for the landmarks
    and for the intercept; the last column is the intercept itself.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(kernel.landmarks))
    above_cutoff = eigenvalues > 1e-7 * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    spectrum, rotation = np.linalg.eigh(whitening.T @ moments.xx @ whitening)
    components = whitening @ rotation
    basis = np.block(
        [
            [components, np.zeros((len(eigenvalues), 1))],
            [-moments.mean_x @ components, 1],
        ]
    )
    return basis, np.append(spectrum.clip(0), moments.n)[:, None]


def _gram_matrix(layout: Layout, kernel: RBFKernel, block: np.ndarray) -> np.ndarray:
    columns = np.column_stack(
        [kernel(layout.unpack(block[:, :-1])), np.ones(len(block)), block[:, -1]]
    )
    return columns.T @ columns


def _loss_sums(
    layout: Layout,
    kernel: RBFKernel,
    lines: np.ndarray,
    epsilon: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Return the stacked loss gradient, loss and curvature, summed over a block of features and labels."""
    similarities = kernel(layout.unpack(block[:, :-1]))
    errors = similarities @ lines[:-1] + lines[-1] - block[:, -1:]
    smoothing_width = epsilon.clip(*_SMOOTHING)
    excess = np.maximum(np.abs(errors) - (epsilon - smoothing_width / 2), 0)
    slope = np.minimum(excess / smoothing_width, 1)
    loss = slope * (excess - slope * smoothing_width / 2)
    curvature = ((slope > 0) & (slope < 1)) / smoothing_width
    gradients = np.sign(errors) * slope
    return np.vstack(
        [
            similarities.T @ gradients,
            gradients.sum(axis=0),
            loss.sum(axis=0),
            curvature.sum(axis=0),
        ]
    )


def _with_predictions(df: DataFrame, models: Sequence[KernelModel]) -> DataFrame:
    layout = get_layout(df)
    model_params = [(model.kernel, model.weights, model.intercept) for model in models]

    @F.arrow_udf("array<double>")
    def predict(features: pa.Array) -> pa.Array:
        x = layout.expand(features)
        similarities = {
            kernel: kernel(x) for kernel in {kernel for kernel, _, _ in model_params}
        }
        predictions = [
            similarities[kernel] @ weights + intercept
            for kernel, weights, intercept in model_params
        ]
        return as_lists(np.column_stack(predictions).round(9))

    return df.withColumn("predictions", predict("features"))
