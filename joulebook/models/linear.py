"""Linear models fitted from the Gram matrix (cross-products) of the features.

One pass over the training data produces a matrix whose size depends only on the number of features.
Any squared-loss model, with any penalty, can be solved from that matrix, so a full hyperparameter
search takes a single pass. Only Huber regression rescans the data, to reweight the rows.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.functions.sql import array_of, literal
from joulebook.models.base import LABEL_COL, PREDICTION_COL, Regressor, PersistableModel
from joulebook.models.layout import Layout, get_layout
from joulebook.operators.matrices import as_lists, as_matrix, sum_batches
from joulebook.operators.reshape import derive_columns


@dataclass(eq=False)
class LinearModel(PersistableModel):
    """A linear model with an intercept and one weight per feature, evaluated as a SQL expression."""

    weights: np.ndarray
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = get_layout(dataset)
        n_numeric = layout.n_numbers
        terms = [
            f"{literal(w)} * features[{i}]"
            for i, w in enumerate(self.weights[:n_numeric])
        ]
        weight_lookup = array_of([0.0, *self.weights[n_numeric:]])
        terms += [
            f"{weight_lookup}[int(features[{i}]) + 1]"
            for i in range(n_numeric, len(layout.inputs))
        ]
        return derive_columns(
            dataset, {PREDICTION_COL: " + ".join([literal(self.intercept), *terms])}
        )

    def importances(self, layout: Layout) -> np.ndarray:
        """Return the absolute weight of each feature."""
        return np.abs(self.weights)


@dataclass(eq=False)
class BayesianModel(LinearModel):
    """A linear model with its estimated noise and weight precisions."""

    noise_precision: float
    weight_precision: float


class Moments:
    """Centred sums of squares and cross-products, derived from the Gram matrix of [features, 1, label]."""

    def __init__(self, gram: np.ndarray):
        self.n = gram[-2, -2]
        if not self.n:
            raise ValueError("There are no rows to train on")
        means = gram[-2] / self.n
        centred = gram - self.n * np.outer(means, means)
        self.mean_x, self.mean_y = means[:-2], means[-1]
        self.xx = centred[:-2, :-2]
        self.xy = centred[:-2, -1]
        self.yy = centred[-1, -1]
        self.varying = np.diag(self.xx) > 1e-12 * np.diag(gram)[:-2]

    def intercept(self, weights: np.ndarray) -> float:
        """Return the unpenalised intercept for the given weights."""
        return float(self.mean_y - self.mean_x @ weights)

    def ridge(self, penalty: float) -> np.ndarray:
        """Return the weights that minimise the sum of squared errors plus ``penalty`` times their squared L2 norm.

        With no penalty and collinear features, the solution is not unique; the minimum-norm solution
        of the scaled system is used.
        """
        system = self.xx + penalty * np.eye(len(self.xx))
        scale = self.unit_scale(system)
        scaled_system = system * np.outer(scale, scale)
        return scale * (
            np.linalg.pinv(scaled_system, rcond=1e-12, hermitian=True)
            @ (scale * self.xy)
        )

    def unit_scale(self, system: np.ndarray) -> np.ndarray:
        """Return scale factors that give the system a unit diagonal, with 0 for constant features."""
        return self.varying / np.sqrt(np.where(self.varying, np.diag(system), 1))


def compute_moments(train_df: DataFrame) -> Moments:
    """Compute the moments of the features and label in a single pass."""
    layout = get_layout(train_df)

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        return layout.cross_products(
            batch["features"], np.column_stack([np.ones(len(batch)), batch[LABEL_COL]])
        )

    shape = (len(layout.names) + 2,) * 2
    return Moments(
        sum_batches(train_df.select("features", LABEL_COL), compute_gram, shape)
    )


class SquaredLossRegressor(Regressor):
    """Base class for linear regressors that can be fitted from the training moments alone."""

    @abstractmethod
    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model from precomputed moments."""

    @classmethod
    def try_candidates(
        cls, candidates: Sequence[Self], train_df: DataFrame, eval_df: DataFrame
    ) -> DataFrame:
        """Fit all candidates and predict in one matrix product; the equivalent SQL is too large for JVM codegen."""
        models = cls.fit_all(candidates, train_df)
        n_numeric = get_layout(eval_df).n_numbers
        numeric_weights, category_weights = np.split(
            np.column_stack([model.weights for model in models]), [n_numeric]
        )
        weight_lookup = np.vstack([np.zeros(len(models)), category_weights])
        intercepts = [model.intercept for model in models]

        @F.arrow_udf("array<double>")
        def predict(features: pa.Array) -> pa.Array:
            numeric_values, category_indices = np.hsplit(
                as_matrix(features), [n_numeric]
            )
            return as_lists(
                intercepts
                + numeric_values @ numeric_weights
                + weight_lookup[category_indices.astype(int) + 1].sum(axis=1)
            )

        return eval_df.withColumn("predictions", predict("features"))

    @classmethod
    def fit_all(
        cls, candidates: Sequence[Self], train_df: DataFrame
    ) -> list[LinearModel]:
        moments = compute_moments(train_df)
        return [candidate.solve(moments) for candidate in candidates]

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return self.solve(compute_moments(dataset))


@dataclass(eq=False)
class Ridge(SquaredLossRegressor):
    """Minimises the sum of squared errors plus ``alpha`` times the squared L2 norm of the weights.

    An ``alpha`` of 0 gives ordinary least squares.
    """

    alpha: float = 1.0

    def solve(self, moments: Moments) -> LinearModel:
        weights = moments.ridge(self.alpha)
        return LinearModel(weights, moments.intercept(weights))


@dataclass(eq=False)
class ElasticNet(SquaredLossRegressor):
    """Minimises half the mean squared error plus a combined L1 and L2 penalty.

    An ``l1_ratio`` of 1 gives the lasso. The solver is accelerated proximal gradient descent with
    adaptive restarts (O'Donoghue and Candes, 2015).
    """

    alpha: float = 0.1
    l1_ratio: float = 0.5
    max_steps: int = 200_000

    def solve(self, moments: Moments) -> LinearModel:
        l2_penalty = self.alpha * (1 - self.l1_ratio) * np.eye(len(moments.xx))
        system = moments.xx / moments.n + l2_penalty
        scale = moments.unit_scale(system)
        system = system * np.outer(scale, scale)
        target = scale * moments.xy / moments.n
        step_size = 1 / max(np.linalg.eigvalsh(system)[-1], 1)
        shrinkage = step_size * self.alpha * self.l1_ratio * scale

        weights = lookahead = np.zeros(len(scale))
        momentum_steps = 0
        for _ in range(self.max_steps):
            gradient_update = lookahead - step_size * (system @ lookahead - target)
            next_weights = gradient_update - np.clip(
                gradient_update, -shrinkage, shrinkage
            )
            prox_gradient = lookahead - next_weights
            delta = next_weights - weights
            weights = next_weights
            if prox_gradient @ prox_gradient < 1e-22:
                break
            momentum_steps = 0 if prox_gradient @ delta > 0 else momentum_steps + 1
            lookahead = weights + momentum_steps / (momentum_steps + 3) * delta
        return LinearModel(scale * weights, moments.intercept(scale * weights))


@dataclass(eq=False)
class BayesianRidge(SquaredLossRegressor):
    """Ridge regression that estimates its penalty by maximising the marginal likelihood (MacKay, 1992)."""

    prior: float = 1e-6
    max_steps: int = 300

    def solve(self, moments: Moments) -> BayesianModel:
        eigvals, eigvecs = np.linalg.eigh(moments.xx)
        is_nonzero = eigvals > 1e-13 * eigvals[-1]
        eigvals = eigvals[is_nonzero]
        eigvecs = eigvecs[:, is_nonzero]
        target = eigvecs.T @ moments.xy
        prior_offset = 2 * self.prior
        noise_precision = moments.n / max(moments.yy, 1e-12)
        weight_precision = 1.0
        for _ in range(self.max_steps):
            rotated_weights = target / (eigvals + weight_precision / noise_precision)
            sse = max(
                moments.yy - rotated_weights @ (2 * target - eigvals * rotated_weights),
                0,
            )
            effective_dof = np.sum(
                noise_precision
                * eigvals
                / (weight_precision + noise_precision * eigvals)
            )
            weight_precision = (effective_dof + prior_offset) / (
                rotated_weights @ rotated_weights + prior_offset
            )
            noise_precision = (moments.n - effective_dof + prior_offset) / (
                sse + prior_offset
            )
        weights = eigvecs @ (target / (eigvals + weight_precision / noise_precision))
        return BayesianModel(
            weights,
            moments.intercept(weights),
            float(noise_precision),
            float(weight_precision),
        )


@dataclass(eq=False)
class Huber(Regressor):
    """Robust linear regression whose loss is linear for residuals above ``epsilon`` times an estimated scale.

    Uses iteratively reweighted least squares. The first pass is unweighted. Each later pass reweights the
    rows by their residuals, solves the weighted ridge problem and updates the scale, until the loss converges.
    """

    epsilon: float = 1.35
    alpha: float = 1e-4
    max_passes: int = 200
    tolerance: float = 1e-6

    def _fit(self, dataset: DataFrame) -> LinearModel:
        train_df = dataset.select("features", LABEL_COL)
        moments = compute_moments(dataset)
        model = Ridge(self.alpha).solve(moments)
        variance = (moments.yy - model.weights @ moments.xy) / moments.n / 2
        loss = np.inf
        for _ in range(self.max_passes):
            scale = np.sqrt(max(variance, 1e-12))
            gram, (n, n_outliers, inlier_sse, outlier_abs_error) = (
                _reweighted_cross_products(train_df, model, self.epsilon * scale)
            )
            previous_loss = loss
            adjusted_n = n - self.epsilon**2 * n_outliers
            loss = (
                scale * adjusted_n
                + inlier_sse / scale
                + 2 * self.epsilon * outlier_abs_error
            )
            model = Ridge(self.alpha * scale).solve(Moments(gram))
            if abs(previous_loss - loss) <= self.tolerance * loss:
                break
            if adjusted_n > 0.2 * n:
                variance = inlier_sse / adjusted_n
            else:
                variance = (inlier_sse + (self.epsilon * scale) ** 2 * n_outliers) / n
        return model


def _design_matrix(batch: pa.RecordBatch, layout: Layout) -> np.ndarray:
    return np.column_stack(
        [layout.expand(batch["features"]), np.ones(len(batch)), batch[LABEL_COL]]
    )


def _reweighted_cross_products(
    df: DataFrame, model: LinearModel, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix, downweighting outliers whose absolute residual exceeds ``threshold``.

    Also returns the row count, outlier count, inlier sum of squared errors and outlier sum of absolute errors.
    """
    layout = get_layout(df)
    residual_coefs = np.append(model.weights, [model.intercept, -1])

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _design_matrix(batch, layout)
        abs_errors = np.abs(matrix @ residual_coefs)
        is_outlier = abs_errors > threshold
        matrix[is_outlier] *= np.sqrt(threshold / abs_errors[is_outlier])[:, None]
        stats = [
            len(is_outlier),
            is_outlier.sum(),
            abs_errors[~is_outlier] @ abs_errors[~is_outlier],
            abs_errors[is_outlier].sum(),
        ]
        return np.append(matrix.T @ matrix, stats)

    total = sum_batches(df, summarize_batch, (len(residual_coefs) ** 2 + 4,))
    return total[:-4].reshape(len(residual_coefs), -1), total[-4:]
