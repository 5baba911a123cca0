"""A small feed-forward network trained with full-batch L-BFGS.

Each pass sums the exact gradient on the executors, shipping the weights instead of moving the data.
The result therefore depends on the data and the seed, not on partitioning or the number of cores.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.functions.sql import literal, quoted
from joulebook.models.base import LABEL_COL, PREDICTION_COL, Regressor, PersistableModel
from joulebook.models.layout import get_layout
from joulebook.models.linear import compute_moments
from joulebook.operators.matrices import as_matrix, stage_blocks, sum_blocks
from joulebook.sources.folders import scratch_scope

_LBFGS_HISTORY_SIZE = 20
# Minimum improvement for early stopping, as a fraction of the label variance.
_TOLERANCE = 1e-4

Layers = list[tuple[np.ndarray, np.ndarray]]


class _PassResult(NamedTuple):
    """The loss, gradient and validation error from one pass over the data with the given weights."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    held_back_error: float


@dataclass(eq=False)
class NetworkModel(PersistableModel):
    """A network with ReLU hidden layers and one linear output, stored as a flat weight vector."""

    widths: Sequence[int]
    weights: np.ndarray

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = get_layout(dataset)
        layers = _unpack_layers(self.weights, self.widths)

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            # Round because matrix products may differ in the last bits between identical rows of a batch.
            return pa.array(
                _forward_pass(layers, layout.expand(features))[-1].ravel().round(9)
            )

        return dataset.withColumn(PREDICTION_COL, predict("features"))


@dataclass(eq=False)
class NeuralNetwork(Regressor):
    """Trains a network on squared error, with early stopping on a validation split."""

    hidden: Sequence[int] = (128, 64)
    alpha: float = 1e-3
    max_passes: int = 1_000
    held_back: float = 0.1
    patience: int = 10
    seed: int = 42
    id_column: str = "report_id"

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        with scratch_scope(dataset.sparkSession):
            return self._train(dataset)

    def _train(self, dataset: DataFrame) -> NetworkModel:
        layout = get_layout(dataset)
        moments = compute_moments(dataset)
        widths = [len(moments.mean_x), *self.hidden, 1]
        center = moments.mean_x
        # Robust scaling leaves long tails, so optimise on inputs that are centred and scaled to at most unit variance.
        scale = 1 / np.sqrt(np.maximum(np.diag(moments.xx) / moments.n, 1))
        bucket_expr = (
            f"pmod(xxhash64('network', {self.seed}, {quoted(self.id_column)}), 10000)"
        )
        split_df = dataset.selectExpr(
            "features",
            LABEL_COL,
            f"{bucket_expr} < 10000 * {literal(self.held_back)} AS held_back",
        )

        def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
            return np.column_stack(
                [
                    as_matrix(batch["features"]),
                    batch[LABEL_COL],
                    batch["held_back"].to_numpy(False),
                ]
            )

        blocks = stage_blocks(split_df, batch_to_matrix)

        def evaluate(weights: np.ndarray) -> _PassResult:
            def compute_block_sums(block: np.ndarray) -> np.ndarray:
                x = layout.unpack(block[:, :-2])
                x -= center
                x *= scale
                return _gradient_and_loss_sums(
                    weights, widths, x, block[:, -2], block[:, -1] > 0
                )

            totals = sum_blocks(blocks, compute_block_sums, (len(weights) + 4,))
            counts = totals[-4:-2]
            errors = totals[-2:]
            l2_weights = weights.copy()
            for _, biases in _unpack_layers(l2_weights, widths):
                biases[:] = 0
            n_train = max(counts[0], 1)
            eval_split = int(counts[1] > 0)
            loss = (errors[0] + self.alpha * l2_weights @ l2_weights) / (2 * n_train)
            gradient = (totals[:-4] + self.alpha * l2_weights) / n_train
            return _PassResult(
                weights, loss, gradient, errors[eval_split] / counts[eval_split]
            )

        initial_weights = np.zeros(sum((a + 1) * b for a, b in pairwise(widths)))
        rng = np.random.default_rng(self.seed)
        for matrix, _ in _unpack_layers(initial_weights, widths):
            matrix[:] = rng.uniform(-1, 1, matrix.shape) / math.sqrt(sum(matrix.shape))
        initial_weights[-1] = moments.mean_y

        best_weights = self._minimise(
            evaluate, initial_weights, _TOLERANCE * moments.yy / moments.n
        )
        first_matrix, first_biases = _unpack_layers(best_weights, widths)[0]
        first_matrix *= scale[:, None]
        first_biases -= center @ first_matrix
        return NetworkModel(widths, best_weights)

    def _minimise(
        self,
        evaluate: Callable[[np.ndarray], _PassResult],
        initial_weights: np.ndarray,
        tolerance: float,
    ) -> np.ndarray:
        """Run L-BFGS with backtracking line search and return the weights with the lowest validation error."""
        best = current = evaluate(initial_weights)
        history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        step_size = 1.0
        stalled_passes = 0
        for _ in range(self.max_passes - 1):
            step = -step_size * _lbfgs_two_loop(current.gradient, history)
            trial = evaluate(current.weights + step)
            stalled_passes = stalled_passes + 1
            if trial.loss < current.loss:
                if step @ (grad_diff := trial.gradient - current.gradient) > 0:
                    history.append((step, grad_diff))
                if trial.held_back_error < best.held_back_error - tolerance:
                    best, stalled_passes = trial, 0
                current, step_size = trial, 1.0
            else:
                step_size /= 4
            if stalled_passes == self.patience:
                break
        return best.weights


def _lbfgs_two_loop(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the recent (step, gradient difference) pairs."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _unpack_layers(weights: np.ndarray, widths: Sequence[int]) -> Layers:
    """Return each layer's weight matrix and biases as views into the flat weight vector."""
    layers, offset = [], 0
    for n_inputs, n_outputs in pairwise(widths):
        block = weights[offset : offset + (n_inputs + 1) * n_outputs].reshape(
            -1, n_outputs
        )
        layers.append((block[:-1], block[-1]))
        offset += block.size
    return layers


def _forward_pass(layers: Layers, x: np.ndarray) -> list[np.ndarray]:
    activations = [x]
    for depth, (matrix, biases) in enumerate(layers, start=1):
        output = activations[-1] @ matrix
        output += biases
        activations.append(
            output if depth == len(layers) else np.maximum(output, 0, out=output)
        )
    return activations


def _gradient_and_loss_sums(
    weights: np.ndarray,
    widths: Sequence[int],
    x: np.ndarray,
    y: np.ndarray,
    is_validation: np.ndarray,
) -> np.ndarray:
    """Return the summed training gradient, then the row counts and squared error sums, each as (train, validation)."""
    layers = _unpack_layers(weights, widths)
    gradient = np.empty_like(weights)
    *inputs, output = _forward_pass(layers, x)
    residuals = output.ravel() - y
    delta = (residuals * ~is_validation)[:, None]
    layer_states = zip(inputs, layers, _unpack_layers(gradient, widths), strict=True)
    for layer_input, (matrix, _), (matrix_grad, bias_grad) in reversed(
        list(layer_states)
    ):
        matrix_grad[:], bias_grad[:] = layer_input.T @ delta, delta.sum(axis=0)
        if layer_input is not x:
            delta = delta.dot(matrix.T)
            delta *= layer_input > 0
    return np.concatenate(
        [
            gradient,
            np.bincount(is_validation, minlength=2),
            np.bincount(is_validation, residuals**2, 2),
        ]
    )
