"""Tests for the neural network's training passes over staged row blocks."""

import numpy as np
import pytest

from joulebook.models import network
from joulebook.operators import matrices


def test_blocks_respect_size_limit_and_contain_each_row_once(spark):
    blocks_df = matrices.stage_blocks(
        spark.range(5_000), lambda batch: np.column_stack([batch["id"], batch["id"]])
    )
    assert blocks_df.selectExpr("max(n_rows)").first()[0] <= matrices.BLOCK_ROWS
    assert (
        matrices.sum_blocks(blocks_df, lambda block: block.sum(axis=0), (2,)).tolist()
        == [sum(range(5_000))] * 2
    )


def test_squared_error_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 4, 2, 1]
    weights = rng.normal(size=29)
    batch = (rng.normal(size=(40, 3)), rng.normal(size=40), np.arange(40) < 5)
    steps = 1e-6 * np.eye(29)
    loss_plus, loss_minus = (
        [
            network._gradient_and_loss_sums(weights + step, layer_sizes, *batch)[-2]
            for step in signed_steps
        ]
        for signed_steps in (steps, -steps)
    )
    assert network._gradient_and_loss_sums(weights, layer_sizes, *batch)[
        :-4
    ] == pytest.approx(np.subtract(loss_plus, loss_minus) / 4e-6, abs=1e-4)
