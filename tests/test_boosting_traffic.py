"""Tests for inter-process data transfer during boosting and scoring, using synthetic data."""

import pickle
from contextlib import nullcontext
from pathlib import Path

import numpy as np
import pytest

from joulebook.models import boosting, ensembles, large_forest
from joulebook.models.catalog import regressor
from joulebook.models.layout import get_layout
from joulebook.models.trees import PredictionSpec
from joulebook.operators.matrices import as_lists, as_matrix
from tests.support import make_model_rows

N_ROWS = 90_000
BOOSTER = regressor("boosted_trees", n_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    return make_model_rows(spark, N_ROWS)


@pytest.fixture(scope="module")
def fit(rows):
    """Return a fitted model and the blocks sent to the tasks for each tree."""
    captured, grow = [], boosting._grow
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            boosting,
            "_grow",
            lambda blocks, *args: captured.append(blocks.collect())
            or grow(blocks, *args),
        )
        return BOOSTER.fit(rows), captured


def test_payload_per_pass_is_close_to_residual_size(fit):
    for blocks in fit[1]:
        assert sum(residuals.size for *_, residuals in blocks) == N_ROWS
        assert len(pickle.dumps(blocks)) < 4.1 * N_ROWS


def test_code_and_key_files_are_reused_and_deleted_after_fit(fit):
    first_paths, *later_paths = [
        {Path(path) for block in blocks for path in block[:2]} for blocks in fit[1]
    ]
    assert later_paths == [first_paths, first_paths]
    assert not any(path.parent.exists() for path in first_paths)


def test_trees_are_identical_without_mounted_scratch_dir(rows, fit, monkeypatch):
    monkeypatch.setattr(boosting, "mounted_scratch", lambda _: nullcontext())
    assert np.array_equal(BOOSTER.fit(rows).trees.nodes, fit[0].trees.nodes)


def test_predictions_stay_aligned_with_rows_after_rebatching(rows, fit):
    model = fit[0]
    scored = model.transform(rows.coalesce(1)).toArrow()
    expected = model.trees.predict(
        as_matrix(scored["features"]),
        get_layout(rows),
        [PredictionSpec(model.weights, 3)],
    )
    assert np.array_equal(scored["predicted_log"].to_numpy(), expected[:, 0])


def test_rebatching_concatenates_in_order_until_minimum_size():
    matrix = np.arange(22.0).reshape(11, 2)
    batches = list(
        ensembles.rebatch_matrices(map(as_lists, np.split(matrix, [3, 3, 5, 9])), 4)
    )
    assert [*map(len, batches)] == [5, 4, 2]
    assert np.array_equal(np.concatenate(batches), matrix)


@pytest.mark.parametrize("n_rows", [N_ROWS, 100 * N_ROWS])
def test_threshold_sample_uses_lowest_hashes_even_if_row_count_is_overestimated(
    rows, n_rows
):
    expected = (
        rows.selectExpr("features", "xxhash64(42, *) AS hash")
        .sort("hash")
        .limit(10_000)
        .toArrow()
    )
    assert np.array_equal(
        large_forest.sample_threshold_rows(rows, n_rows, 64, 42),
        as_matrix(expected["features"]),
    )
