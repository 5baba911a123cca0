"""Tests for the kernel model's landmark selection and RBF kernel values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from joulebook.models import kernel
from joulebook.models.layout import get_layout
from tests.support import make_model_rows


@pytest.mark.parametrize("levels", [2, 1_000])
def test_landmarks_are_first_distinct_rows_by_hash_with_and_without_duplicates(
    spark, levels
):
    df = make_model_rows(spark, 2_000, levels)
    expected = (
        df.select("features")
        .distinct()
        .orderBy(F.xxhash64(F.lit(7), "features"))
        .limit(16)
        .toArrow()
    )
    landmarks = kernel._select_landmarks(df, 16, 7)
    assert landmarks.tolist() == get_layout(df).expand(expected["features"]).tolist()
    squared_distances = ((landmarks[:5, None] - landmarks) ** 2).sum(axis=2)
    assert kernel.RBFKernel(landmarks, 0.3)(landmarks[:5]) == pytest.approx(
        np.exp(-0.3 * squared_distances), abs=1e-12
    )
