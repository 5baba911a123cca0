"""Tests that cross-validation skips unnecessary computation without changing its results."""

import numpy as np
import pytest

from joulebook.models.catalog import regressor
from joulebook.models.training import TrainingData
from tests.support import make_model_rows


def test_fold_computes_medians_only_for_numeric_columns_with_nulls(spark):
    df = spark.range(90).selectExpr(
        "id AS report_id",
        "string(id % 2) AS primary_property_type",
        "'train' AS split",
        "id % 3 AS fold",
        "0D AS actual_log",
        "if(id = 3, 0.5D, id) AS area",
        "if(id = 6, NULL, id / 7) AS score",
    )
    data = TrainingData(df, ["area", "score"], 3)
    fold = data.prepare("standard", "fold != 0")
    assert fold.preparation.steps[0].fill.overall["area"] is None
    expected = data.fit_preparation("standard", "fold != 0").transform(df)
    assert dict(fold.rows["report_id", "features"].collect()) == dict(
        expected["report_id", "features"].collect()
    )


def test_batched_linear_candidate_predictions_match_individual_fit(spark):
    df = make_model_rows(spark, 300)
    candidates = [regressor("ridge", alpha=alpha) for alpha in (0.1, 50.0)]
    scored = (
        candidates[1]
        .fit(df)
        .transform(candidates[0].try_candidates(candidates, df, df))
    )
    batched, individual = np.array(
        scored.selectExpr("predictions[1]", "predicted_log").collect()
    ).T
    assert batched == pytest.approx(individual, abs=1e-12)
