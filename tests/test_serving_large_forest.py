"""Tests for retraining and serving a DataFrame-backed random forest."""

import pytest

from joulebook.models import ensembles, runs
from joulebook.models.large_forest import LargeForestModel
from joulebook.models.serving import SERVING_MODEL
from joulebook.plans import serving
from joulebook.sources.workspace import Workspace


@pytest.fixture(scope="module")
def retrained(spark, tiny_dir, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("large_serving")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ensembles, "SMALL_FOREST_ROWS", 0)
        return (
            workspace,
            serving.retrain_from_files(spark, tiny_dir, workspace.root).toPandas(),
        )


def test_saved_forest_has_all_trees_and_predicts_within_label_range(retrained):
    workspace, scored_pdf = retrained
    model = runs.load_model(workspace, SERVING_MODEL).stages[-1]
    assert (type(model), len(model.forest.roots)) == (LargeForestModel, 100)
    assert scored_pdf.predicted_log.between(
        scored_pdf.actual_log.min(), scored_pdf.actual_log.max()
    ).all()
    assert scored_pdf.predicted_log.corr(scored_pdf.actual_log) > 0.9


def test_batch_and_streaming_predictions_match(spark, tiny_dir, retrained, workspace):
    batch_predictions = dict(
        serving.score_requests(spark, tiny_dir, retrained[0].root)
        .drop("received_at")
        .collect()
    )
    runs.save_model(
        workspace, SERVING_MODEL, runs.load_model(retrained[0], SERVING_MODEL)
    )
    log_df = serving.score_request_stream(spark, tiny_dir, workspace.root).select(
        "request_id", "predicted_co2"
    )
    assert batch_predictions
    assert sorted(log_df.collect()) == sorted(batch_predictions.items())
