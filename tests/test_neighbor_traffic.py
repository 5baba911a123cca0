"""Tests that the nearest-neighbor search reduces shuffle volume without dropping neighbors."""

from joulebook.models import neighbors, regions
from joulebook.models.catalog import regressor
from joulebook.models.layout import get_layout
from joulebook.operators.reshape import derive_columns
from joulebook.operators.staging import stage
from tests.support import make_model_rows


def test_shared_centroids_and_distance_pruning_preserve_neighbors(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "REGION_ROWS", 100)
    monkeypatch.setattr(regions, "ROUTER_SAMPLE", 20)
    df = make_model_rows(spark, 2_000, 1_000)
    model = regressor("knn", k=3).fit(df)
    layout = get_layout(df)
    assert len(model.routers) > 1
    queries_df = derive_columns(
        df.where("report_id < 200").select("features"), regions.DIGEST
    )
    probes_df = model._nearby_regions(queries_df, layout, 8)
    monkeypatch.setattr(neighbors, "SHARED_ROUTER_BYTES", 0, raising=False)
    assert sorted(probes_df.collect()) == sorted(
        model._nearby_regions(queries_df, layout, 8).collect()
    )

    pruned_df, unpruned_df = (
        stage(model._matches(input_df, layout))
        for input_df in (probes_df, derive_columns(probes_df, {"bound": "1e9D"}))
    )
    assert pruned_df.count() < unpruned_df.count() / 2
    assert sorted(model._best(pruned_df).collect()) == sorted(
        model._best(unpruned_df).collect()
    )
