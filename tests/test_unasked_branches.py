"""Tests for scoring a few synthetic rows with a DataFrame-backed random forest."""

from dataclasses import replace

from joulebook.models import ensembles
from joulebook.models.catalog import regressor
from tests.support import make_model_rows


def test_unreached_branch_is_not_deserialized(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "SMALL_FOREST_ROWS", 0)
    df = make_model_rows(spark, 300)
    model = regressor("forest", n_trees=2).fit(df)
    subset_df = df.where("report_id < 3")
    # Inject a corrupt branch that would fail if it were deserialized.
    corrupt_branch_df = spark.sql(
        "SELECT 0L AS tree, 9999L AS node, 1L AS depth, binary('broken') AS packed"
    )
    forest = replace(
        model.forest, branches=model.forest.branches.unionByName(corrupt_branch_df)
    )
    assert (
        replace(model, forest=forest).transform(subset_df).collect()
        == model.transform(subset_df).collect()
    )
