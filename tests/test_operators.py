"""Tests for the general-purpose operators, covering both small-table and large-table code paths."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from joulebook.operators import joins, staging
from joulebook.operators.imputation import fit_cascading_medians
from joulebook.operators.matrices import sum_batches
from joulebook.operators.ordering import running_totals, top_k
from joulebook.operators.outliers import score_outliers
from joulebook.operators.quantiles import order_statistics, quantiles
from joulebook.operators.rules import RemovalRule, apply_rules
from joulebook.operators.staging import materialize_summary, ensure_parallelism, stage
from tests.support import assert_same_rows, make_df, collect_rows

QUANTILES = [0, 0.001, 0.25, 0.5, 0.9, 1]


def make_range_with_read_counter(spark, n_rows, n_partitions):
    """Return a DataFrame of IDs and an accumulator that counts the rows read."""
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return (
        spark.range(0, n_rows, 1, n_partitions).mapInArrow(count_rows, "id long"),
        n_read,
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def groups():
    """Return edge cases for histogram binning: long tails, many ties and adjacent doubles."""
    rng = np.random.default_rng(1)
    return {
        "long tails": rng.standard_cauchy(900) * 1e6,
        "mostly zero": np.where(rng.random(700) < 0.8, 0, rng.normal(size=700)),
        "crowded": np.append(
            47.6 + rng.integers(0, 200, 500) * np.spacing(47.6), [-1e300, 1e300, 47.61]
        ),
        None: 10.0 ** rng.uniform(-300, 0, 300),
        "small": np.array([3.0, 1.0]),
        "empty": np.array([]),
    }


@pytest.mark.parametrize("huge", [False, True])
def test_quantiles_are_exact(spark, request, groups, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    rows += [{"key": "empty"}] * 100
    df = make_df(spark, rows, "key string, x double")
    actual = quantiles(
        df, ["key"], {"q": "x", "none": "NULL"}, QUANTILES, also={"n": "count(x)"}
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.key]
        all_nulls = [None] * len(QUANTILES)
        assert row.q == (
            pytest.approx(np.quantile(values, QUANTILES), rel=1e-15, abs=0)
            if len(values)
            else all_nulls
        )
        assert (row.n, row.none) == (len(values), all_nulls)


def test_order_statistics_avoids_collect_list_for_large_groups(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("joulebook.operators.quantiles.SORTABLE_ROWS", 50)
    ids_df = spark.range(2**62, 2**62 + 500)
    result_df = order_statistics(
        ids_df, [], {"x": "id"}, lambda n: f"array(1L, {n} - 2, {n})"
    )
    assert "collect_list(id" not in get_query_plan(result_df, capsys)
    assert result_df.first().x == [2**62 + 1, 2**62 + 498, None]


def test_lookup_join_broadcasts_small_table(spark, capsys):
    joined_df = joins.lookup_join(
        spark.range(10), spark.range(5).selectExpr("id", "'x' AS name"), ["id"]
    )
    assert "BroadcastHashJoin" in get_query_plan(joined_df, capsys)


def test_lookup_join_distributes_skewed_key_across_tasks(spark, as_if_huge):
    skewed_df = spark.range(0, 3000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(2000).selectExpr("nullif(id, 0) AS key", "id + 1 AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined = (
            joins.lookup_join(skewed_df, lookup_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(joined) == 3000
    assert all(
        row.value == ((row.key or 0) + 1 if (row.key or 0) < 2000 else None)
        for row in joined
    )
    assert len({row.task for row in joined if row.key == 7}) > 1
    assert len({row.task for row in joined if row.key is None}) > 1


def test_running_totals_carry_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("if(id % 10 = 0, NULL, 'hot') AS key", "id")
    expected, totals = [], {}
    for row_id in reversed(range(1000)):
        key = "hot" if row_id % 10 else None
        totals[key] = totals.get(key, 0) + row_id
        expected.append({"key": key, "id": row_id, "total": totals[key]})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_same_rows(
            running_totals(df, ["key"], [F.desc("id")], {"total": "id"}), expected
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_top_k_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert "Partial" in get_query_plan(top_df, capsys)
    assert sorted(map(tuple, top_df.collect())) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_sum_batches_merges_partial_sums_with_tree_aggregation(spark, as_if_huge):
    total = sum_batches(
        spark.range(0, 100, 1, 5),
        lambda batch: np.array([len(batch), sum(batch[0].tolist())]),
        (2,),
    )
    assert total.tolist() == [100, 4950]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, as_if_huge):
    assert materialize_summary(spark.range(3)).isLocal()
    for staged_df in (stage(spark.range(3)), materialize_summary(spark.range(4))):
        assert spark.conf.get("spark.checkpoint.dir") in staged_df.inputFiles()[0]


@pytest.mark.parametrize("n_groups", [3, 4])
def test_large_input_is_scanned_once_regardless_of_summary_size(
    spark, as_if_huge, monkeypatch, n_groups
):
    monkeypatch.setattr(staging, "LARGE_INPUT_BYTES", 100)
    df, n_read = make_range_with_read_counter(spark, 1_200, 2)
    summary_df = materialize_summary(
        df.groupBy((F.col("id") % n_groups).alias("key")).count()
    )
    assert summary_df.isLocal() == (n_groups <= staging.LOCAL_ROWS)
    assert dict(summary_df.collect()) == dict.fromkeys(
        range(n_groups), 1_200 // n_groups
    )
    assert n_read.value == 1_200


def test_broadcast_size_check_avoids_full_scan_of_large_table(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(staging, "LARGE_INPUT_BYTES", 100)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_400)
    lookup_df = spark.range(0, 100_000, 1, 100).where(
        "if(id < 50000, true, raise_error('read too far'))"
    )
    assert "SortMergeJoin" in get_query_plan(
        joins.lookup_join(spark.range(5), lookup_df, ["id"]), capsys
    )
    assert "SortMergeJoin" not in get_query_plan(
        joins.lookup_join(spark.range(5), spark.range(100), ["id"]), capsys
    )


def test_ensure_parallelism_repartitions_only_when_cores_would_be_idle(spark):
    balanced_df = spark.range(0, 100, 1, 2)
    assert ensure_parallelism(balanced_df, "id") is balanced_df
    assert (
        ensure_parallelism(balanced_df.where("id < 50"), "id")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 2
    )


def test_first_matching_rule_sets_removal_reason(spark):
    df = make_df(spark, [{"x": x} for x in (None, 1, 20, 200, 999)], "x int")
    result = apply_rules(
        df,
        [RemovalRule("huge", "x > 100"), RemovalRule("large", "x > 10")],
        exempt="x = 999",
    )
    assert [row.x for row in result.kept.collect()] == [None, 1, 999]
    assert collect_rows(result.removed) == [
        {"x": 20, "reason": "large"},
        {"x": 200, "reason": "huge"},
    ]
    assert list(map(tuple, result.audit().collect())) == [
        ("huge", 5, 3, 2, 1),
        ("large", 5, 3, 3, 1),
    ]


def test_small_constant_and_null_key_groups_have_no_outliers(spark):
    values = {
        "small": [1.0, 1e9, None],
        "flat": [0.1] * 7,
        None: [1.0] * 30 + [1e9],
        "real": [1.0] * 30 + [1e9],
    }
    df = make_df(
        spark,
        [{"g": g, "x": x} for g, xs in values.items() for x in xs],
        "g string, x double",
    )
    scored = {
        (row.g, row.x): row for row in score_outliers(df, "g", ["x"], ["x"]).collect()
    }
    assert [key for key, row in scored.items() if row.far_x or row.iqr_x] == [
        ("real", 1e9)
    ]
    assert scored["real", 1e9].z_x == pytest.approx(30**0.5)
    assert [
        scored[key].z_x for key in [("small", None), ("flat", 0.1), (None, 1e9)]
    ] == [0, None, None]


def test_second_imputation_stage_includes_imputed_values(spark):
    values = {
        "a": [1.0, None, None, None],
        "b": [10.0],
        "c": [None],
        None: [20.0, None],
    }
    rows = [{"g": g, "x": x} for g, xs in values.items() for x in xs]
    df = make_df(spark, rows, "g string, x double, never double")
    imputer, n_imputed = fit_cascading_medians(df, "g", ["x", "never"])
    assert n_imputed == {"x": 5, "never": 0}
    assert_same_rows(
        imputer.apply(df),
        [{**row, "x": row["x"] or 1.0, "never": None} for row in rows],
    )


def test_outlier_flag_matches_z_score_at_threshold(spark):
    rows = [
        {"g": group, "x": 1.0 + group * (1 + (index == 0))}
        for group in range(1, 201)
        for index in range(17)
    ]
    scored = score_outliers(
        make_df(spark, rows, "g int, x double"), "g", ["x"]
    ).collect()
    assert max(row.z_x for row in scored) == pytest.approx(4)
    assert all(row.far_x == (abs(row.z_x) > 4) for row in scored)
