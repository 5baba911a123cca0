"""Tests for versioned outputs, scratch directories and the load history."""

import hashlib
import shutil
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from joulebook.operators.staging import run_concurrently, stage
from joulebook.plans.ingestion import audit_file_history
from joulebook.sources import folders, history
from tests import plain
from tests.support import append_table_file, assert_same_rows, make_df, read_table_rows


def test_read_returns_latest_committed_version(spark, workspace):
    workspace.publish("table", spark.range(3))
    workspace.publish(
        "table", spark.range(5), measures={"total": "sum(id)"}, source="test"
    )
    with pytest.raises(RuntimeError), workspace.new_version(
        "table"
    ) as uncommitted_version:
        spark.range(9).write.parquet(uncommitted_version.path)
        raise RuntimeError("stopped before the end")

    assert workspace.read("table").count() == 5
    assert workspace.read_log("table", "id bigint").count() == 8
    assert (
        workspace.metadata("table").items()
        >= {"rows": 5, "columns": 1, "total": 10, "source": "test"}.items()
    )


def test_file_accesses_per_commit_stay_bounded_as_log_grows(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("joulebook.sources.workspace.MERGED_PARTS", 4)
    original_locate = folders._locate
    call_counts = Counter()
    for i in range(50):
        monkeypatch.setattr(
            folders,
            "_locate",
            lambda *args, i=i: call_counts.update([i]) or original_locate(*args),
        )
        workspace.append("log", {"ids": spark.range(i, i + 1, numPartitions=1)}, last=i)
        workspace.merge_small_parts("log", {"ids": "id bigint"}, ["id"])
    assert call_counts[49] < call_counts[5] + 20

    log_df = workspace.read_log("log", "id bigint", "ids")
    assert sorted(row.id for row in log_df.collect()) == list(range(50))
    assert len({Path(file).parent for file in log_df.inputFiles()}) == 3 + 0 + 2
    assert workspace.metadata("log")["last"] == 49


def test_publishes_empty_table(spark, workspace):
    stored_df = workspace.publish(
        "table", spark.range(3).selectExpr("id", "'a' AS part").where("false"), ["part"]
    )
    assert (
        stored_df.columns,
        stored_df.count(),
        workspace.metadata("table")["rows"],
    ) == (["id", "part"], 0, 0)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    outer_df = stage(spark.range(3))
    with folders.scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: stage(spark.range(3)).inputFiles()[0]]
        )
        assert folders.exists(spark, scoped_file)
    assert not folders.exists(spark, scoped_file)
    assert outer_df.count() == 3


def test_history_is_incremental_and_idempotent(spark, small_dir, workspace):
    deliveries = plain.sort_deliveries(read_table_rows(small_dir, "report_files"))
    expected, latest_by_portfolio = [], {}
    for delivery in deliveries:
        file_hash = hashlib.md5(delivery["csv_text"].encode()).hexdigest()
        previous_entry = latest_by_portfolio.get(delivery["portfolio"])
        if not previous_entry or previous_entry["file_hash"] != file_hash:
            latest_by_portfolio[delivery["portfolio"]] = {
                **{
                    name: value
                    for name, value in delivery.items()
                    if name != "csv_text"
                },
                "entry_no": previous_entry["entry_no"] + 1 if previous_entry else 1,
                "file_hash": file_hash,
                "n_rows": len(plain.parse_delivery(delivery)),
                "n_columns": len(plain.parse_csv(delivery["csv_text"])[0]),
                "status": "modified" if previous_entry else "created",
            }
            expected.append(latest_by_portfolio[delivery["portfolio"]])

    history.record_deliveries(
        workspace, make_df(spark, deliveries[: len(deliveries) // 2], "report_files")
    )
    for _ in range(2):
        assert_same_rows(audit_file_history(spark, small_dir, workspace.root), expected)


def test_late_arriving_delivery_is_appended_once(spark, tiny_dir, workspace, tmp_path):
    def ingest_deliveries(*days_and_texts):
        deliveries = [
            (day, datetime(2025, 1, day, tzinfo=UTC), text)
            for day, text in days_and_texts
        ]
        rows = [
            dict(delivery_id=day, portfolio="p", received_at=ts, csv_text=text)
            for day, ts, text in deliveries
        ]
        append_table_file(tmp_path, "report_files", rows)
        entries = audit_file_history(spark, str(tmp_path), workspace.root).select(
            "entry_no", "delivery_id", "status"
        )
        return sorted(map(tuple, entries.collect()))

    shutil.copy(f"{tiny_dir}/source_columns.parquet", tmp_path)
    workspace.record("table", fingerprint="a", rows=1, columns=2)
    history.record_output(workspace, "table")
    on_time_entries = [(1, 1, "created"), (2, 3, "modified")]
    assert ingest_deliveries((1, "a"), (3, "c"), (4, "c")) == on_time_entries
    assert (
        ingest_deliveries((2, "b"))
        == ingest_deliveries()
        == [*on_time_entries, (3, 2, "modified")]
    )


def test_output_is_recorded_only_when_fingerprint_changes(spark, workspace):
    for fingerprint in ("a", "a", "b"):
        workspace.record("table", fingerprint=fingerprint, rows=1, columns=2)
        history.record_output(workspace, "table")
    entries = (
        history.read_history(workspace)
        .select("entry_no", "file_hash", "status")
        .collect()
    )
    assert sorted(map(tuple, entries)) == [(1, "a", "created"), (2, "b", "modified")]


def test_corrupt_history_is_reset_without_deleting_files(spark, workspace, caplog):
    delivery = {
        "delivery_id": 1,
        "portfolio": "p",
        "received_at": datetime.now(UTC),
        "csv_text": "ID,Val\n1,A\n",
    }
    workspace.record("table", fingerprint="a", rows=1, columns=2)
    history.record_output(workspace, "table")
    corrupt_paths = list(Path(workspace.root).rglob("*.parquet"))
    for path in corrupt_paths:
        path.write_text("made-up damage")

    history.record_deliveries(workspace, make_df(spark, [delivery], "report_files"))
    assert "unreadable" in caplog.text
    assert [
        (row.portfolio, row.status) for row in history.read_history(workspace).collect()
    ] == [("p", "created")]
    assert all(path.exists() for path in corrupt_paths)
