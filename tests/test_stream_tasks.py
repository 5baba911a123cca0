"""Tests for partitioning a micro-batch of scoring requests across tasks."""

from joulebook.models.serving import SERVING_MODEL
from joulebook.streaming import scoring


def test_requests_from_single_file_are_partitioned_across_all_cores(
    spark, workspace, tmp_path, monkeypatch
):
    requests_dir = str(tmp_path / "requests")
    partition_sizes = []
    spark.range(1_000, numPartitions=1).toDF("request_id").write.parquet(requests_dir)
    workspace.publish(SERVING_MODEL, spark.range(1))

    def record_partition_sizes(workspace, batch, model):
        partition_sizes.extend(batch.rdd.glom().map(len).collect())

    monkeypatch.setattr(scoring, "load_model", lambda *_: None)
    monkeypatch.setattr(scoring, "answer_requests", record_partition_sizes)
    scoring.start_scoring_stream(
        workspace, spark.readStream.schema("request_id long").parquet(requests_dir)
    ).awaitTermination()
    assert (len(partition_sizes), sum(partition_sizes)) == (
        spark.sparkContext.defaultParallelism,
        1_000,
    )
    assert min(partition_sizes) > 0
