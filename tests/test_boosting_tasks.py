"""Tests for partitioning the training data for boosting."""

from joulebook.models.spark_ml import checkpoint_training_vectors
from tests.support import make_model_rows


def test_medium_training_set_uses_more_than_two_partitions(spark):
    vectors = checkpoint_training_vectors(make_model_rows(spark, 100_000))
    assert (vectors.rdd.getNumPartitions(), vectors.count()) == (4, 100_000)
