"""Shared helpers for the text classifiers: label cleaning, the holdout split, and converting log odds to scores."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a row is in the test split, a hash-based 20% of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``. Other values are dropped, and conflicts resolve to 1."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def classify_by_threshold(scored_docs: DataFrame, threshold: float) -> DataFrame:
    """Return each document's ``score``, whether it meets the threshold, and whether its label was held out."""
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
