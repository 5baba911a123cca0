"""Distributed connected components using randomised contraction.

Each iteration assigns random priorities to the nodes, merges every node into the top-ranked node it
is known to reach, and keeps the edges that still connect distinct nodes. Every iteration eliminates
a constant fraction of the nodes, regardless of graph topology (Bögeholz, Brand and Todor, 2020).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.llm.batches import splitmix64
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import stage

LINKS_PER_TASK = 500_000


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` has one row per ``node`` and is read twice; ``edges`` has endpoint columns ``a`` and ``b``.
    """
    labels = _labels(edges)
    if labels is None:
        return nodes.withColumn("component_id", F.col("first_id"))
    labelled_df = lookup_join(nodes, labels, ["node"])
    component_ids = stage(
        labelled_df.where("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min("first_id").alias("component_id"))
    )
    # Isolated nodes have null labels; using their node id as the join key avoids skew and matches nothing.
    joined_df = lookup_join(
        labelled_df.withColumn("label", F.coalesce("label", "node")),
        component_ids,
        ["label"],
    )
    return joined_df.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("label")


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component, given zero-based edge endpoints ``a`` and ``b``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _labels(edges: DataFrame) -> DataFrame | None:
    """Map each connected ``node`` to its component's representative ``label``, or return None if there are no edges."""
    edges = stage(edges.select("a", "b"))
    mappings = []
    while n_edges := edges.count():
        contract = partial(_contract_to_stars, seed=len(mappings), limit=LINKS_PER_TASK)
        coalesced_edges = edges.coalesce(math.ceil(n_edges / LINKS_PER_TASK))
        stars = stage(
            coalesced_edges.mapInArrow(
                contract, "node long, centre long, priority long"
            )
        )
        mapping = stage(
            stars.groupBy("node").agg(F.min_by("centre", "priority").alias("label"))
        )
        relabelled_edges = lookup_join(
            lookup_join(stars, mapping.toDF("node", "a"), ["node"]),
            mapping.toDF("centre", "b"),
            ["centre"],
        )
        edges = stage(
            relabelled_edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else None
    for mapping in reversed(mappings):
        resolved = lookup_join(mapping, labels.toDF("label", "final"), ["label"])
        labels = stage(
            resolved.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of up to ``limit`` edges, connect every node to the top-ranked node in its local component."""
    for edges in _rebatch(batches, limit):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        priority, first_indices, ranks = np.unique(
            splitmix64(endpoints, seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        centre = label_components(*np.split(ranks, 2), len(first_indices))
        yield pa.record_batch(
            {"node": nodes, "centre": nodes[centre], "priority": priority[centre]}
        )


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) > n_rows:
            yield buffer.slice(0, n_rows)
            buffer = buffer.slice(n_rows)
    if buffer:
        yield buffer
