"""Audit replicas of WARC files with Merkle trees.

The leaves of a file's tree are its records. Each internal node hashes, in order, the children
that start in its offset range. The ranges are fixed, so local corruption leaves all other
branches unchanged, and an audit traverses only the branches on which the replicas differ.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joulebook.llm.warc import Extent, list_archives, open_file, scan_archive
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import stage
from joulebook.sources.folders import new_scratch_path

# Bytes covered by a node at each level above the leaves. The last level is the root.
RANGE_BYTES = (2**16, 2**21, 2**26, 2**62)
ROOT_LEVEL = len(RANGE_BYTES)

_LOCATION_KEYS = ["archive", "offset"]
_NODES_PER_BATCH = 10_000
_TREE_SCHEMA = (
    "replica int, archive string, level int, offset long, length long, digest binary, "
    "is_record boolean, record_id string, target_uri string"
)


class _MerkleNode(NamedTuple):
    level: int
    offset: int
    length: int
    digest: bytes
    is_record: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def audit_replicas(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """Compare directories that should contain the same WARC files. See :func:`compare_trees` for the output."""
    trees = build_merkle_trees(spark, replicas)
    path = new_scratch_path(spark)
    # Partition by level so that comparing the roots does not scan the leaves.
    trees.write.partitionBy("level").parquet(path)
    return compare_trees(spark.read.schema(trees.schema).parquet(path), len(replicas))


def build_merkle_trees(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """Return the Merkle tree nodes of every file, with ``replica`` as the zero-based directory index.

    Each file is streamed once, independently. The nodes can be persisted and compared with later runs.
    """
    schema = to_arrow_schema(StructType.fromDDL(_TREE_SCHEMA))

    def iter_file_nodes(file: dict) -> Iterator[dict]:
        with open_file(file["path"]) as stream:
            extents = scan_archive(stream, is_gzipped=file["path"].endswith(".gz"))
            yield from (file | node._asdict() for node in _build_tree(extents))

    def build_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes = chain.from_iterable(
            iter_file_nodes(file) for batch in batches for file in batch.to_pylist()
        )
        while rows := list(islice(nodes, _NODES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    listings = (
        list_archives(spark, replica_dir).withColumn("replica", F.lit(i))
        for i, replica_dir in enumerate(replicas)
    )
    return reduce(DataFrame.unionByName, listings).mapInArrow(
        build_node_batches, _TREE_SCHEMA
    )


def compare_trees(trees: DataFrame, n_replicas: int) -> DataFrame:
    """Return one row per file with matching roots (``finding`` is 'identical'), and one per corrupt location and replica.

    A corrupt location is 'unreadable', 'altered', 'missing', or 'unexpected' if most replicas have nothing
    there. The reference is the valid record held by the most replicas, with ties going to the lowest replica
    index; it supplies ``record_id`` and ``target_uri``. A valid record that was only shifted by deleted or
    inserted bytes is 'moved', at both its old and new offsets. All records of an absent or empty file are
    missing. Empty directories produce no rows.
    """
    roots = _check_replica_agreement(
        trees.where(F.col("level") == ROOT_LEVEL), n_replicas
    )
    identical = roots.where("agreed").select(
        *_LOCATION_KEYS, "length", F.lit("identical").alias("finding")
    )
    findings = _classify_mismatches(
        find_mismatched_leaves(trees, n_replicas), n_replicas
    )
    return findings.unionByName(identical, allowMissingColumns=True)


def find_mismatched_leaves(trees: DataFrame, n_replicas: int) -> DataFrame:
    """Return the leaves reached by descending from the roots through nodes that differ between replicas."""
    nodes = trees.where(F.col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        mismatched = stage(
            _check_replica_agreement(nodes, n_replicas)
            .where("NOT agreed")
            .selectExpr("archive", "offset AS parent")
        )
        parent_offset = F.col("offset") - F.col("offset") % RANGE_BYTES[level]
        children = trees.where(F.col("level") == level).withColumn(
            "parent", parent_offset
        )
        nodes = lookup_join(children, mismatched, ["archive", "parent"], "left_semi")
    return nodes.drop("parent")


def _check_replica_agreement(nodes: DataFrame, n_replicas: int) -> DataFrame:
    replicas_agree = (F.count("*") == n_replicas) & (F.min("digest") == F.max("digest"))
    return nodes.groupBy(*_LOCATION_KEYS).agg(
        replicas_agree.alias("agreed"), F.max("length").alias("length")
    )


def _classify_mismatches(leaves: DataFrame, n_replicas: int) -> DataFrame:
    """Compare each replica's leaf with the reference leaf. A location has at most one leaf per replica."""
    content_keys = ["archive", "digest"]
    replicas_by_digest = leaves.groupBy(*content_keys).agg(
        F.collect_set("replica").alias("holders")
    )
    leaf = F.struct(
        "replica", "length", "digest", "is_record", "record_id", "target_uri", "holders"
    )
    locations = (
        leaves.join(replicas_by_digest, content_keys)
        .groupBy(*_LOCATION_KEYS)
        .agg(F.collect_list(leaf).alias("held"))
    )
    votes = "size(filter(held, y -> y.digest = x.digest))"
    reference_leaf = f"array_min(transform(filter(held, x -> x.is_record), x -> (-{votes}, x AS leaf))).leaf"
    per_replica = locations.selectExpr(
        "*",
        f"{reference_leaf} AS right",
        f"explode(sequence(0, {n_replicas - 1})) AS replica",
    )
    is_in_majority = f"2 * size(own.holders) > {n_replicas}"
    finding = f"""CASE WHEN NOT own.is_record THEN 'unreadable'
        WHEN 2 * size(held) < {n_replicas} THEN if(own IS NULL, NULL, if({is_in_majority}, 'moved', 'unexpected'))
        WHEN own.digest <=> right.digest THEN NULL
        WHEN array_contains(right.holders, replica) AND (own IS NULL OR {is_in_majority}) THEN 'moved'
        ELSE if(own IS NULL, 'missing', 'altered') END"""
    classified = per_replica.withColumn(
        "own", F.expr("get(filter(held, x -> x.replica = replica), 0)")
    ).selectExpr(
        "archive",
        "replica",
        "offset",
        "coalesce(own.length, right.length) AS length",
        f"{finding} AS finding",
        "right.record_id",
        "right.target_uri",
    )
    return classified.where("finding IS NOT NULL")


def _build_tree(extents: Iterable[Extent]) -> Iterator[_MerkleNode]:
    nodes = map(_make_leaf, extents)
    for level in range(ROOT_LEVEL):
        nodes = _with_parents(nodes, level)
    return nodes


def _make_leaf(extent: Extent) -> _MerkleNode:
    header_values = [
        (extent.fields or {}).get(name)
        for name in ("warc-record-id", "warc-target-uri")
    ]
    return _MerkleNode(
        0,
        extent.offset,
        extent.length,
        extent.digest,
        extent.fields is not None,
        *header_values,
    )


def _with_parents(nodes: Iterable[_MerkleNode], level: int) -> Iterator[_MerkleNode]:
    """Yield all input nodes, plus a parent for each offset range in which nodes of the given level start."""
    range_bytes, children = RANGE_BYTES[level], []
    for node in nodes:
        if node.level == level:
            if (
                children
                and children[0].offset // range_bytes != node.offset // range_bytes
            ):
                yield _make_parent(children, range_bytes)
                children = []
            children.append(node)
        yield node
    if children:
        yield _make_parent(children, range_bytes)


def _make_parent(children: list[_MerkleNode], range_bytes: int) -> _MerkleNode:
    level = children[0].level + 1
    digest = hashlib.sha256(
        bytes([level])
        + b"".join(child.offset.to_bytes(8) + child.digest for child in children)
    )
    return _MerkleNode(
        level,
        children[0].offset // range_bytes * range_bytes,
        sum(child.length for child in children),
        digest.digest(),
    )
