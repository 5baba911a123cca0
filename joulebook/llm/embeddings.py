"""Near-duplicate vector detection: find candidates by binary code, then verify with the original vectors.

Identical vectors collapse into one weighted node, as do dense clusters of near duplicates (see ``balls``).
Only codes are shuffled to the Hamming LSH tables; a vector is joined to a bucket only if its code has a
candidate there. Buckets that are still oversized are split into tiles, bounding the work per tile pair.
Tile pairs emit link counts and spanning edges, never the full set of matching pairs.
"""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from joulebook.llm.balls import build_balls, build_ball_comparison_tasks
from joulebook.llm.batches import with_arrow_columns, to_list_array
from joulebook.llm.components import label_components, with_connected_components
from joulebook.llm.quantisation import (
    CODE_WORDS,
    HammingIndex,
    Quantiser,
    simulate_bit_flips,
    to_unit_vectors,
)
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import stage

_BUCKET_KEYS = ["table_no", "width", "key"]
_MATCH_SCHEMA = "node long, n_links long, root long, doubted_by long"
_IS_FINITE_NONZERO = f"forall(embedding, x -> abs(x) <= {sys.float_info.max}D) AND exists(embedding, x -> x != 0)"


@dataclass(frozen=True)
class VectorSettings:
    """Similarity threshold and search parameters.

    The quantiser is trained on at most ``sample_rows`` vectors; all vectors are indexed. Key length grows
    with the row count so that a bucket holds about ``bucket_rows`` rows. Enough hash tables are built to
    reach ``recall`` for pairs exactly at ``min_cosine``. Recall is higher for more similar pairs.
    """

    min_cosine: float = 0.95
    recall: float = 0.99
    sample_rows: int = 4_096
    bucket_rows: int = 256
    tile_rows: int = 1_024
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError("The cosine and the recall must be above 0 and at most 1")


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: VectorSettings = VectorSettings()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    Every link meets ``min_cosine``, computed in double precision. An ``embedding`` that is null, empty
    or zero, or has a non-finite element, is never linked; nor are vectors of different dimensions.
    Rows that share an id count as one vector. Rows with a null id collapse into one unlinked row.
    """
    is_valid = F.expr(f"vec_id IS NOT NULL AND {_IS_FINITE_NONZERO}")
    digest = F.concat_ws(
        ":", *(F.xxhash64(F.lit(salt), "embedding") for salt in range(2))
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    valid_vectors = rows.where(is_valid)
    quantiser, index = _learn_index(valid_vectors, settings)

    encoded = rows.where("digest IS NULL").unionByName(
        _with_codes(valid_vectors, quantiser), allowMissingColumns=True
    )
    encoded = stage(
        encoded.groupBy("vec_id").agg(
            *(_representative_value(name) for name in ("digest", "width", "code"))
        )
    )
    code_aggs = [F.first(name).alias(name) for name in ("width", "code")]
    by_digest = encoded.where("digest IS NOT NULL").groupBy("digest")
    nodes = stage(
        by_digest.agg(
            F.min("vec_id").alias("node"), F.count("*").alias("weight"), *code_aggs
        )
    )

    def with_vectors(df: DataFrame) -> DataFrame:
        node_vectors = lookup_join(
            valid_vectors.withColumnRenamed("vec_id", "node"),
            df.select("node"),
            ["node"],
            "left_semi",
        )
        return df.join(
            node_vectors.groupBy("node").agg(_representative_value("embedding")), "node"
        )

    link_counts, edges = _build_similarity_edges(nodes, with_vectors, index, settings)
    linked_nodes = stage(
        link_counts.where("n_links > 0").withColumn("first_id", F.col("node"))
    )
    components = with_connected_components(linked_nodes, edges).select(
        "digest", "n_links", "component_id"
    )
    return lookup_join(encoded, stage(components), ["digest"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def _representative_value(name: str) -> Column:
    """Take a column from an id's representative row, the one with the largest digest."""
    return F.max_by(name, "digest").alias(name)


def _learn_index(
    valid_vectors: DataFrame, settings: VectorSettings
) -> tuple[Quantiser, HammingIndex]:
    n_rows, max_dim = valid_vectors.select(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample_key = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "vec_id"), F.lit(2**40)) / 2**40
    )
    sample_df = (
        valid_vectors.where(sample_key * n_rows < 2 * settings.sample_rows)
        .sort(sample_key, "digest")
        .limit(settings.sample_rows)
    )
    embeddings = sample_df.select("embedding").toArrow()[0].combine_chunks()
    sample = (
        to_unit_vectors(embeddings, max_dim)
        if len(embeddings)
        else np.eye(max_dim or 1)
    )

    rng = np.random.default_rng(settings.seed)
    # Vectors used to fit the rotation get more stable codes, so simulate bit flips on the held-out half.
    quantiser = Quantiser.fit(sample[: math.ceil(len(sample) / 2)], rng)
    bit_flips = simulate_bit_flips(
        quantiser, sample[len(sample) // 2 :], settings.min_cosine, rng
    )
    key_bits = math.ceil(math.log2(max(n_rows / settings.bucket_rows, 1)))
    return quantiser, HammingIndex.design(bit_flips, key_bits, settings.recall, rng)


def _with_codes(valid_vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    def encode_batch(embeddings: pa.Array) -> list[pa.Array]:
        codes = quantiser.encode(to_unit_vectors(embeddings, len(quantiser.centre)))
        code_words = to_list_array(
            codes.view(np.int64).ravel(), np.arange(len(codes) + 1) * CODE_WORDS
        )
        return [embeddings.value_lengths(), code_words]

    return with_arrow_columns(
        valid_vectors, [F.col("embedding")], encode_batch, "width int, code array<long>"
    )


def _build_similarity_edges(
    nodes: DataFrame,
    with_vectors: Callable[[DataFrame], DataFrame],
    index: HammingIndex,
    settings: VectorSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_links`` for each node's vectors, and edges ``a``, ``b`` that span the connected components."""
    bucketed = nodes.select(
        "node", "weight", F.concat_ws(":", "width", _lsh_keys(index)[0]).alias("bucket")
    )
    members = build_balls(
        bucketed, with_vectors, math.acos(settings.min_cosine), settings.tile_rows
    )
    assigned = lookup_join(nodes, members.drop("weight"), ["node"]).withColumn(
        "leader", F.coalesce("leader", "node")
    )
    leader_aggs = [
        F.max_by(name, F.col("node") == F.col("leader")).alias(name)
        for name in ("width", "code")
    ]
    balls = (
        assigned.where("angle > 0")
        .groupBy("leader")
        .agg(F.sum("weight"), F.max("angle"), *leader_aggs)
    )
    representatives = (
        assigned.where("angle IS NULL")
        .selectExpr("node", "weight", "0D AS radius", "width", "code")
        .union(balls)
    )

    def select_candidates(tile_pair: pa.Table) -> pa.Table:
        left, right, candidate_mask = _find_candidate_pairs(tile_pair, index)
        return tile_pair.take(
            np.union1d(
                left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
            )
        )

    def verify_candidates(tile_pair: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(
            tile_pair, *_find_candidate_pairs(tile_pair, index), settings.min_cosine
        )

    def resolve_ambiguous(tile_pair: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(
            tile_pair, *_split_tile_pair(tile_pair), True, settings.min_cosine
        )

    entries = _table_entries(representatives, index, settings.tile_rows)
    candidates = stage(
        _group_by_tile_pair(entries, _BUCKET_KEYS).applyInArrow(
            select_candidates, entries.schema.toNullable()
        )
    )
    matches = stage(
        _group_by_tile_pair(with_vectors(candidates), _BUCKET_KEYS).applyInArrow(
            verify_candidates, _MATCH_SCHEMA
        )
    )
    ambiguous = matches.where("doubted_by IS NOT NULL")
    resolved = matches.limit(0)
    if not ambiguous.isEmpty():
        ambiguous = ambiguous.selectExpr("doubted_by AS leader", "node").join(
            representatives.select("node", "weight"), "node"
        )
        comparisons = with_vectors(
            stage(
                build_ball_comparison_tasks(
                    stage(ambiguous), members, settings.tile_rows
                )
            )
        )
        exact_comparisons = comparisons.withColumn("radius", F.lit(0.0))
        resolved = stage(
            _group_by_tile_pair(exact_comparisons, ["leader"]).applyInArrow(
                resolve_ambiguous, _MATCH_SCHEMA
            )
        )

    internal_counts = representatives.selectExpr("node", "weight - 1 AS n_links").where(
        "n_links > 0"
    )
    shared_counts = stage(
        matches.select(*internal_counts.columns)
        .union(internal_counts)
        .groupBy("node")
        .sum("n_links")
        .toDF("leader", "shared")
    )
    resolved_counts = resolved.groupBy("node").agg(F.sum("n_links").alias("own"))
    link_counts = (
        lookup_join(assigned, shared_counts, ["leader"])
        .join(resolved_counts, "node", "left")
        .fillna(0, ["shared", "own"])
    )
    edges = (
        matches.union(resolved)
        .select("node", "root")
        .union(members.select("node", "leader"))
        .toDF("a", "b")
    )
    return link_counts.selectExpr(
        "digest", "node", "shared + own AS n_links"
    ), edges.where("a != b")


def _lsh_keys(index: HammingIndex) -> list[Column]:
    """Return the bucket key of ``code`` for each hash table."""
    return [
        F.xxhash64(
            *(
                F.col("code")[word_idx].bitwiseAND(F.lit(bits).cast("long"))
                for word_idx, bits in enumerate(mask)
            )
        )
        for mask in index.masks.view(np.int64).tolist()
    ]


def _table_entries(nodes: DataFrame, index: HammingIndex, tile_rows: int) -> DataFrame:
    """Emit each code for every hash table, once per ``other`` tile in its bucket that its ``tile`` is compared with."""
    entries = nodes.select(
        "*", F.posexplode(F.array(_lsh_keys(index))).alias("table_no", "key")
    )
    tile_counts = entries.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    tiled = lookup_join(
        entries, stage(tile_counts.where("n_tiles > 1")), _BUCKET_KEYS
    ).fillna({"n_tiles": 1})
    tile_exprs = [
        "pmod(xxhash64(node), n_tiles) AS tile",
        "explode(sequence(0, n_tiles - 1)) AS other",
    ]
    return tiled.selectExpr(*entries.columns, *tile_exprs)


def _group_by_tile_pair(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    return rows.groupBy(*keys, F.least("tile", "other"), F.greatest("tile", "other"))


def _split_tile_pair(tile_pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each tile in the pair. A tile may be paired with itself."""
    tiles = tile_pair["tile"].to_numpy()
    return np.flatnonzero(tiles == tiles[0]), np.flatnonzero(
        tiles == tile_pair["other"][0].as_py()
    )


def _find_candidate_pairs(
    tile_pair: pa.Table, index: HammingIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both tiles' row indices and a mask of candidate pairs. Each candidate occurs in only one tile pair."""
    left, right = _split_tile_pair(tile_pair)
    codes = (
        tile_pair["code"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, CODE_WORDS)
    )
    candidate_mask = index.candidates(
        tile_pair["table_no"][0].as_py(), codes[left], codes[right]
    )
    return (
        left,
        right,
        np.triu(candidate_mask, 1) if np.array_equal(left, right) else candidate_mask,
    )


def _verify_candidate_pairs(
    tile_pair: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    candidate_mask: np.ndarray | bool,
    min_cosine: float,
) -> pa.Table:
    """Verify candidate pairs by exact cosine similarity.

    Returns each linked ``node`` with its link count in this tile pair and its local component ``root``.
    Adds a row for each ambiguous ball: too close to the node to prune, but too far for all members to be sure matches.
    """
    nodes, weights, radii = (
        tile_pair[name].to_numpy() for name in ("node", "weight", "radius")
    )
    vectors = tile_pair["embedding"].combine_chunks()
    unit_vectors = to_unit_vectors(vectors, len(vectors[0]))
    cosines = unit_vectors[left] @ unit_vectors[right].T
    max_angle = math.acos(min_cosine)
    prune_threshold = min(
        math.cos(min(max_angle + 2 * radii.max(), math.pi)), min_cosine
    )
    left_idx, right_idx = np.nonzero(candidate_mask & (cosines >= prune_threshold))
    a = left[left_idx]
    b = right[right_idx]
    cosines = cosines[left_idx, right_idx]

    radius_sum = radii[a] + radii[b]
    angles = np.arccos(cosines.clip(-1, 1))
    is_link = np.where(
        radius_sum > 0, angles + radius_sum <= max_angle, cosines >= min_cosine
    )
    is_ambiguous = (radius_sum > 0) & ~is_link & (angles - radius_sum <= max_angle)
    ball_idx, query_idx = np.where(radii[a] > 0, [a, b], [b, a])[:, is_ambiguous]
    a, b = a[is_link], b[is_link]
    n_links = (
        np.bincount(a, weights[b], len(nodes)) + np.bincount(b, weights[a], len(nodes))
    ).astype(np.int64)
    matches = pa.table(
        {
            "node": nodes,
            "n_links": n_links,
            "root": nodes[label_components(a, b, len(nodes))],
        }
    )
    ambiguous = pa.table({"node": nodes[query_idx], "doubted_by": nodes[ball_idx]})
    return pa.concat_tables(
        [matches.filter(n_links > 0), ambiguous], promote_options="default"
    )
