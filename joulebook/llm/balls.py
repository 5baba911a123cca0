"""Group near-duplicate vectors under one representative without changing the similarity graph.

A ball consists of a leader and the vectors within a third of the angle threshold from it. By the
triangle inequality, all members match each other, and for most other vectors and balls the angle
to the leader determines whether they match all members or none. Only the ambiguous cases are
compared with individual members.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.llm.batches import with_arrow_columns
from joulebook.llm.quantisation import to_unit_vectors
from joulebook.operators.joins import lookup_join
from joulebook.operators.staging import create_local_df, stage

LEADERS_PER_BUCKET = 3

_MEMBERS = "leader long, node long, weight long, angle double"
# Added to every angle to allow for arccos rounding error near 1.
_ANGLE_TOLERANCE = 1e-6


def build_balls(
    nodes: DataFrame,
    with_vectors: Callable[[DataFrame], DataFrame],
    max_angle: float,
    max_bucket_size: int,
) -> DataFrame:
    """Build balls in buckets with more than ``max_bucket_size`` rows.

    ``nodes`` has ``node``, ``weight`` and ``bucket`` columns. Returns one row per member, including
    leaders, with its ``leader`` and the ``angle`` to it. Other vectors are omitted from the result
    and remain in the search unchanged.
    """
    member_dfs = [create_local_df(nodes.sparkSession, [], _MEMBERS)]
    unassigned = nodes
    for _ in range(LEADERS_PER_BUCKET):
        sampled_leader = F.min_by("node", F.xxhash64("node")).alias("leader")
        buckets = unassigned.groupBy("bucket").agg(
            F.count("*").alias("size"), sampled_leader
        )
        large_buckets = stage(
            buckets.where(F.col("size") > max_bucket_size).drop("size")
        )
        if large_buckets.isEmpty():
            break
        candidates = stage(lookup_join(unassigned, large_buckets, ["bucket"], "inner"))
        candidates = (
            stage(with_vectors(candidates)) if unassigned is nodes else candidates
        )
        centres = candidates.where("node = leader").select(
            "leader", F.col("embedding").alias("centre")
        )
        paired = lookup_join(candidates, centres, ["leader"])
        angles = with_arrow_columns(
            paired,
            [F.col("embedding"), F.col("centre")],
            _compute_angles,
            "angle double",
        )
        scored = stage(angles.drop("centre"))
        is_member = F.col("angle") <= max_angle / 3
        member_dfs.append(scored.where(is_member).select(*member_dfs[0].columns))
        unassigned = scored.where(~is_member).drop("leader", "angle")
    return reduce(DataFrame.union, member_dfs)


def build_ball_comparison_tasks(
    ambiguous_pairs: DataFrame, members: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tasks that compare each ball's members with its ambiguous match candidates.

    ``ambiguous_pairs`` has the ``leader`` and a candidate ``node`` with its ``weight``. A candidate
    that is itself a leader expands to its ball's members. Both sides are split into tiles, with
    negative tile ids on the candidate side.
    """
    leader_pairs = ambiguous_pairs.selectExpr("leader AS host", "node AS leader")
    ball_candidates = lookup_join(
        members, leader_pairs, ["leader"], "inner"
    ).selectExpr("host AS leader", "node", "weight")
    singleton_candidates = lookup_join(
        ambiguous_pairs,
        members.where("node = leader").select("node"),
        ["node"],
        "left_anti",
    )
    candidates = stage(ball_candidates.unionByName(singleton_candidates))

    def count_tiles(df: DataFrame, output_column: str) -> DataFrame:
        return df.groupBy("leader").agg(
            F.ceil(F.count("*") / tile_rows).alias(output_column)
        )

    def assign_tiles(df: DataFrame, tile_expr: str, other_tile_range: str) -> DataFrame:
        rows = lookup_join(df, tile_counts, ["leader"], "inner")
        return rows.selectExpr(
            "leader",
            "node",
            "weight",
            f"{tile_expr} AS tile",
            f"explode(sequence({other_tile_range})) AS other",
        )

    tile_counts = stage(
        count_tiles(candidates, "n_visiting").join(
            count_tiles(members, "n_hosting"), "leader"
        )
    )
    tiled_candidates = assign_tiles(
        candidates, "-1 - pmod(xxhash64(node), n_visiting)", "0, n_hosting - 1"
    )
    return tiled_candidates.union(
        assign_tiles(members, "pmod(xxhash64(node), n_hosting)", "-n_visiting, -1")
    )


def _compute_angles(vectors: pa.Array, centres: pa.Array) -> list[np.ndarray]:
    n_dims = vectors.value_lengths().to_numpy().max()
    cosines = (to_unit_vectors(vectors, n_dims) * to_unit_vectors(centres, n_dims)).sum(
        axis=1
    )
    return [np.arccos(cosines.clip(-1, 1)) + _ANGLE_TOLERANCE]
