"""Hierarchical partitioning of the feature space into regions that each fit in one task.

Nearest-neighbour search is local: the result for a building depends only on similar buildings.
Rows are therefore shuffled into regions of bounded size and processed per region. An oversized
region gets a router, fitted on a sample of its rows, that assigns all of its rows to smaller
child regions. Each level has a fan-out of up to a few hundred, so a few levels are enough for
any table. Routers and results are stored in DataFrames.

A region is identified by its path, such as '0/17/4'.
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from joulebook.functions.digests import row_digest
from joulebook.operators.joins import lookup_join
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import materialize_summary, stage

ROUTER_SAMPLE = 20_000
BLOCK_ROWS = 25_000

DIGEST = row_digest(["features"])
POINT_KEY = list(DIGEST)

# Assigns points to child regions, given the serialised router of their current region.
RouteFn = Callable[[pa.Table, bytes], pa.Table]


def partition_into_regions(
    points: DataFrame,
    max_rows: int,
    fit_router: Callable[[pa.Table], bytes],
    route: RouteFn,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions until no ``region`` has more than ``max_rows`` points.

    ``fit_router`` receives a sample of a region, with the full row count in ``region_rows``.
    Returns the reassigned points and one DataFrame of routers per level.
    """

    def build_router_row(sample: pa.Table) -> pa.Table:
        router = fit_router(sample.sort_by("digest_high"))
        return pa.table(
            {"region": sample["region"][:1], "router": pa.array([router], pa.binary())}
        )

    levels = []
    while True:
        region_sizes = summarize(points, ["region"], {"region_rows": "count(1)"})
        oversized_regions = materialize_summary(
            region_sizes.where(f"region_rows > {max_rows}")
        )
        if oversized_regions.isEmpty():
            return points, levels
        sample = lookup_join(points, oversized_regions, ["region"], "inner").where(
            f"pmod(xxhash64(digest_low, region), region_rows) < {ROUTER_SAMPLE}"
        )
        levels.append(
            stage(
                group_by_region(sample).applyInArrow(
                    build_router_row, "region string, router binary"
                )
            )
        )
        points = stage(route_one_level(points, levels[-1], route))


def route_one_level(points: DataFrame, routers: DataFrame, route: RouteFn) -> DataFrame:
    """Route points down one level. Points whose region has no router pass through unchanged."""

    def route_block(block: pa.Table, router: pa.Table) -> pa.Table:
        return route(block, router["router"][0].as_py())

    split_regions = materialize_summary(routers.select("region"))
    points_to_route, leaf_points = (
        lookup_join(points, split_regions, ["region"], how) for how in ("semi", "anti")
    )
    return cogroup_by_region(
        points_to_route, routers, route_block, points.schema
    ).unionByName(leaf_points)


def cogroup_by_region(
    points: DataFrame,
    reference_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup ``points`` and ``reference_df`` by region and apply ``func`` to each group.

    Any number of points may fall into one region. To handle this skew, they are salted into blocks
    of bounded size and the region's reference rows are replicated for each block.
    """
    block_counts = materialize_summary(
        summarize(points, ["region"], {"blocks": f"ceil(count(1) / {BLOCK_ROWS})"})
    )

    def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
        salted_df = derive_columns(
            lookup_join(df, block_counts, ["region"], "inner"), {"block": block_expr}
        ).drop("blocks")
        return group_by_region(salted_df, "block")

    return (
        group_by_block(points, "pmod(digest_low, blocks)")
        .cogroup(group_by_block(reference_df, "explode(sequence(0L, blocks - 1))"))
        .applyInArrow(
            lambda block, reference_rows: func(
                block.drop_columns("block"), reference_rows
            ),
            schema,
        )
    )


def group_by_region(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Repartition and group by region and any extra keys for compute-intensive work.

    The partition count is set explicitly because Spark would coalesce small partitions into one task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions, "region", *extra_keys).groupBy(
        "region", *extra_keys
    )


def apply_per_distinct_point(
    df: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to the deduplicated feature vectors and join the results back to all rows.

    Rows with identical features get identical results, and each vector is computed only once.
    """
    points = stage(derive_columns(df.select("features").distinct(), DIGEST))
    return lookup_join(
        derive_columns(df, DIGEST), stage(compute(points)), POINT_KEY
    ).drop(*POINT_KEY)


def assign_child_regions(points: pa.Table, child_idx: np.ndarray) -> pa.Table:
    """Append each point's child index to its region path."""
    paths = pc.binary_join_element_wise(
        points["region"], pa.array(child_idx).cast("string"), "/"
    )
    return points.set_column(points.schema.get_field_index("region"), "region", paths)


def make_region_rng(points: pa.Table, *seeds: int) -> np.random.Generator:
    """Create an RNG seeded only by ``seeds`` and the region, so task retries are deterministic."""
    return np.random.default_rng(
        [*seeds, zlib.crc32(points["region"][0].as_py().encode())]
    )
