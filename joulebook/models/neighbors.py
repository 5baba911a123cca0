"""Approximate k-nearest-neighbour regression that avoids an all-pairs comparison.

Training rows are partitioned into small regions by hierarchical k-means. A query probes the
regions with the nearest centres. The number of probes needed depends on the data, so recall is
measured against an exact search on a sample of queries. While recall is below the target, each
query keeps its current neighbours and probes more regions, but only those within its search
radius: a multiple of the distance to its current k-th neighbour.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from joulebook.functions.sql import quoted
from joulebook.models import regions
from joulebook.models.base import LABEL_COL, PREDICTION_COL, Regressor, PersistableModel
from joulebook.models.layout import Layout, get_layout
from joulebook.models.regions import (
    DIGEST,
    POINT_KEY,
    assign_child_regions,
    make_region_rng,
)
from joulebook.operators.joins import lookup_join
from joulebook.operators.matrices import Batches
from joulebook.operators.ordering import top_k
from joulebook.operators.reshape import derive_columns, summarize
from joulebook.operators.staging import materialize_summary, ensure_parallelism, stage

REGION_ROWS = 2_048
MAX_CENTERS = 512
RECALL_SAMPLE_SIZE = 256
# Broadcast threshold for the routers. Above this size, the queries are shuffled by region instead.
SHARED_ROUTER_BYTES = 128 * 2**20

_CANDIDATE_BATCH_SIZE = 2**21
_CHUNK_ROWS = 2_048
_SEARCH_GROWTH_FACTOR = 1.25
_INFINITY_SQL = "double('inf')"
_NEIGHBOR_SCHEMA = "digest_high bigint, digest_low bigint, neighbor_id bigint, neighbor_log double, distance double"


@dataclass(eq=False)
class NeighborsModel(PersistableModel):
    """A k-NN index: training rows partitioned by region, and the centres used to route queries."""

    k: int
    visits: int
    min_recall: float
    routers: Sequence[DataFrame]
    residents: DataFrame

    def neighbors(self, df: DataFrame) -> DataFrame:
        """Return each row once per neighbour, with the neighbour's rank, id and distance and the row's prediction."""
        layout = get_layout(df)
        prediction = {
            PREDICTION_COL: _inverse_distance_mean_sql(
                f"OVER (PARTITION BY {', '.join(POINT_KEY)})"
            )
        }
        return regions.apply_per_distinct_point(
            df, lambda points: derive_columns(self._search(points, layout), prediction)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layout = get_layout(dataset)
        prediction = {PREDICTION_COL: _inverse_distance_mean_sql()}
        return regions.apply_per_distinct_point(
            dataset,
            lambda points: summarize(
                self._search(points, layout), POINT_KEY, prediction
            ),
        )

    def _search(self, points: DataFrame, layout: Layout) -> DataFrame:
        probes = self._nearby_regions(points, layout, self.visits)
        if not self.routers:
            return self._best(self._matches(probes, layout))
        radii = self._true_radii(points, layout)
        neighbors = stage(self._best(self._matches(probes, layout)))
        visited = probes.select(*POINT_KEY, "region")
        visits = self.visits
        radius_factor = 1.0
        while _recall(neighbors, radii) < self.min_recall:
            visits = 2 * visits
            radius_factor = radius_factor * _SEARCH_GROWTH_FACTOR
            limit_exprs = {
                "reach": f"{radius_factor} * max(distance)",
                "bound": self._bound,
            }
            active_queries = summarize(neighbors, POINT_KEY, limit_exprs).where(
                "reach > 0"
            )
            nearby = self._nearby_regions(
                stage(points.join(active_queries, POINT_KEY)), layout, visits
            )
            probes = stage(
                nearby.where("gap <= reach").join(visited, visited.columns, "anti")
            )
            neighbors = stage(
                self._best(
                    self._matches(probes, layout).unionByName(
                        neighbors.drop("neighbor_rank")
                    )
                )
            )
            visited = visited.unionByName(probes.select(*visited.columns))
        return neighbors

    def _nearby_regions(
        self, points: DataFrame, layout: Layout, visits: int
    ) -> DataFrame:
        """Return one row per point and nearby ``region``, with the centre's distance (``gap``) and rank (``place``)."""
        queries = derive_columns(points, {"region": "'0'", "gap": "0D", "place": "1"})
        if not self.routers:
            return queries
        router_size_df = reduce(DataFrame.union, self.routers).selectExpr(
            "sum(octet_length(router))"
        )
        if router_size_df.first()[0] <= SHARED_ROUTER_BYTES:
            routers_bc = points.sparkSession.sparkContext.broadcast(
                [dict(level.collect()) for level in self.routers]
            )
            queries = ensure_parallelism(queries, "digest_low")
            routed = queries.mapInArrow(
                lambda batches: _route_all(layout, visits, routers_bc.value, batches),
                queries.schema,
            )
            try:
                return stage(routed)
            finally:
                routers_bc.destroy()
        for level in self.routers:
            routed = regions.route_one_level(
                queries, level, partial(_route, layout, visits)
            )
            queries = stage(top_k(routed, POINT_KEY, ["gap", "region"], visits))
        return queries

    def _matches(self, queries: DataFrame, layout: Layout) -> DataFrame:
        """Find the nearest training rows in each probed region, within the query's distance ``bound``.

        If the queries have no bound yet, it is computed from each query's nearest region.
        """

        def search_within_bounds(bounded_queries: DataFrame) -> DataFrame:
            probes = bounded_queries.select(*POINT_KEY, "features", "region", "bound")
            return regions.cogroup_by_region(
                probes,
                train_df,
                partial(_find_region_neighbors, layout, self.k),
                _NEIGHBOR_SCHEMA,
            )

        train_df = self.residents.drop(*POINT_KEY, "gap")
        if "bound" in queries.columns:
            return search_within_bounds(queries)
        initial_matches = search_within_bounds(
            derive_columns(queries.where("place = 1"), {"bound": _INFINITY_SQL})
        )
        if not self.routers:
            return initial_matches
        initial_matches = stage(initial_matches)
        bounds = stage(summarize(initial_matches, POINT_KEY, {"bound": self._bound}))
        remaining_probes = derive_columns(
            lookup_join(queries.where("place > 1"), bounds, POINT_KEY),
            {"bound": f"coalesce(bound, {_INFINITY_SQL})"},
        )
        return initial_matches.unionByName(search_within_bounds(remaining_probes))

    @property
    def _bound(self) -> str:
        """SQL for the pruning bound: the k-th neighbour's distance, or infinity with fewer than k matches."""
        return f"if(count(1) < {self.k}, {_INFINITY_SQL}, max(distance))"

    def _best(self, matches: DataFrame) -> DataFrame:
        return top_k(
            matches, POINT_KEY, ["distance", "neighbor_id"], self.k, "neighbor_rank"
        )

    def _true_radii(self, points: DataFrame, layout: Layout) -> DataFrame:
        """Compute the exact k-th neighbour distance for a sample of queries, in one scan of the training rows."""
        sample_queries = (
            points.orderBy("digest_low").limit(RECALL_SAMPLE_SIZE).toArrow()
        )
        k = self.k

        def scan(batches: Batches) -> Batches:
            for batch in batches if len(sample_queries) else ():
                yield from _find_region_neighbors(
                    layout, k, sample_queries, pa.Table.from_batches([batch])
                ).to_batches()

        nearest = top_k(
            self.residents.mapInArrow(scan, _NEIGHBOR_SCHEMA),
            POINT_KEY,
            ["distance"],
            k,
        )
        return materialize_summary(
            summarize(nearest, POINT_KEY, {"radius": "max(distance)"})
        )


@dataclass(eq=False)
class NearestNeighbors(Regressor):
    """Predicts the mean label of the ``k`` nearest training rows, weighted by inverse distance."""

    k: int = 9
    visits: int = 16
    min_recall: float = 0.96
    id_column: str = "report_id"

    def _fit(self, dataset: DataFrame) -> NeighborsModel:
        layout = get_layout(dataset)
        max_rows = max(REGION_ROWS, 4 * self.k)
        train_df = dataset.selectExpr(
            "features",
            f"bigint({quoted(self.id_column)}) AS neighbor_id",
            f"{LABEL_COL} AS neighbor_log",
        )
        # Distance ties are broken by the smaller id, so only the first k duplicates of a feature vector can be chosen.
        train_df = top_k(
            derive_columns(train_df, DIGEST), POINT_KEY, ["neighbor_id"], self.k
        ).drop("place")
        train_df = stage(derive_columns(train_df, {"region": "'0'", "gap": "0D"}))
        if train_df.isEmpty():
            raise ValueError("There are no rows to train on")
        partitioned_df, routers = regions.partition_into_regions(
            train_df,
            max_rows,
            partial(_fit_centers, layout, max_rows / 8),
            partial(_route, layout, 1),
        )
        return NeighborsModel(
            self.k, max(self.visits, self.k), self.min_recall, routers, partitioned_df
        )


def _recall(neighbors: DataFrame, radii: DataFrame) -> float:
    """Estimate recall as the fraction of the sampled queries' matches that are true neighbours."""
    hit_expr = "int(distance <= radius + 1e-6)"
    return (
        lookup_join(neighbors, radii, POINT_KEY, "inner")
        .selectExpr(f"coalesce(avg({hit_expr}), 1D)")
        .first()[0]
    )


def _inverse_distance_mean_sql(window: str = "") -> str:
    """Build SQL for the inverse-distance weighted mean. If there are exact matches, only those are averaged."""
    exact_match_mean = f"avg(if(distance = 0, neighbor_log, NULL)) {window}"
    weight = "try_divide(1, distance)"
    return f"coalesce({exact_match_mean}, sum({weight} * neighbor_log) {window} / sum({weight}) {window})"


def _find_k_nearest(
    queries: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's k nearest rows as flat arrays of query indices, row indices and distances."""
    k = min(k, len(rows))
    squared_norms = (rows * rows).sum(axis=1)
    neighbor_idx, distances = [], []
    for start in range(0, len(queries), _CHUNK_ROWS):
        chunk = queries[start : start + _CHUNK_ROWS]
        neighbor_idx.append(
            np.argpartition(squared_norms - 2 * chunk @ rows.T, k - 1, axis=1)[
                :, :k
            ].copy()
        )
        distances.append(
            np.linalg.norm(rows[neighbor_idx[-1]] - chunk[:, None], axis=2)
        )
    query_idx = np.repeat(np.arange(len(queries)), k)
    return (
        query_idx,
        np.concatenate(neighbor_idx).ravel(),
        np.concatenate(distances).ravel(),
    )


def _fit_centers(
    layout: Layout, rows_per_center: float, sample: pa.Table, steps: int = 6
) -> bytes:
    """Fit and serialise the k-means centres of a region, dropping empty clusters."""
    features = layout.expand(sample["features"])
    n_centers = min(
        math.ceil(sample["region_rows"][0].as_py() / rows_per_center), MAX_CENTERS
    )
    centers = np.unique(
        make_region_rng(sample).permutation(features)[:n_centers], axis=0
    )
    for step in range(steps + 1):
        nearest = np.argmin(
            (centers * centers).sum(axis=1) - 2 * features @ centers.T, axis=1
        )
        nonempty, assignments, sizes = np.unique(
            nearest, return_inverse=True, return_counts=True
        )
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in features.T]
        )
        centers = sums / sizes[:, None] if step < steps else centers[nonempty]
    return centers.tobytes()


def _route(layout: Layout, visits: int, points: pa.Table, router: bytes) -> pa.Table:
    """Route each point to its ``visits`` nearest child regions, setting ``gap`` to the distance to each centre."""
    centers = np.frombuffer(router).reshape(-1, len(layout.names))
    query_idx, child_idx, distances = _find_k_nearest(
        layout.expand(points["features"]), centers, visits
    )
    routed = assign_child_regions(points.take(query_idx), child_idx)
    return routed.set_column(
        routed.schema.get_field_index("gap"), "gap", pa.array(distances)
    )


def _route_all(
    layout: Layout,
    visits: int,
    routers: Sequence[Mapping[str, bytes]],
    batches: Batches,
) -> Batches:
    """Route points through all levels in one pass. Region ids follow name order, so ties are broken by name."""
    centers = {
        k: np.frombuffer(v).reshape(-1, len(layout.names))
        for level in routers
        for k, v in level.items()
    }
    children = {
        name: [f"{name}/{child}" for child in range(len(matrix))]
        for name, matrix in centers.items()
    }
    names = sorted(
        ["0", *(child for child_names in children.values() for child in child_names)]
    )
    region_ids = {name: i for i, name in enumerate(names)}
    paths = pa.array(names)
    levels = [
        {
            region_ids[name]: (
                centers[name],
                np.array([region_ids[child] for child in children[name]]),
            )
            for name in level
        }
        for level in routers
    ]
    chunk_size = max(
        _CANDIDATE_BATCH_SIZE
        // min(visits, len(names))
        // min(visits, max(map(len, centers.values()))),
        1,
    )
    for points in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        features = layout.expand(points["features"])
        frontier = np.zeros((len(features), 1), int)
        distances = np.zeros((len(features), 1))
        for level in levels:
            frontier, distances = _expand_regions(
                features, frontier, distances, level, visits
            )
        query_idx, ranks = np.nonzero(frontier >= 0)
        routed = {
            "region": paths.take(frontier[query_idx, ranks]),
            "gap": distances[query_idx, ranks],
            "place": ranks + 1,
        }
        columns = [
            routed[name] if name in routed else points[name].take(query_idx)
            for name in points.schema.names
        ]
        yield pa.record_batch(columns, points.schema.names).cast(points.schema)


def _expand_regions(
    rows: np.ndarray,
    reached: np.ndarray,
    center_distances: np.ndarray,
    level: Mapping[int, tuple],
    visits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each row's split regions with their children and keep the ``visits`` nearest. Region id -1 is padding."""
    fanout = min(visits, max(len(centers) for centers, _ in level.values()))
    candidates = np.full((reached.size, fanout), -1)
    distances = np.full((reached.size, fanout), np.inf)
    candidates[:, 0], distances[:, 0] = reached.ravel(), center_distances.ravel()
    sort_idx = np.argsort(reached, axis=None)
    parents, starts = np.unique(reached.ravel()[sort_idx], return_index=True)
    for parent, probe_idx in zip(
        parents.tolist(), np.split(sort_idx, starts[1:]), strict=True
    ):
        if parent in level:
            centers, children = level[parent]
            query_idx, child_idx, child_distances = _find_k_nearest(
                rows[probe_idx // reached.shape[1]], centers, visits
            )
            target_idx = probe_idx[query_idx], np.arange(len(child_idx)) % min(
                visits, len(centers)
            )
            candidates[target_idx], distances[target_idx] = (
                children[child_idx],
                child_distances,
            )
    candidates = candidates.reshape(len(rows), -1)
    distances = distances.reshape(len(rows), -1)
    nearest = np.lexsort([candidates, distances])[:, :visits]
    return np.take_along_axis(candidates, nearest, 1), np.take_along_axis(
        distances, nearest, 1
    )


def _find_region_neighbors(
    layout: Layout, k: int, queries: pa.Table, residents: pa.Table
) -> pa.Table:
    query_idx, neighbor_idx, distances = _find_k_nearest(
        layout.expand(queries["features"]), layout.expand(residents["features"]), k
    )
    if "bound" in queries.column_names:
        within_bound = distances <= queries["bound"].to_numpy()[query_idx]
        query_idx, neighbor_idx, distances = (
            query_idx[within_bound],
            neighbor_idx[within_bound],
            distances[within_bound],
        )
    columns = {name: queries[name].take(query_idx) for name in POINT_KEY}
    columns |= {
        name: residents[name].take(neighbor_idx)
        for name in ("neighbor_id", "neighbor_log")
    }
    return pa.table(columns | {"distance": distances})
