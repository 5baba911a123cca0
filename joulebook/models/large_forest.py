"""Distributed random forests that are too large for one process, trained and stored as a DataFrame.

The *top trees* (the upper levels of each tree) are trained together, one level per pass: Spark aggregates
histograms for every node with too many rows for one task. Rows are then shuffled by top-tree leaf, and each
size-bounded group trains a *subtree*. For inference, rows are shuffled to their subtrees in the same way and
the per-tree predictions are aggregated.

Bootstrap weights are derived from the row hash and the tree, and each node's feature subset from its path, so
the trees depend on neither the top-tree boundary nor the partitioning.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joulebook.models.base import LABEL_COL, PREDICTION_COL, PersistableModel
from joulebook.models.cuts import (
    CACHED_CELLS,
    LEAF,
    NODE_DTYPE,
    FeatureBins,
    first_child_indices,
    make_leaf_nodes,
    pack_sums,
    take_unchecked,
    run_start_mask,
    splitmix64,
    pruned_node_values,
)
from joulebook.models.layout import Layout, get_layout
from joulebook.operators.matrices import Batches, as_lists, as_matrix, sum_batches
from joulebook.operators.reshape import summarize
from joulebook.operators.staging import stage, compute_num_tasks

BLOCK_ROWS = 2**18
BRANCH_ROWS = 200_000
# Minimum number of subtrees per tree, unless there are at least this many whole trees per core.
MIN_BRANCHES = 4
# Number of (row, tree) pairs per training or scoring task.
VOTES_PER_TASK = 4_000_000
# Sample size for computing bin thresholds, as in Spark ML. Splits are still selected using all rows.
THRESHOLD_SAMPLE_ROWS = 10_000
# The label range is quantized into this many steps, matching the precision of a 32-bit float.
LABEL_QUANTIZATION_STEPS = 2**24

_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16)
_HISTOGRAM_COLUMNS = ("node", "cell", "weight", "total")
_SPLIT_COLUMNS = ("node", "cut", "gain", "weight", "total")


class ForestConfig(NamedTuple):
    """Random forest hyperparameters. ``n_offered`` is the number of candidate features per node."""

    n_trees: int
    max_depth: int
    min_leaf: int
    n_offered: int
    max_bins: int
    seed: int


class TreeFrontier(NamedTuple):
    """Seeds, sample weight sums and label sums for the nodes at a tree's current deepest level."""

    seeds: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    def divided(self, splits: Sequence[np.ndarray]) -> tuple[np.ndarray, Self]:
        """Apply the splits and return this level's nodes and the next frontier."""
        (parents, split_bins, gain, *left_sums), nodes = splits, make_leaf_nodes(
            self.weights, self.totals
        )
        nodes["cut"][parents], nodes["reduction"][parents] = split_bins, gain
        seeds = splitmix64(
            self.seeds[parents, None] + np.arange(2, dtype=np.uint64)
        ).ravel()
        sums = [
            np.column_stack([left, total[parents] - left]).ravel()
            for left, total in zip(left_sums, self[1:])
        ]
        return nodes, TreeFrontier(seeds, *sums)


@dataclass(eq=False)
class LargeForest:
    """A fitted forest: all top-tree nodes, their root offsets, and a DataFrame with one row per subtree."""

    cells: FeatureBins
    bounds: Sequence[float]
    trunks: np.ndarray
    roots: np.ndarray
    branches: DataFrame


@dataclass(eq=False)
class LargeForestModel(PersistableModel):
    """Averages the first ``n_trees`` trees of a forest, each pruned by ``max_depth`` and ``min_split``."""

    forest: LargeForest
    n_trees: int
    max_depth: int
    min_split: int = 2

    def importances(self, layout: Layout) -> np.ndarray:
        """Return each feature's fraction of the total squared error reduction."""
        features = self.forest.cells.table[0]
        min_split = self.min_split
        n_features = len(layout.names)

        def sum_gains(nodes: np.ndarray) -> np.ndarray:
            splits = nodes.compress(
                (nodes["cut"] != LEAF) & (nodes["rows"] >= min_split)
            )
            return np.bincount(features[splits["cut"]], splits["reduction"], n_features)

        def sum_batch_gains(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                sum_gains(_deserialize_records(packed.as_py(), NODE_DTYPE))
                for packed in batch["packed"]
            )

        total = sum_gains(self.forest.trunks) + sum_batches(
            self.forest.branches.select("packed"), sum_batch_gains, (n_features,)
        )
        return total / (total.sum() or 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = with_votes(dataset, [self])
        return scored_df.withColumn(PREDICTION_COL, F.col("predictions")[0]).drop(
            "predictions"
        )


def fit_forest(
    train_df: DataFrame, n_rows: int, bounds: Sequence[float], config: ForestConfig
) -> LargeForest:
    """Train each tree on its own bootstrap sample of all rows. Labels must lie within ``bounds``."""
    spark = train_df.sparkSession
    bins = FeatureBins.of(
        sample_threshold_rows(train_df, n_rows, config.max_bins, config.seed),
        get_layout(train_df),
        config.max_bins,
    )
    trainer = _Growth(bins, bounds, config)
    keyed_df = with_sampling_key(
        train_df, compute_num_tasks(spark, n_rows, BLOCK_ROWS), config.seed
    )
    blocks = stage(keyed_df.mapInArrow(trainer.block, "packed binary"))
    use_whole_trees = (
        n_rows <= BRANCH_ROWS
        and config.n_trees >= MIN_BRANCHES * spark.sparkContext.defaultParallelism
    )
    max_rows = (
        BRANCH_ROWS if use_whole_trees else min(BRANCH_ROWS, n_rows / MIN_BRANCHES)
    )
    top_trees, subtree_roots = _grow_top_trees(blocks, trainer, max_rows)
    n_tasks = compute_num_tasks(spark, n_rows * config.n_trees, VOTES_PER_TASK)
    assignments = _assign_subtrees_to_tasks(
        {
            (tree, node): float(top_trees[tree]["rows"][node])
            for tree, node in subtree_roots
        },
        n_tasks,
    )
    routed_df = blocks.mapInArrow(
        partial(trainer.deal, top_trees, assignments),
        "task int, tree long, node long, packed binary",
    )
    grouped_df = routed_df.repartitionById(n_tasks, "task").sortWithinPartitions(
        "tree", "node"
    )
    subtrees_df = grouped_df.mapInArrow(
        partial(trainer.branches, subtree_roots),
        "tree long, node long, depth long, packed binary",
    )
    root_offsets = np.cumsum([0, *map(len, top_trees[:-1])])
    return LargeForest(
        bins, bounds, np.concatenate(top_trees), root_offsets, stage(subtrees_df)
    )


def sample_threshold_rows(
    train_df: DataFrame, n_rows: int, max_bins: int, seed: int
) -> np.ndarray:
    """Sample features for computing bin thresholds by taking the rows with the lowest hashes.

    First tries a hash range expected to hold twice the sample size, which limits the rows each task returns.
    """
    hashed_df = _with_row_hash(train_df, seed)
    sample_size = max(THRESHOLD_SAMPLE_ROWS, max_bins**2)
    prefiltered = (
        [hashed_df.where(f"hash < {2**65 * sample_size // n_rows - 2**63}L")]
        if n_rows > 2 * sample_size
        else []
    )
    for candidate_df in (*prefiltered, hashed_df):
        if (
            len(sample := candidate_df.orderBy("hash").limit(sample_size).toArrow())
            == sample_size
        ):
            break
    return as_matrix(sample["features"])


def with_sampling_key(train_df: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Return features and labels with a random ``key``. Duplicates are numbered so they are sampled independently."""
    key_expr = (
        "xxhash64(hash, row_number() OVER (PARTITION BY hash ORDER BY hash)) AS key"
    )
    return (
        _with_row_hash(train_df, seed)
        .repartition(n_tasks, "hash")
        .selectExpr("features", LABEL_COL, key_expr)
    )


def _with_row_hash(train_df: DataFrame, seed: int) -> DataFrame:
    return train_df.selectExpr("features", LABEL_COL, f"xxhash64({seed}, *) AS hash")


def with_votes(df: DataFrame, models: Sequence[LargeForestModel]) -> DataFrame:
    """Add a ``predictions`` array with one entry per model. Models backed by the same forest share shuffles."""
    indexed_df = scored_df = stage(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    predictions, mean_cols = {}, []
    for forest in dict.fromkeys(model.forest for model in models):
        forest_models = [model for model in models if model.forest is forest]
        mean_cols.append(f"_means_{len(mean_cols)}")
        scored_df = scored_df.join(
            stage(
                _average_tree_predictions(indexed_df, forest_models)
            ).withColumnRenamed("means", mean_cols[-1]),
            "_row",
        )
        predictions |= {
            model: F.col(mean_cols[-1])[i] for i, model in enumerate(forest_models)
        }
    return (
        scored_df.withColumn("predictions", F.array(*map(predictions.get, models)))
        .sort("_row")
        .drop("_row", *mean_cols)
    )


def _assign_subtrees_to_tasks(
    sizes: dict[tuple[int, int], float], n_tasks: int
) -> dict[tuple[int, int], int]:
    """Greedily assign each subtree, largest first, to the task with the fewest rows."""
    loads = [(0.0, task) for task in range(n_tasks)]
    assignments = {}
    for subtree in sorted(sizes, key=sizes.get, reverse=True):
        load, assignments[subtree] = loads[0]
        heapq.heapreplace(loads, (load + sizes[subtree], assignments[subtree]))
    return assignments


def _grow_top_trees(
    blocks: DataFrame, trainer: "_Growth", max_rows: float
) -> tuple[list[np.ndarray], dict]:
    """Split nodes larger than ``max_rows``. Return the top trees and each subtree's (depth, seed) by (tree, node)."""
    root_sums = sum_batches(blocks, trainer.root_sums, (len(trainer.seeds), 2)).astype(
        np.int64
    )
    levels = [
        TreeFrontier(seed, *sums)
        for seed, sums in zip(
            trainer.seeds[:, None], root_sums[:, :, None], strict=True
        )
    ]
    top_trees = [make_leaf_nodes(*level[1:]) for level in levels]
    subtree_roots = {}
    for depth in range(trainer.recipe.max_depth):
        for tree, level in enumerate(levels):
            for node in np.flatnonzero(level.weights <= max_rows).tolist():
                subtree_roots[tree, len(top_trees[tree]) - len(level.seeds) + node] = (
                    depth,
                    int(level.seeds[node]),
                )
        if not any((level.weights > max_rows).any() for level in levels):
            break
        schema = "tree long, node long, cell long, weight long, total long"
        histograms_df = blocks.mapInArrow(
            partial(trainer.cell_sums, top_trees, levels, max_rows), schema
        ).repartition("tree")
        histograms_df = summarize(
            histograms_df,
            ["tree", "node", "cell"],
            {"weight": "sum(weight)", "total": "sum(total)"},
        )
        schema = "tree long, node long, cut long, gain double, weight long, total long"
        best_splits = histograms_df.groupBy("tree").applyInArrow(
            lambda group: trainer.trunk_cuts(levels, group), schema
        )
        best_splits = best_splits.toArrow().sort_by("node")
        trees, *splits = (
            best_splits[name].to_numpy() for name in ("tree", *_SPLIT_COLUMNS)
        )
        for tree, level in enumerate(levels):
            nodes, levels[tree] = level.divided(
                [column[trees == tree] for column in splits]
            )
            upper_nodes = top_trees[tree][: len(top_trees[tree]) - len(nodes)]
            top_trees[tree] = np.concatenate(
                [upper_nodes, nodes, make_leaf_nodes(*levels[tree][1:])]
            )
    return top_trees, subtree_roots


@dataclass(eq=False)
class _Growth:
    """Executor-side steps of forest training."""

    cells: FeatureBins
    bounds: Sequence[float]
    recipe: ForestConfig

    def __post_init__(self) -> None:
        self.seeds = np.random.default_rng(self.recipe.seed).integers(
            2**64, size=self.recipe.n_trees, dtype=np.uint64
        )
        self.keyed = np.dtype([self.cells.field, ("label", "i4"), ("key", "u8")])
        self.weighed = np.dtype([self.cells.field, ("label", "i4"), ("weight", "u1")])

    def block(self, batches: Batches) -> Batches:
        """Serialize a partition into one binary block with binned features and quantized labels."""
        (low, high), chunks = self.bounds, []
        for batch in filter(len, batches):
            quantized_labels = np.rint(
                (batch[LABEL_COL].to_numpy() - low)
                / (high - low or 1)
                * LABEL_QUANTIZATION_STEPS
            )
            codes = self.cells.encode(as_matrix(batch["features"]))
            chunks.append(
                _records(
                    self.keyed,
                    codes,
                    quantized_labels,
                    batch["key"].to_numpy().view(np.uint64),
                )
            )
        if chunks:
            yield pa.record_batch(
                {"packed": [_serialize_records(np.concatenate(chunks))]}
            )

    def root_sums(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the total weight and weighted label sum of each tree's bootstrap sample."""
        sums = np.zeros((len(self.seeds), 2))
        for tree, _, labels, weights in self._samples([batch], range(len(self.seeds))):
            sums[tree] += weights.sum(), weights @ labels
        return sums

    def cell_sums(
        self,
        top_trees: list[np.ndarray],
        levels: list[TreeFrontier],
        max_rows: float,
        batches: Batches,
    ) -> Batches:
        """Yield per-block histograms for nodes larger than ``max_rows``. Node indices are relative to their level."""
        oversized = {
            tree: np.flatnonzero(level.weights > max_rows)
            for tree, level in enumerate(levels)
        }
        for tree, codes, labels, weights in self._samples(
            batches, [tree for tree in oversized if len(oversized[tree])]
        ):
            by_leaf = self.cells.rows_by_leaf(
                top_trees[tree], codes, np.flatnonzero(weights)
            )
            seeds = levels[tree].seeds
            feature_subsets = self.cells.offered(seeds, self.recipe.n_offered)
            histograms = []
            for node in oversized[tree]:
                if (
                    rows := by_leaf.get(len(top_trees[tree]) - len(seeds) + node)
                ) is not None:
                    row_weights = weights[rows]
                    sums = self.cells.node_sums(
                        codes.take(rows, axis=0),
                        row_weights,
                        row_weights * labels[rows],
                        feature_subsets[node],
                    )
                    histograms.append(np.stack(np.broadcast_arrays(tree, node, *sums)))
            if histograms:
                yield pa.record_batch(
                    list(np.hstack(histograms)), ["tree", *_HISTOGRAM_COLUMNS]
                )

    def trunk_cuts(self, levels: list[TreeFrontier], histograms: pa.Table) -> pa.Table:
        """Find the best splits for one tree's oversized nodes."""
        tree, histograms = histograms["tree"][0].as_py(), histograms.sort_by(
            [("node", "ascending"), ("cell", "ascending")]
        )
        columns = tuple(histograms[name].to_numpy() for name in _HISTOGRAM_COLUMNS)
        splits = self.cells.best_cuts(columns, *levels[tree][1:], self.recipe.min_leaf)
        return pa.table(
            [np.full(len(splits[0]), tree), *splits], ["tree", *_SPLIT_COLUMNS]
        )

    def deal(
        self, top_trees: list[np.ndarray], assignments: dict, batches: Batches
    ) -> Batches:
        """Group each block's rows by subtree and tag each group with its assigned task."""
        for tree, codes, labels, weights in self._samples(
            batches, range(len(top_trees))
        ):
            records = _records(self.weighed, codes, labels, weights)
            by_leaf = self.cells.rows_by_leaf(
                top_trees[tree], codes, np.flatnonzero(weights)
            )
            if chunks := {
                node: _serialize_records(records.take(rows))
                for node, rows in by_leaf.items()
                if (tree, node) in assignments
            }:
                columns = {
                    "tree": [tree] * len(chunks),
                    "node": [*chunks],
                    "packed": [*chunks.values()],
                }
                yield pa.record_batch(
                    {
                        "task": pa.array(
                            [assignments[tree, node] for node in chunks], "int32"
                        ),
                        **columns,
                    }
                )

    def branches(self, subtree_roots: dict, batches: Batches) -> Batches:
        """Train one task's subtrees sequentially."""
        for _, chunks in groupby(_rows(batches), itemgetter("tree", "node")):
            yield from self.branch(
                subtree_roots, pa.Table.from_pylist(list(chunks))
            ).to_batches()

    def branch(self, subtree_roots: dict, chunks: pa.Table) -> pa.Table:
        """Train one subtree on its rows, level by level."""
        tree = chunks["tree"][0].as_py()
        node = chunks["node"][0].as_py()
        records = np.concatenate(
            [
                _deserialize_records(chunk.as_py(), self.weighed)
                for chunk in chunks["packed"]
            ]
        )
        codes = np.ascontiguousarray(records["codes"])
        weights = records["weight"].astype(np.int64)
        weighted_labels, (depth, seed) = (
            weights * records["label"],
            subtree_roots[tree, node],
        )
        level = TreeFrontier(
            np.array([seed], np.uint64),
            weights.sum(keepdims=True),
            weighted_labels.sum(keepdims=True),
        )
        built_levels = []
        packed_sums = pack_sums(weights, weighted_labels)
        rows = np.arange(len(codes))
        node_ids = np.zeros(len(codes), np.int64)
        while depth + len(built_levels) < self.recipe.max_depth:
            sizes = np.bincount(node_ids, minlength=len(level.seeds))
            is_splittable = (sizes > 1) & (level.weights >= 2 * self.recipe.min_leaf)
            if not is_splittable.any():
                break
            by_node = np.sort(
                (node_ids << 32 | rows).compress(
                    take_unchecked(is_splittable, node_ids)
                )
            )
            rows = by_node & 2**32 - 1
            node_ids = by_node >> 32
            nodes, level = level.divided(
                self._level_cuts(level, sizes * is_splittable, rows, codes, packed_sums)
            )
            built_levels.append(nodes)
            active = np.flatnonzero(
                (splits := take_unchecked(nodes["cut"].astype(np.intp), node_ids))
                != LEAF
            )
            rows = take_unchecked(rows, active)
            node_ids = take_unchecked(node_ids, active)
            splits = take_unchecked(splits, active)
            node_ids = take_unchecked(
                first_child_indices(nodes) - 1, node_ids
            ) + self.cells.goes_second(codes, rows, splits)
        packed = _serialize_records(
            np.concatenate([*built_levels, make_leaf_nodes(*level[1:])])
        )
        return pa.table(
            {"tree": [tree], "node": [node], "depth": [depth], "packed": [packed]}
        )

    def _level_cuts(
        self,
        level: TreeFrontier,
        sizes: np.ndarray,
        rows: np.ndarray,
        codes: np.ndarray,
        packed_sums: np.ndarray,
    ) -> list[np.ndarray]:
        """Find a level's best splits in batches. ``rows`` holds row indices ordered by node, ``sizes`` their counts."""
        splittable_nodes = np.flatnonzero(sizes)
        batch_size = max(CACHED_CELLS // self.cells.table.shape[1], 1)
        batch_splits, offset = [], 0
        for start in range(0, len(splittable_nodes), batch_size):
            nodes = splittable_nodes[start : start + batch_size]
            node_ids = np.arange(len(nodes)).repeat(sizes[nodes])
            batch_rows = rows[offset : offset + len(node_ids)]
            offset = offset + len(node_ids)
            candidate_bins = self.cells.offered_cells(
                level.seeds[nodes], self.recipe.n_offered
            )
            histograms = self.cells.sums(
                take_unchecked(codes, batch_rows, axis=0),
                take_unchecked(packed_sums, batch_rows),
                node_ids,
                candidate_bins,
            )
            split_nodes, *rest = self.cells.best_cuts(
                histograms,
                level.weights[nodes],
                level.totals[nodes],
                self.recipe.min_leaf,
            )
            batch_splits.append((nodes[split_nodes], *rest))
        return [np.concatenate(column) for column in zip(*batch_splits, strict=True)]

    def _samples(self, batches: Batches, trees: Sequence[int]) -> Iterator[tuple]:
        """Yield (tree index, bin codes, labels, bootstrap weights) for each block and tree."""
        for row in _rows(batches):
            records = _deserialize_records(row["packed"], self.keyed)
            codes, labels, keys = (
                np.ascontiguousarray(records[name]) for name in self.keyed.names
            )
            for tree in trees:
                yield tree, codes, labels, _POISSON_LOOKUP[
                    (splitmix64(keys ^ self.seeds[tree]) >> 48).view(np.int64)
                ]


def _average_tree_predictions(
    rows: DataFrame, models: Sequence[LargeForestModel]
) -> DataFrame:
    """Return each model's mean prediction per ``_row`` as ``means``. All models must share one forest."""
    forest = models[0].forest
    tree_counts = np.array([model.n_trees for model in models])
    bins, (low, high), block_rows = forest.cells, forest.bounds, BLOCK_ROWS
    top_trees = np.split(forest.trunks, forest.roots[1:])[: tree_counts.max()]
    limits, limit_indices = np.unique(
        [(model.max_depth, model.min_split) for model in models],
        axis=0,
        return_inverse=True,
    )
    input_dtype = np.dtype([bins.field, ("place", "u4")])
    prediction_dtype = np.dtype([("place", "u4"), ("value", "i4", (len(limits),))])

    def encode_batches(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            blocks, offsets = np.divmod(batch["_row"].to_numpy(), block_rows)
            records = _records(
                input_dtype, bins.encode(as_matrix(batch["features"])), offsets
            )
            starts = np.flatnonzero(run_start_mask(blocks))
            yield from zip(
                blocks[starts].tolist(), np.split(records, starts[1:]), strict=True
            )

    def route_to_subtrees(batches: Batches) -> Batches:
        for block, chunks in groupby(encode_batches(batches), itemgetter(0)):
            records = np.concatenate([chunk for _, chunk in chunks])
            codes = np.ascontiguousarray(records["codes"])
            for tree, top_tree in enumerate(top_trees):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "tree": tree,
                            "node": node,
                            "block": block,
                            "packed": _serialize_records(records.take(leaf_rows)),
                        }
                        for node, leaf_rows in bins.rows_by_leaf(
                            top_tree, codes, np.arange(len(codes))
                        ).items()
                    ]
                )

    def predict_subtree(chunks: Iterator[dict]) -> Batches:
        first = next(chunks)
        top_tree = top_trees[first["tree"]]
        node = first["node"]
        if first["block"] is None:
            if (second := next(chunks, None)) is None:
                return
            subtree = _deserialize_records(first["packed"], NODE_DTYPE)
            chunks = chain([second], chunks)
        else:
            subtree = top_tree[node : node + 1]
            chunks = chain([first], chunks)
        inherited_values = pruned_node_values(
            top_tree, limits, 0, top_tree["value"][0]
        )[node]
        values = pruned_node_values(
            subtree, limits, first["depth"] or 0, inherited_values
        )
        routing_table = bins.signposts(subtree)
        for chunk in chunks:
            inputs = _deserialize_records(chunk["packed"], input_dtype)
            predictions = _records(
                prediction_dtype,
                inputs["place"],
                take_unchecked(
                    values, bins.leaves(routing_table, inputs["codes"]), axis=0
                ),
            )
            yield pa.record_batch(
                {
                    "block": [chunk["block"]],
                    "tree": [chunk["tree"]],
                    "packed": [_serialize_records(predictions)],
                }
            )

    def average_block(chunks: Iterator[dict]) -> Batches:
        totals = np.zeros((len(tree_counts), block_rows), np.int64)
        is_scored = np.zeros(block_rows, bool)
        for chunk in chunks:
            predictions = _deserialize_records(chunk["packed"], prediction_dtype)
            is_scored[offsets := predictions["place"].astype(np.intp)] = True
            for model_index in np.flatnonzero(chunk["tree"] < tree_counts):
                totals[model_index][offsets] += predictions["value"][
                    :, limit_indices.flat[model_index]
                ]
        offsets = np.flatnonzero(is_scored)
        means = (
            low
            + totals.T[offsets] / tree_counts / LABEL_QUANTIZATION_STEPS * (high - low)
        ).clip(low, high)
        yield pa.record_batch(
            {"_row": chunk["block"] * block_rows + offsets, "means": as_lists(means)}
        )

    n_tasks = compute_num_tasks(
        rows.sparkSession, rows.count() * len(top_trees), VOTES_PER_TASK
    )
    routed_df = rows.select("_row", "features").mapInArrow(
        route_to_subtrees, "tree long, node long, block long, packed binary"
    )
    # Subtree rows have a null block, so each sorts ahead of the input rows it scores.
    combined_df = routed_df.unionByName(
        forest.branches.where(f"tree < {len(top_trees)}"), allowMissingColumns=True
    )
    # Corresponding nodes have similar sizes across trees, so distribute the trees round-robin to limit skew.
    combined_df = combined_df.repartitionById(
        n_tasks, F.expr(f"int(pmod(tree + hash(node), {n_tasks}))")
    )
    predictions_df = _stream_groups(
        combined_df,
        ["tree", "node"],
        "block",
        predict_subtree,
        "block long, tree long, packed binary",
    )
    return _stream_groups(
        predictions_df.repartition(n_tasks, "block"),
        ["block"],
        "tree",
        average_block,
        "_row long, means array<double>",
    )


def _stream_groups(
    df: DataFrame,
    keys: list[str],
    sort_col: str,
    func: Callable[[Iterator[dict]], Batches],
    schema: str,
) -> DataFrame:
    """Stream each group in a partition through ``func`` row by row, keeping memory low for any group size."""

    def process_partition(batches: Batches) -> Batches:
        for _, group in groupby(_rows(batches), itemgetter(*keys)):
            yield from func(group)

    return df.sortWithinPartitions(*keys, sort_col).mapInArrow(
        process_partition, schema
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns, strict=True):
        records[name] = column
    return records


def _serialize_records(records: np.ndarray) -> bytes:
    """Serialize records to compressed bytes. Byte shuffling greatly improves the compression ratio."""
    shuffled_bytes = records.view(np.uint8).reshape(len(records), -1).T.copy().tobytes()
    return len(shuffled_bytes).to_bytes(8) + pa.compress(
        shuffled_bytes, "zstd", asbytes=True
    )


def _deserialize_records(packed: bytes, kind: np.dtype) -> np.ndarray:
    shuffled_bytes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8
    )
    return shuffled_bytes.reshape(kind.itemsize, -1).T.flatten().view(kind)
