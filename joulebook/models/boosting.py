"""Histogram-based gradient-boosted trees, trained on binned rows cached on the executors.

Each tree level takes one pass, in which Spark sums the residuals of all sampled rows per node and bin. Only the
smaller child of each split is aggregated, since its sibling follows by histogram subtraction. Boosters with different
hyperparameters share their passes. Residuals are integers and sampling is based on a row hash, so the trees do not
depend on the partitioning.

Only the residuals change from tree to tree. If the checkpoint folder is mounted, the codes and keys of large blocks
are therefore written to it once, and tasks memory-map them instead of receiving them in every pass.
"""

import gc
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from joulebook.models import trees
from joulebook.models.base import LABEL_COL
from joulebook.models.bundles import FeatureBundles, predict_leaf_values
from joulebook.models.cuts import (
    LEAF,
    FeatureBins,
    first_child_indices,
    make_leaf_nodes,
    pack_sums,
    take_unchecked,
    unpack_sums,
)
from joulebook.models.large_forest import (
    LABEL_QUANTIZATION_STEPS,
    TreeFrontier,
    with_sampling_key,
    sample_threshold_rows,
)
from joulebook.models.layout import Layout, get_layout
from joulebook.operators.matrices import FAN_IN, Batches, as_matrix
from joulebook.operators.staging import compute_num_tasks
from joulebook.sources.folders import enable_checkpoints, mounted_scratch

BLOCK_ROWS = 2**18
MIN_TASKS = 2
# The minimum number of rows that justifies a task's overhead, and the maximum number of rows per task.
MIN_TASK_ROWS = 60_000
TASK_ROWS = 2_000_000
# The maximum number of histogram bins across all nodes in one level of a tree.
LEVEL_CELLS = 2**20
# The histogram of a bundle with this bit width fits in the CPU cache.
BUNDLE_BITS = 12
# Below this size, sending an array to a task is faster than opening its file.
MIN_FILE_BYTES = 2**17

_TREES_PER_CHECKPOINT = 25
_TRACKED_OBJECTS = 10_000

# An array, or the path of the file that holds it.
StoredArray = np.ndarray | str
# A block of rows: packed codes (one column per bundle), sampling keys and residuals (one column per booster).
Block = tuple[StoredArray, StoredArray, np.ndarray]


class BoosterConfig(NamedTuple):
    """Hyperparameters of one booster. ``n_offered`` is the number of candidate features per node."""

    learning_rate: float
    max_depth: int
    min_leaf: int
    row_share: float
    n_offered: int


def level_fits_in_one_pass(layout: Layout, max_depth: int, max_bins: int) -> bool:
    """Return whether the histograms of a whole tree level fit in one pass."""
    return (
        2 ** (max_depth - 1) * (layout.n_numbers * max_bins + len(layout.names))
        <= LEVEL_CELLS
    )


def boost(
    train_df: DataFrame,
    configs: Sequence[BoosterConfig],
    n_trees: int,
    max_bins: int,
    seed: int,
) -> list[trees.Trees]:
    """Train one ensemble per config, choosing every split from its tree's sample of the full training set."""
    for config in configs:
        if not (
            0 < config.learning_rate <= 2
            and 0 < config.row_share <= 1
            and config.min_leaf > 0
        ):
            raise ValueError(f"Cannot boost with {config}")
    spark = train_df.sparkSession
    layout = get_layout(train_df)
    n_rows, low, high = train_df.selectExpr(
        "count(1)", f"min({LABEL_COL})", f"max({LABEL_COL})"
    ).first()
    numeric_columns = sample_threshold_rows(train_df, n_rows, max_bins, seed).T[
        : layout.n_numbers
    ]
    bins = FeatureBins(
        [_equal_frequency_thresholds(column, max_bins) for column in numeric_columns],
        layout.entries,
    )
    n_tasks = max(
        MIN_TASKS,
        min(n_rows // MIN_TASK_ROWS, compute_num_tasks(spark, n_rows, TASK_ROWS)),
    )
    step = (high - low or 1) / LABEL_QUANTIZATION_STEPS
    bundles = FeatureBundles(
        bins,
        _choose_bundle_bits(
            n_rows // n_tasks, max(config.max_depth for config in configs)
        ),
    )
    enable_checkpoints(spark)
    with mounted_scratch(spark) as folder:
        blocks = _build_blocks(
            with_sampling_key(train_df, n_tasks, seed),
            bins,
            bundles,
            low,
            step,
            len(configs),
            folder,
        )
        rounds = _run_boosting_rounds(blocks, bins, bundles, configs, n_trees, seed)
    return [
        _decode_trees(ensemble, bins, config, low, step)
        for ensemble, config in zip(zip(*rounds), configs, strict=True)
    ]


def _run_boosting_rounds(
    blocks: RDD,
    bins: FeatureBins,
    bundles: FeatureBundles,
    configs: Sequence[BoosterConfig],
    n_trees: int,
    seed: int,
) -> list[list[np.ndarray]]:
    """Return one tree per config for each boosting round, fitted to the residuals of the previous rounds."""
    rounds, previous_blocks = [], blocks
    histogram_fn = _preserialize(partial(_compute_histograms, bundles))
    update_fn = _preserialize(_update_residuals)
    try:
        for round_index, tree_seed in enumerate(
            np.random.default_rng(seed).integers(2**64, size=n_trees, dtype=np.uint64)
        ):
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if round_index % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            rounds.append(
                _grow(
                    blocks,
                    histogram_fn,
                    [
                        _TreeBuilder(bins, bundles, config, tree_seed)
                        for config in configs
                    ],
                )
            )
            if round_index:
                previous_blocks.unpersist()
            updates = [
                (
                    tree["value"] * (config.learning_rate if round_index else 1.0),
                    bundles.signposts(bins, tree),
                    config.max_depth,
                )
                for tree, config in zip(rounds[-1], configs, strict=True)
            ]
            previous_blocks, blocks = blocks, blocks.mapPartitions(
                partial(update_fn, updates)
            )
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return rounds


class _TreeBuilder:
    """Grows a tree level by level from the histograms it requests."""

    def __init__(
        self,
        bins: FeatureBins,
        bundles: FeatureBundles,
        config: BoosterConfig,
        seed: np.uint64,
    ):
        self.cells = bins
        self.bundles = bundles
        self.recipe = config
        self.seed = seed
        self.depth = 0
        self.nodes = make_leaf_nodes(np.ones(1), np.zeros(1))
        self.asked = np.zeros(1, np.intp)
        self.level = TreeFrontier(np.array([seed]), np.ones(1), np.zeros(1))
        self.parent_sums = None

    def question(self) -> tuple:
        """Return the next histogram request: routing table, depth, node slots, sampling salt and sampling threshold.

        Slots number the requested nodes from 1 and are 0 for all other nodes.
        """
        node_slots = np.zeros(len(self.nodes), np.min_scalar_type(len(self.asked)))
        node_slots[len(self.nodes) - len(self.level.seeds) + self.asked] = (
            np.arange(len(self.asked)) + 1
        )
        sampling_params = (
            np.uint32(self.seed >> 32 | 1),
            math.ceil(self.recipe.row_share * 2**32) - 1,
        )
        return (
            self.bundles.signposts(self.cells, self.nodes),
            self.depth,
            node_slots,
            *sampling_params,
        )

    def extend(self, sums: np.ndarray) -> bool:
        """Split the frontier nodes using the requested weights and residual totals. Return whether to keep growing."""
        if self.depth:
            child_sums = sums
            sums = np.empty((2, len(self.level.seeds), sums.shape[2]), np.int64)
            sums[:, self.asked], sums[:, self.asked ^ 1] = (
                child_sums,
                self.parent_sums - child_sums,
            )
        else:
            # Each row is counted once per feature.
            weights, totals = sums.sum(axis=2) // len(self.cells.starts)
            self.level = TreeFrontier(self.level.seeds, np.maximum(weights, 1), totals)
        is_candidate = self.cells.offered_cells(self.level.seeds, self.recipe.n_offered)
        indices = np.flatnonzero(
            (sums[0] > 0) & is_candidate & (self.depth < self.recipe.max_depth)
        )
        nodes = indices // sums.shape[2]
        bin_stats = (
            nodes,
            indices - nodes * sums.shape[2],
            take_unchecked(sums[0], indices),
            take_unchecked(sums[1], indices),
        )
        splits = self.cells.best_cuts(bin_stats, *self.level[1:], self.recipe.min_leaf)
        parents, self.level = self.level.divided(splits)
        self.nodes = np.concatenate(
            [self.nodes[: -len(parents)], parents, make_leaf_nodes(*self.level[1:])]
        )
        self.asked = 2 * np.arange(len(splits[0])) + self.level.weights.reshape(
            -1, 2
        ).argmin(axis=1)
        self.parent_sums, self.depth = (
            take_unchecked(sums, splits[0], axis=1),
            self.depth + 1,
        )
        return len(self.asked) > 0 and self.depth < self.recipe.max_depth


def _choose_bundle_bits(task_rows: int, max_depth: int) -> int:
    """Choose a bit width at which a bundle has fewer histogram bins, across a pass's nodes, than a block has rows."""
    return min(min(task_rows, BLOCK_ROWS).bit_length() - max_depth, BUNDLE_BITS)


def _preserialize(function: Callable) -> Callable:
    """Pickle a function once for reuse across jobs. Pickling it for every job would take a third of a pass."""
    pickled = cloudpickle.dumps(function)
    return lambda *args: cloudpickle.loads(pickled)(*args)


def _grow(
    blocks: RDD, answer: Callable, saplings: Sequence[_TreeBuilder]
) -> list[np.ndarray]:
    """Grow the next tree of every booster, using ``answer`` to compute each partition's histograms."""
    active, reduce_depth = dict(enumerate(saplings)), math.ceil(
        math.log(blocks.getNumPartitions(), FAN_IN)
    )
    while active:
        requests = {booster: builder.question() for booster, builder in active.items()}
        partials = blocks.mapPartitions(partial(answer, requests))
        sums = (
            partials.treeReduce(_merge_histograms, reduce_depth)
            if reduce_depth > 1
            else partials.reduce(_merge_histograms)
        )
        active = {
            booster: builder
            for booster, builder in active.items()
            if builder.extend(sums[booster])
        }
    return [builder.nodes for builder in saplings]


def _build_blocks(
    keyed_df: DataFrame,
    bins: FeatureBins,
    bundles: FeatureBundles,
    low: float,
    step: float,
    n_boosters: int,
    folder: str | None,
) -> RDD:
    """Encode the rows as an RDD of blocks, with the quantised labels as initial residuals."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            codes = bundles.pack(bins.encode(as_matrix(batch["features"])))
            keys = batch["key"].to_numpy().astype(np.uint32)
            labels = np.rint((batch[LABEL_COL].to_numpy() - low) / step).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "codes": [codes.tobytes()],
                    "keys": [keys.tobytes()],
                    "labels": [labels.tobytes()],
                }
            )

    def assemble_blocks(rows: Iterator[Row]) -> Iterator[Block]:
        dtypes = bundles.kind, np.uint32, np.int32
        if columns := [
            np.frombuffer(b"".join(chunks), dtype)
            for chunks, dtype in zip(zip(*rows), dtypes)
        ]:
            codes, keys, labels = columns
            for indices in np.array_split(
                np.arange(len(keys)), math.ceil(len(keys) / block_rows)
            ):
                static_arrays = (
                    codes.reshape(len(keys), -1)[indices].T.copy(),
                    keys[indices],
                )
                yield *(
                    _spill_array(array, folder) for array in static_arrays
                ), np.tile(labels[indices], (n_boosters, 1))

    block_rows = BLOCK_ROWS
    return keyed_df.mapInArrow(
        encode_batches, "codes binary, keys binary, labels binary"
    ).rdd.mapPartitions(assemble_blocks)


def _spill_array(array: np.ndarray, folder: str | None) -> StoredArray:
    """Spill an array to disk if it is large enough and a folder is available.

    The file name is unique, so a retried task never overwrites a file that is in use.
    """
    if folder is None or array.nbytes < MIN_FILE_BYTES:
        return array
    np.save(path := f"{folder}/{uuid.uuid4().hex}.npy", array)
    return path


def _load_array(stored: StoredArray) -> np.ndarray:
    return (
        np.asarray(np.load(stored, mmap_mode="r"))
        if isinstance(stored, str)
        else stored
    )


def _compute_histograms(
    bundles: FeatureBundles, questions: dict[int, tuple], blocks: Iterator[Block]
) -> Iterator[dict]:
    """Compute a partition's weights and residual totals per booster, requested node and bin."""
    _freeze_gc()
    n_requested = {
        booster: int(request[2].max()) for booster, request in questions.items()
    }
    sums = {
        booster: np.zeros((2, n_nodes, bundles.n_cells), np.int64)
        for booster, n_nodes in n_requested.items()
    }
    for *static_arrays, residuals in blocks:
        columns, keys = map(_load_array, static_arrays)
        for booster, (
            routing_table,
            depth,
            node_slots,
            salt,
            sampling_threshold,
        ) in questions.items():
            is_sampled = keys * salt <= sampling_threshold
            if depth:
                row_slots = predict_leaf_values(
                    node_slots, routing_table, depth, columns
                )
                rows = np.flatnonzero((row_slots > 0) & is_sampled)
                values = pack_sums(1, take_unchecked(residuals[booster], rows))
                packed_sums = bundles.histograms(
                    columns,
                    rows,
                    values,
                    take_unchecked(row_slots, rows) - 1,
                    n_requested[booster],
                )
            else:
                packed_sums = bundles.histogram(
                    columns, pack_sums(is_sampled, residuals[booster] * is_sampled)
                )
            for total, block_sums in zip(
                sums[booster], unpack_sums(packed_sums), strict=True
            ):
                total += block_sums
    yield sums


def _merge_histograms(
    first: dict[int, np.ndarray], second: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {booster: sums + second[booster] for booster, sums in first.items()}


def _update_residuals(
    lessons: Sequence[tuple], blocks: Iterator[Block]
) -> Iterator[Block]:
    """Subtract the predictions of each booster's latest tree from its residuals.

    ``lessons`` holds each tree's scaled node values, routing table and maximum depth.
    """
    _freeze_gc()
    for codes, keys, residuals in blocks:
        columns = _load_array(codes)
        predictions = [
            predict_leaf_values(np.rint(values).astype(np.int32), *routing, columns)
            for values, *routing in lessons
        ]
        yield codes, keys, residuals - predictions


def _freeze_gc() -> None:
    """Exclude a worker's imported modules from the post-task garbage collection, which takes longer than a pass."""
    if len(gc.get_objects()) > _TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _equal_frequency_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return thresholds that divide a column into at most ``max_bins`` bins with roughly equal row counts."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    bin_ends = []
    for i, midrank in enumerate((counts.cumsum() - counts / 2)[1:].tolist()):
        if midrank > (len(bin_ends) + 1) * len(column) / max_bins:
            bin_ends.append(i)
    return midpoints[bin_ends]


def _decode_trees(
    ensemble: Sequence[np.ndarray],
    bins: FeatureBins,
    config: BoosterConfig,
    low: float,
    step: float,
) -> trees.Trees:
    """Convert trees from bin codes and quantised labels back to the original feature and label scales."""
    thresholds = np.concatenate(
        [*(np.append(edges, 0) for edges in bins.thresholds), [0]]
    )
    decoded = []
    for tree_index, tree in enumerate(ensemble):
        nodes = np.zeros(len(tree), trees.NODE_DTYPE)
        rate = config.learning_rate if tree_index else 1
        features = bins.table[0][tree["cut"]]
        children = first_child_indices(tree)
        is_categorical = features >= len(bins.thresholds)
        links = np.where(
            tree["cut"] != LEAF,
            [features, children + is_categorical, children + ~is_categorical],
            -1,
        )
        nodes["feature"], nodes["low"], nodes["high"] = links
        nodes["threshold"], nodes["rows"] = (
            thresholds.take(tree["cut"], mode="clip"),
            tree["rows"],
        )
        nodes["value"] = tree["value"] * step + (0 if tree_index else low)
        nodes["reduction"] = (
            tree["reduction"].astype(np.float64) * step**2 * rate * (2 - rate)
        )
        decoded.append(trees.Trees(nodes, np.zeros(1, np.intp)))
    return trees.Trees.joined(decoded)
