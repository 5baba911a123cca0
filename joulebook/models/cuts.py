"""Feature binning and the NumPy routines that a task uses to evaluate and apply tree splits.

A *cell* is one histogram slot: a bin of a numeric feature, or a single category. A split at a cell separates
the bins up to it, or that category, from the rest. Labels are integers here, so their sums are exact in any order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from joulebook.models.layout import Layout

LEAF = -1
# Nodes are stored in level order, so the children of a tree's n-th split node are at 2n + 1 and 2n + 2.
NODE_DTYPE = np.dtype(
    [("cut", "i4"), ("value", "i4"), ("rows", "f4"), ("reduction", "f4")]
)

# Histograms with this many cells fit in the CPU cache.
CACHED_CELLS = 2**17
# Up to this depth, evaluating every split on all rows is faster than looking up each row's split.
MAX_SWEEP_DEPTH = 5

_DRAW_BATCH_SIZE = 2**16
_STEPS_PER_BATCH = 7
_WEIGHT_BITS = 19


@dataclass(eq=False)
class FeatureBins:
    """Bin thresholds for each numeric feature, and each feature's entry (index) in the ``features`` column."""

    thresholds: list[np.ndarray]
    entries: list[int]

    @classmethod
    def of(cls, packed: np.ndarray, layout: Layout, max_bins: int) -> Self:
        """Build approximately equal-frequency bins from the given rows."""
        return cls(
            [
                _compute_bin_thresholds(column, max_bins)
                for column in packed.T[: layout.n_numbers]
            ],
            layout.entries,
        )

    @cached_property
    def table(self) -> np.ndarray:
        """Lookup table of each cell's feature, entry, and the code range that its split sends to the left child."""
        n_numeric = len(self.thresholds)
        bins = [
            (i, i, 0, code)
            for i, edges in enumerate(self.thresholds)
            for code in range(len(edges) + 1)
        ]
        unseen = (len(self.entries), 0, 0, 0)
        categories = [
            (n_numeric + slot, entry, slot + 1, slot + 1)
            for slot, entry in enumerate(self.entries[n_numeric:])
        ]
        return np.array([*bins, unseen, *categories]).T.copy()

    @cached_property
    def starts(self) -> np.ndarray:
        """The cell index of code 0 for each entry. All categorical inputs share one offset."""
        return np.flatnonzero(self.table[3] == 0).take(
            np.arange(max(self.entries) + 1), mode="clip"
        )

    @property
    def field(self) -> tuple:
        """The structured dtype field that holds a row's ``codes``."""
        return (
            "codes",
            np.min_scalar_type(self.table[3].max()),
            (max(self.entries) + 1,),
        )

    def encode(self, packed: np.ndarray) -> np.ndarray:
        """Encode ``features`` rows: numeric values as their bin index, and categories as their slot plus one."""
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self.thresholds, packed.T)
        ]
        return np.column_stack([*bins, packed[:, len(bins) :] + 1]).astype(
            self.field[1]
        )

    def goes_second(
        self, codes: np.ndarray, row_indices: np.ndarray, splits: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each indexed row goes to the right child of its split."""
        _, entry, min_code, max_code = self.table
        row_codes = take_unchecked(
            codes, row_indices * codes.shape[1] + take_unchecked(entry, splits)
        )
        return (row_codes < take_unchecked(min_code.astype(codes.dtype), splits)) | (
            row_codes > take_unchecked(max_code.astype(codes.dtype), splits)
        )

    def offered(self, seeds: np.ndarray, subset_size: int) -> np.ndarray:
        """Sample a mask of candidate features for each node's seed. The last column represents unseen categories."""
        salts = splitmix64(np.arange(len(self.entries), dtype=np.uint64)) | 1
        feature_mask = np.zeros((len(seeds), len(salts) + 1), bool)
        batch_size = max(_DRAW_BATCH_SIZE // len(salts), 1)
        for start in range(0, len(seeds), batch_size):
            hashes = (seeds[start : start + batch_size, None] | 1) * salts
            feature_mask[start : start + batch_size, :-1] = (
                hashes
                <= np.partition(hashes, subset_size - 1)[:, subset_size - 1, None]
            )
        return feature_mask

    def node_sums(
        self,
        codes: np.ndarray,
        weights: np.ndarray,
        label_sums: np.ndarray,
        feature_mask: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the index, weight and label sum of each non-empty candidate cell for one node's rows."""
        row_stats, histogram = np.array([weights, label_sums], np.float64), np.zeros(
            (2, self.table.shape[1])
        )
        for entry in np.unique(np.compress(feature_mask[:-1], self.entries)):
            cells = codes[:, entry] + self.starts[entry]
            histogram += [
                np.bincount(cells, stat, histogram.shape[1]) for stat in row_stats
            ]
        cells = np.flatnonzero((histogram[0] > 0) & feature_mask[self.table[0]])
        return cells, *histogram[:, cells].astype(np.int64)

    def offered_cells(self, seeds: np.ndarray, subset_size: int) -> np.ndarray:
        """Return a mask of candidate split cells for each node's seed."""
        return take_unchecked(self.offered(seeds, subset_size), self.table[0], axis=1)

    def sums(
        self,
        codes: np.ndarray,
        packed_sums: np.ndarray,
        nodes: np.ndarray,
        cell_mask: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Aggregate :func:`pack_sums` values into node, cell, weight and label sum per non-empty candidate cell."""
        histogram = histograms(
            codes.T, self.starts, packed_sums, nodes, cell_mask.shape
        )
        flat_indices = np.flatnonzero((histogram != 0) & cell_mask)
        nodes = flat_indices // histogram.shape[1]
        return (
            nodes,
            flat_indices - nodes * histogram.shape[1],
            *unpack_sums(take_unchecked(histogram, flat_indices)),
        )

    def best_cuts(
        self,
        cell_sums: tuple[np.ndarray, ...],
        weights: np.ndarray,
        label_sums: np.ndarray,
        min_leaf: int,
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split, if it has a gain: node, split, SSE reduction, left weight, left label sum."""
        nodes, cells, *cell_stats = cell_sums
        segment_starts = np.flatnonzero(
            run_start_mask(nodes) | run_start_mask(take_unchecked(self.table[0], cells))
        )
        left_weight, left_sum = (
            _segmented_cumsum(stat, segment_starts) for stat in cell_stats
        )
        valid = np.flatnonzero(
            np.minimum(left_weight, take_unchecked(weights, nodes) - left_weight)
            >= min_leaf
        )
        nodes = take_unchecked(nodes, valid)
        left_weight = take_unchecked(left_weight, valid)
        left_sum = take_unchecked(left_sum, valid)
        n_parent = take_unchecked(weights.astype(np.float64), nodes)
        n_left = left_weight.astype(np.float64)
        gains = (
            (left_sum - n_left * take_unchecked(label_sums / weights, nodes)) ** 2
            * n_parent
            / np.maximum(n_left * (n_parent - n_left), 1)
        )
        max_gains = np.full(len(weights), np.finfo(np.float64).tiny)
        np.maximum.at(max_gains, nodes, gains)
        best = np.flatnonzero(gains == take_unchecked(max_gains, nodes))
        best = best[run_start_mask(nodes[best])]
        return (
            nodes[best],
            cells[valid[best]],
            gains[best],
            left_weight[best],
            left_sum[best],
        )

    def signposts(self, tree: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the routing table: each node's entry, the start and span of its left code range, and its left child.

        A leaf routes all codes to itself.
        """
        (entry, min_code, max_code), is_split = (
            take_unchecked(self.table[1:], tree["cut"], axis=1),
            tree["cut"] != LEAF,
        )
        min_code, span = min_code.astype(self.field[1]), np.where(
            is_split, max_code - min_code, -1
        ).astype(self.field[1])
        return (
            entry,
            min_code,
            span,
            np.where(is_split, first_child_indices(tree), np.arange(len(tree))),
        )

    def leaves(
        self, routing_table: tuple[np.ndarray, ...], codes: np.ndarray
    ) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        row_nodes = np.zeros(len(codes), np.intp)
        active_rows = np.arange(len(codes))
        flat_codes = codes.ravel()
        while len(active_rows):
            nodes = row_nodes[active_rows] = traverse_tree(
                routing_table,
                flat_codes,
                active_rows * codes.shape[1],
                row_nodes[active_rows],
                _STEPS_PER_BATCH,
            )
            active_rows = active_rows.compress(
                take_unchecked(routing_table[-1], nodes) != nodes
            )
        return row_nodes

    def rows_by_leaf(
        self, tree: np.ndarray, codes: np.ndarray, row_indices: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Group row indices by the leaf they reach. Intended for trees with few nodes."""
        rows_by_node = {0: row_indices}
        for split_index, node in enumerate(
            np.flatnonzero(tree["cut"] != LEAF).tolist()
        ):
            node_rows = rows_by_node.pop(node)
            goes_right = self.goes_second(codes, node_rows, tree["cut"][node])
            rows_by_node[2 * split_index + 1], rows_by_node[2 * split_index + 2] = (
                node_rows.compress(~goes_right),
                node_rows.compress(goes_right),
            )
        return {
            node: node_rows
            for node, node_rows in rows_by_node.items()
            if len(node_rows)
        }


def take_unchecked(
    values: np.ndarray, indices: np.ndarray | int, axis: int | None = None
) -> np.ndarray:
    """Take values at indices known to be valid. Skipping the bounds check makes this three times as fast."""
    return values.take(indices, axis=axis, mode="wrap")


def histograms(
    columns: np.ndarray,
    cell_offsets: np.ndarray,
    packed_sums: np.ndarray,
    nodes: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the rows' packed values by node and cell, given one column of codes per entry."""
    sums = np.zeros(shape, np.int64)
    node_offsets = nodes * shape[1]
    for column, offset in zip(columns, cell_offsets.tolist(), strict=True):
        np.add.at(sums.ravel()[offset:], node_offsets + column, packed_sums)
    return sums


def pack_sums(weights: np.ndarray | int, label_sums: np.ndarray) -> np.ndarray:
    """Bit-pack weights and label sums so that one addition sums both. The total weight must be below 2^19."""
    return (label_sums.astype(np.int64) << _WEIGHT_BITS) + weights


def unpack_sums(packed_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack sums of :func:`pack_sums` values into weights and label sums."""
    return packed_sums & (1 << _WEIGHT_BITS) - 1, packed_sums >> _WEIGHT_BITS


def make_leaf_nodes(weights: np.ndarray, label_sums: np.ndarray) -> np.ndarray:
    """Create leaf nodes that predict the mean label of their rows."""
    nodes = np.zeros(len(weights), NODE_DTYPE)
    nodes["cut"], nodes["value"], nodes["rows"] = (
        LEAF,
        np.rint(label_sums / weights),
        weights,
    )
    return nodes


def first_child_indices(tree: np.ndarray) -> np.ndarray:
    """Return the index of each split node's left child."""
    return 2 * np.cumsum(tree["cut"] != LEAF) - 1


def traverse_tree(
    routing_table: tuple[np.ndarray, ...],
    codes: np.ndarray,
    row_offsets: np.ndarray,
    nodes: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Return the nodes that rows reach after descending ``steps`` levels. Their codes start at ``row_offsets``."""
    entry, min_code, span, left_children = routing_table
    for _ in range(steps):
        # Codes are unsigned, so those below a range wrap around to above it.
        relative_codes = take_unchecked(
            codes, row_offsets + take_unchecked(entry, nodes)
        ) - take_unchecked(min_code, nodes)
        nodes = take_unchecked(left_children, nodes) + (
            relative_codes > take_unchecked(span, nodes)
        )
    return nodes


def sweep_top_levels(
    children: np.ndarray,
    goes_right: Callable[[int], np.ndarray],
    n_rows: int,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes at ``depth``, capped at ``MAX_SWEEP_DEPTH``, and each row's index into them.

    ``children`` holds two indices per node, and a leaf is its own child.
    """
    frontier = []

    def register_node(node: int) -> np.uint8:
        frontier.append(node)
        return np.uint8(len(frontier) - 1)

    frontier_indices = sweep_subtree(
        children, goes_right, register_node, min(depth, MAX_SWEEP_DEPTH)
    )
    return np.array(frontier), np.broadcast_to(frontier_indices, n_rows)


def sweep_subtree(
    children: np.ndarray,
    goes_right: Callable[[int], np.ndarray],
    get_node_tag: Callable[[int], np.uint8],
    steps: int,
    node: int = 0,
) -> np.ndarray | np.uint8:
    """Return the tag of the node that each row would reach ``steps`` levels below ``node``."""
    if not steps or children[node, 0] == node:
        return get_node_tag(node)
    left_tags, right_tags = [
        sweep_subtree(children, goes_right, get_node_tag, steps - 1, child)
        for child in children[node].tolist()
    ]
    tags = goes_right(node).view(np.uint8) * np.subtract(right_tags, left_tags)
    tags += left_tags
    return tags


def pruned_node_values(
    tree: np.ndarray, limits: np.ndarray, depth: int, root_values: np.ndarray | int
) -> np.ndarray:
    """Return each node's prediction when the tree is pruned to each (max_depth, min_split) row of ``limits``."""
    values = np.repeat(tree["value"][:, None], len(limits), axis=1)
    left_children = first_child_indices(tree)
    values[0], level = root_values, np.zeros(1, np.intp)
    while len(level := level[tree["cut"][level] != LEAF]):
        nodes, limit_indices = np.nonzero(
            (depth >= limits[:, 0]) | (tree["rows"][level, None] < limits[:, 1])
        )
        for side in (0, 1):
            values[left_children[level[nodes]] + side, limit_indices] = values[
                level[nodes], limit_indices
            ]
        level = np.arange(left_children[level[0]], left_children[level[-1]] + 2)
        depth = depth + 1
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute the SplitMix64 hash of unsigned integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _segmented_cumsum(values: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    """Compute a cumulative sum that resets at each index in ``segment_starts``."""
    increments = values.copy()
    prefix_sums = take_unchecked(values.cumsum() - values, segment_starts)
    increments[segment_starts[1:]] -= prefix_sums[1:] - prefix_sums[:-1]
    return increments.cumsum()


def _compute_bin_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute equal-frequency thresholds. A frequent value is capped at one bin, leaving the rest for rarer values."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    for _ in range(max_bins):
        counts = np.minimum(counts, counts.sum() / max_bins)
    bin_ends = (
        np.searchsorted(
            counts.cumsum() - counts / 2,
            np.arange(1, max_bins) * counts.sum() / max_bins,
        )
        - 1
    )
    return np.unique(midpoints.take(bin_ends, mode="clip"))
