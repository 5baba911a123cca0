"""Feature bundling: bit-packing the bin codes of several features into one integer.

Aggregating a row by the packed code of a *bundle* covers all of its features at once. The per-feature histograms are
then marginalised from the bundle's joint histogram, at a cost independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from joulebook.models.cuts import (
    LEAF,
    MAX_SWEEP_DEPTH,
    FeatureBins,
    first_child_indices,
    take_unchecked,
    sweep_top_levels,
    sweep_subtree,
)


class FeatureBundles:
    """Assigns each feature a bundle and a bit range. A feature wider than ``max_bits`` gets its own bundle."""

    def __init__(self, bins: FeatureBins, max_bits: int):
        self.starts = bins.starts.tolist()
        self.n_cells = bins.table.shape[1]
        self.sizes = [
            int(bins.table[3][bins.table[1] == feature].max()) + 1
            for feature in range(len(self.starts))
        ]
        self.bits = [(size - 1).bit_length() for size in self.sizes]
        self.widths = []
        (self.homes, self.shifts), self.members = (
            np.zeros((2, len(self.bits)), np.intp),
            [],
        )
        for feature, bits in sorted(enumerate(self.bits), key=lambda item: -item[1]):
            bundle = next(
                (i for i, width in enumerate(self.widths) if width + bits <= max_bits),
                len(self.widths),
            )
            if bundle == len(self.widths):
                self.widths.append(0)
                self.members.append([])
            self.members[bundle].append(feature)
            self.homes[feature], self.shifts[feature] = bundle, self.widths[bundle]
            self.widths[bundle] += bits
        self.kind = np.min_scalar_type(2 ** max(self.widths) - 1)

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """Pack each row's per-feature codes into one code per bundle."""
        columns = np.zeros((len(self.widths), len(codes)), self.kind)
        for feature_codes, bundle, shift in zip(
            codes.T, self.homes, self.shifts.tolist(), strict=True
        ):
            columns[bundle] |= feature_codes.astype(self.kind) << shift
        return columns.T

    def signposts(self, bins: FeatureBins, tree: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the routing table used to traverse a tree on packed codes.

        For each node, it holds the bundle, the bit mask, the start and span of the first child's code range,
        and the child indices. Both children of a leaf point to the leaf itself.
        """
        feature, first, last = take_unchecked(bins.table[1:], tree["cut"], axis=1)
        fields = (
            np.array([2 ** np.take(self.bits, feature) - 1, first, last - first])
            << self.shifts[feature]
        )
        children = np.where(
            tree["cut"] != LEAF,
            first_child_indices(tree) + [[0], [1]],
            np.arange(len(tree)),
        )
        return self.homes[feature], *fields.astype(self.kind), children.T.copy()

    def histograms(
        self,
        columns: np.ndarray,
        rows: np.ndarray,
        values: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Sum ``values`` per node and bin for the row indices in ``rows``, given one column of codes per bundle."""
        dtype = np.promote_types(
            self.kind, np.min_scalar_type((n_nodes << max(self.widths)) - 1)
        )
        offsets = {width: nodes.astype(dtype) << width for width in set(self.widths)}
        indices = (
            offsets[width] + take_unchecked(column, rows)
            for column, width in zip(columns, self.widths, strict=True)
        )
        return self._summed(indices, values, n_nodes)

    def histogram(self, columns: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per bin for a single node that contains all rows, skipping row selection."""
        return self._summed(columns, values, 1)

    def _summed(
        self, indices: Iterable[np.ndarray], values: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Sum ``values`` per node and bin, given one column of ``(node << width) + code`` indices per bundle."""
        sums = np.zeros((n_nodes, self.n_cells), np.int64)
        index_buffer = np.empty(len(values), np.intp)
        for column, width, features in zip(
            indices, self.widths, self.members, strict=True
        ):
            joint, index_buffer[:] = np.zeros(n_nodes << width, np.int64), column
            np.add.at(joint, index_buffer, values)
            # Marginalise the features out of the joint histogram one at a time, from the highest bits down.
            for feature in reversed(features):
                start = self.starts[feature]
                size = self.sizes[feature]
                joint = joint.reshape(n_nodes, 2 ** self.bits[feature], -1)
                sums[:, start : start + size] += joint[:, :size].sum(axis=2)
                joint = joint.sum(axis=1)
        return sums


def predict_leaf_values(
    values: np.ndarray,
    routing_table: Sequence[np.ndarray],
    depth: int,
    columns: np.ndarray,
) -> np.ndarray:
    """Return the value of the leaf that each row reaches in a tree with at most ``depth`` levels of splits."""
    (bundle, mask, first, span, children), n_rows = routing_table, columns.shape[1]

    def routes_to_second_child(node: int) -> np.ndarray:
        codes = columns[bundle[node]] & mask[node]
        return codes != first[node] if first[node] else codes > span[node]

    if depth <= MAX_SWEEP_DEPTH and values.dtype == np.uint8:
        return np.broadcast_to(
            sweep_subtree(children, routes_to_second_child, values.take, depth), n_rows
        )
    end_nodes, indices = sweep_top_levels(
        children, routes_to_second_child, n_rows, depth
    )
    if depth <= MAX_SWEEP_DEPTH:
        return take_unchecked(values[end_nodes], indices)
    nodes = take_unchecked(end_nodes, indices)
    rows = np.arange(n_rows)
    for _ in range(MAX_SWEEP_DEPTH, depth):
        # Codes are unsigned, so those below a range wrap around to above it.
        offsets = (
            take_unchecked(columns, rows + take_unchecked(bundle * n_rows, nodes))
            & take_unchecked(mask, nodes)
        ) - take_unchecked(first, nodes)
        nodes = take_unchecked(
            children, 2 * nodes + (offsets > take_unchecked(span, nodes))
        )
    return take_unchecked(values, nodes)
