"""A deterministic finite automaton (DFA) that accepts exactly the token sequences that BPE produces.

It starts as a single state with a self-loop for every byte. Each merge ``left + right`` then adds a gadget:
an arc for the merged token parallel to every path ``left, right``, and a copy of the target state of ``left``
with no arc for ``right`` (Berglund, Martens and van der Merwe, 2024). Each word has exactly one path whose
labels spell it, and that path is its encoding.

All arcs for a token have the same target state, and most states have most arcs. The transition table is
therefore stored as each token's target, plus the ranges of cells that have no arc.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

Merge = tuple[int, int, int]
START = 0
NO_TOKEN = -1


@dataclass(frozen=True)
class TransitionTable:
    """Compressed table of the tokens allowed in each state and their target states."""

    target: np.ndarray
    """Target state of each token's arcs."""
    column: np.ndarray
    """Column index of each token in the table."""
    gaps: np.ndarray
    """Alternating starts and ends of the cell ranges without an arc, as row-major indices."""

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token."""
        cells = (
            states.astype(np.int64) * len(self.column) + self.column[tokens]
        ).astype(self.gaps.dtype)
        codes, unique_cells = pd.factorize(cells)
        return (self.gaps.searchsorted(unique_cells, side="right") % 2 == 0)[codes]


class LabelTrie:
    """A trie that finds the tokens whose labels match at a position in a word, longest match first."""

    def __init__(self, labels: Sequence[bytes], tokens: Sequence[int]):
        nodes, edges, longest = {b"": 0}, [-1], [NO_TOKEN]
        self.shorter = np.full(len(labels), NO_TOKEN, np.int32)
        for token in sorted(tokens, key=labels.__getitem__):
            label = labels[token]
            for length in range(1, len(label) + 1):
                if label[:length] not in nodes:
                    parent = nodes[label[: length - 1]]
                    nodes[label[:length]] = len(edges)
                    edges.append(parent * 256 + label[length - 1])
                    longest.append(longest[parent])
            self.shorter[token], longest[-1] = longest[-1], token
        self._edges = pd.Index(edges)
        self._longest = np.array(longest, np.int32)

    def longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and does not cross a word boundary."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        nodes = np.zeros(len(data) + 1, np.int64)
        active = np.arange(len(data))
        depth = 0
        while len(active):
            child = self._edges.get_indexer(nodes[active] * 256 + data[active + depth])
            active, depth = active[child > 0], depth + 1
            nodes[active] = child[child > 0]
            active = active[~is_boundary[active + depth]]
        return self._longest[nodes]


class TokenAutomaton:
    """The automaton for a list of BPE merges, each given as ``(left, right, merged)`` token ids."""

    def __init__(
        self, labels: Sequence[bytes], alphabet: Sequence[int], merges: Sequence[Merge]
    ):
        _check_order(alphabet, merges)
        self.table, parent_states = _apply_gadgets(len(labels), merges)
        self.lengths = np.array([len(label) for label in labels], np.int32)

        # A merge whose tokens are never adjacent has no matching path, so it adds no arcs.
        has_path = self.table.has_arc(
            parent_states[1:], np.array([right for _, right, _ in merges], np.int64)
        )
        reachable = set(alphabet)
        for (left, right, merged), path_exists in zip(merges, has_path):
            if path_exists and left in reachable and right in reachable:
                reachable.add(merged)
        self.trie = LabelTrie(labels, list(reachable))

    def walk(
        self, data: np.ndarray, offsets: np.ndarray, whole_word_tokens: np.ndarray
    ) -> np.ndarray:
        """Tokenise a batch of words, returning the token that starts at each byte, or ``NO_TOKEN``.

        ``whole_word_tokens`` supplies a single token for some of the words. Each word tries its longest match
        first and backtracks from dead ends. Only one path leads to any position, so none is visited twice.
        """
        longest = self.trie.longest_tokens(data, offsets)
        longest[offsets[:-1][whole_word_tokens != NO_TOKEN]] = whole_word_tokens[
            whole_word_tokens != NO_TOKEN
        ]
        token_by_start, token_by_end = np.full((2, len(data) + 1), NO_TOKEN, np.int32)
        start, end = offsets[:-1], offsets[1:]
        position, candidate = start.copy(), longest[start]
        while len(position):
            state = np.where(
                position == start, START, self.table.target[token_by_end[position]]
            )
            advancing = np.flatnonzero(self.table.has_arc(state, candidate))
            accepted, candidate = candidate[advancing], self.trie.shorter[candidate]
            token_by_start[position[advancing]] = accepted
            position[advancing] += self.lengths[accepted]
            token_by_end[position[advancing]], candidate[advancing] = (
                accepted,
                longest[position[advancing]],
            )

            unfinished = np.flatnonzero(position < end)
            start, end, position, candidate = (
                values[unfinished] for values in (start, end, position, candidate)
            )
            while len(backtracking := np.flatnonzero(candidate == NO_TOKEN)):
                prev_token = token_by_end[position[backtracking]]
                position[backtracking] -= self.lengths[prev_token]
                token_by_start[position[backtracking]], candidate[backtracking] = (
                    NO_TOKEN,
                    self.trie.shorter[prev_token],
                )
        return token_by_start[:-1]


def _check_order(alphabet: Sequence[int], merges: Sequence[Merge]) -> None:
    known_tokens = set(alphabet)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                "Each merge must join earlier tokens into a token that no other merge makes"
            )
        known_tokens.add(merged)


def _apply_gadgets(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[TransitionTable, np.ndarray]:
    """Return the transition table after all merges, and the parent that each state was copied from."""
    column, widths = _assign_token_columns(n_tokens, merges)
    target = [START] * n_tokens
    parent_states = [START]
    gap_ranges = [(0, 0)]
    for (left, right, merged), width in zip(merges, widths):
        target[merged] = target[right]
        parent_states.append(target[left])
        gap_ranges.append((column[right], column[right] + width))
        target[left] = len(parent_states) - 1
    parent_states = np.array(parent_states)
    gaps = _merge_inherited_gaps(parent_states, np.array(gap_ranges), n_tokens)
    return (
        TransitionTable(np.array(target, np.int32), np.array(column, np.int32), gaps),
        parent_states,
    )


def _assign_token_columns(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Order the tokens so that each gadget removes one contiguous column range. Return the columns and range widths.

    A merged token can only start where its left token does. A state that loses a token therefore also
    loses all tokens later built on it, so these are placed immediately after it.
    """
    subtree_size = [1] * n_tokens
    offset_from_left = {}
    widths = []
    for left, right, merged in reversed(merges):
        offset_from_left[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        widths.append(subtree_size[right])
    column, next_column = [0] * n_tokens, 0
    for token in range(n_tokens):
        if token not in offset_from_left:
            column[token], next_column = next_column, next_column + subtree_size[token]
    for left, _, merged in merges:
        column[merged] = column[left] + offset_from_left[merged]
    return column, widths[::-1]


def _merge_inherited_gaps(
    parent_states: np.ndarray, gap_ranges: np.ndarray, n_columns: int
) -> np.ndarray:
    """Merge each state's own range of missing arcs with the ranges inherited from its ancestors."""
    dtype = np.min_scalar_type(len(parent_states) * n_columns)
    states = ancestors = np.arange(len(parent_states))
    cell_ranges = []
    while len(states):
        cell_ranges.append(
            (states[:, None] * n_columns + gap_ranges[ancestors]).astype(dtype)
        )
        ancestors = parent_states[ancestors]
        states = states[ancestors != START]
        ancestors = ancestors[ancestors != START]
    starts, ends = np.sort(np.concatenate(cell_ranges).T, axis=1)
    is_disjoint = starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[np.append(True, is_disjoint)], ends[np.append(is_disjoint, True)]]
    ).ravel()
