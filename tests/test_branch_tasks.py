"""Tests for assigning a forest's subtrees to tasks."""

import numpy as np

from joulebook.models import large_forest


def test_task_loads_are_balanced_for_skewed_subtree_sizes():
    sizes = {(tree, node): 4.0**node for tree in range(100) for node in range(7)}
    assignments = large_forest._assign_subtrees_to_tasks(sizes, 12)
    loads = np.bincount(
        [assignments[subtree] for subtree in sizes], list(sizes.values())
    )
    assert len(loads) == 12
    assert loads.max() <= 1.01 * loads.min()
