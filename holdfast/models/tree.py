"""A decision tree stored as flat arrays and evaluated in batches, where `columns` has shape (features, rows)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

LEAF = -1
# Up to this size, node ids fit in a byte, and evaluating every split on all rows is faster than path traversal.
MAX_SMALL_TREE = 256


@dataclass(frozen=True, eq=False)
class Tree:
    """A binary decision tree rooted at node 0. A row goes left if its feature value is at most the node's threshold.

    `cover` is the number of training rows that reached a node. `value` is a leaf's output.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @property
    def size(self) -> int:
        return len(self.feature)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the left and right children of the given internal nodes, interleaved."""
        return np.column_stack([self.left[nodes], self.right[nodes]]).ravel()

    def levels(self) -> list[np.ndarray]:
        """Return the internal nodes grouped by depth."""
        levels, nodes = [], np.zeros(1, int)
        while (nodes := nodes[self.feature[nodes] != LEAF]).size:
            levels.append(nodes)
            nodes = self.children(nodes)
        return levels

    @cached_property
    def depth(self) -> int:
        return len(self.levels())

    def _leaves_by_path(self, columns: np.ndarray) -> np.ndarray:
        """Advance all rows one level at a time. Leaves self-loop, which is cheaper than filtering out finished rows."""
        flat = columns.ravel()
        rows = np.arange(columns.shape[1])
        is_leaf = self.feature == LEAF
        next_node = np.column_stack(
            [
                np.where(is_leaf, np.arange(self.size), side)
                for side in (self.right, self.left)
            ]
        )
        offsets = np.where(is_leaf, 0, self.feature).astype(int) * len(rows)
        node = np.zeros(len(rows), int)
        for _ in range(self.depth):
            node = next_node.take(
                2 * node
                + (flat.take(offsets.take(node) + rows) <= self.threshold.take(node))
            )
        return node

    def _leaves_below(self, node: int, columns: np.ndarray) -> np.ndarray:
        if self.feature[node] == LEAF:
            return np.uint8(node)
        left = self._leaves_below(self.left[node], columns)
        right = self._leaves_below(self.right[node], columns)
        goes_left = columns[self.feature[node]] <= self.threshold[node]
        return left * goes_left + right * ~goes_left

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that each row reaches."""
        if self.size > MAX_SMALL_TREE:
            return self._leaves_by_path(columns)
        return np.full(columns.shape[1], self._leaves_below(0, columns), int)

    def summed_upward(self, leaf_values: np.ndarray) -> np.ndarray:
        """Sum `leaf_values` over the leaves of each node's subtree."""
        total = leaf_values.copy()
        for nodes in reversed(self.levels()):
            total[nodes] = total[self.left[nodes]] + total[self.right[nodes]]
        return total

    def expected_values(self) -> np.ndarray:
        """Return the cover-weighted mean leaf value of each node's subtree."""
        return self.summed_upward(self.cover * self.value) / np.maximum(self.cover, 1)

    def pruned(self, max_depth: int, min_split_cover: float) -> Tree:
        """Return the tree pruned as if trained with stricter limits. Nodes that become leaves keep their `value`."""
        # Cover decreases along a path, so if a node meets the minimum, all its ancestors do too.
        internal = np.concatenate([np.zeros(0, int), *self.levels()[:max_depth]])
        internal = internal[self.cover[internal] >= min_split_cover]
        retained = np.concatenate([[0], self.left[internal], self.right[internal]])
        feature = np.full(self.size, LEAF, np.int32)
        new_ids = np.zeros(self.size, np.int32)
        feature[internal], new_ids[retained] = self.feature[internal], np.arange(
            len(retained)
        )
        left = new_ids[self.left[retained]]
        right = new_ids[self.right[retained]]
        return Tree(
            feature[retained],
            self.threshold[retained],
            left,
            right,
            self.cover[retained],
            self.value[retained],
        )
