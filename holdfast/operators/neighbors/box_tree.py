"""A k-d tree with bounding boxes, used by the neighbour join for spatial partitioning and for search within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class BoxTree:
    """A k-d tree with nodes numbered parents first. An inner node's children are `child` and `child + 1`."""

    def __init__(self, width: int):
        self.width = width
        self.splits: dict[int, tuple[int, float, int]] = {}
        self.leaf_numbers = {0: 0}
        self.low = self.high = np.empty((0, width))

    def grow(self, points: np.ndarray, leaf_size: int) -> None:
        """Split leaves until each has at most `leaf_size` of these points, or only duplicates. Renumbers the leaves."""
        leaves = list(self.leaf_numbers)
        stack = [(leaves[leaf], indices) for leaf, indices in self.homes(points)]
        while stack:
            node, indices = stack.pop()
            node_points = points[indices]
            if (
                len(node_points) > leaf_size
                and (varying_axes := (node_points != node_points[0]).any(axis=0)).any()
            ):
                # Absolute deviation favours balanced splits; variance would split off each rare one-hot feature.
                centroid = node_points.mean(axis=0)
                axis = int(
                    (np.abs(node_points - centroid).sum(axis=0) * varying_axes).argmax()
                )
                is_left = node_points[:, axis] <= centroid[axis]
                child = 2 * len(self.splits) + 1
                if is_left.any() and not is_left.all():
                    self.splits[node] = (axis, centroid[axis], child)
                    stack += [(child, indices[is_left]), (child + 1, indices[~is_left])]
        leaves = (
            node for node in range(2 * len(self.splits) + 1) if node not in self.splits
        )
        self.leaf_numbers = {node: number for number, node in enumerate(leaves)}

    def set_boxes(self, leaf_low: np.ndarray, leaf_high: np.ndarray) -> None:
        """Set the bounding box of each leaf and propagate the bounds to the inner nodes."""
        self.low, self.high = np.empty((2, 2 * len(self.splits) + 1, self.width))
        leaves = list(self.leaf_numbers)
        self.low[leaves], self.high[leaves] = leaf_low, leaf_high
        for node, (_, _, child) in reversed(self.splits.items()):
            self.low[node] = self.low[child : child + 2].min(axis=0)
            self.high[node] = self.high[child : child + 2].max(axis=0)

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, point indices) for each leaf that contains any of the points."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if indices.size and node in self.splits:
                axis, threshold, child = self.splits[node]
                is_left = points[indices, axis] <= threshold
                stack += [(child + 1, indices[~is_left]), (child, indices[is_left])]
            elif indices.size:
                yield self.leaf_numbers[node], indices

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf number of each point."""
        leaves = np.zeros(len(points), np.int32)
        for leaf, indices in self.homes(points):
            leaves[indices] = leaf
        return leaves

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (leaf, point indices, squared distances) for points whose search radius overlaps the leaf's box.

        `radii` holds one squared search radius per point. The caller may shrink it in place between leaves.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            offsets = points[indices]
            offsets -= np.clip(offsets, self.low[node], self.high[node])
            distances = np.einsum("ij,ij->i", offsets, offsets)
            in_radius = distances <= radii[indices]
            if in_radius.any() and node in self.splits:
                child = self.splits[node][2]
                stack += [(child + 1, indices[in_radius]), (child, indices[in_radius])]
            elif in_radius.any():
                yield self.leaf_numbers[node], indices[in_radius], distances[in_radius]
