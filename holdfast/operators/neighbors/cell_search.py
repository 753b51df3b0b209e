"""Task-local step of the neighbour join: search one bounded cell of points for a batch of queries."""

from __future__ import annotations

import numpy as np

from holdfast.operators.neighbors.box_tree import BoxTree

DISTANCE_DIGITS = 6
LEAF_ROWS = 256
QUERY_BATCH = 2048
MAX_PENDING_PAIRS = 250_000
RELATIVE_ERROR = 1e-12
# Approximate number of vectors copied at a time, regardless of the number of points or tied pairs.
WORKING_ROWS = 4096


def widen_search_radius(squared_distance: np.ndarray) -> np.ndarray:
    """Return a squared search radius that includes every distance that could tie with this one after rounding."""
    return squared_distance * (1 + RELATIVE_ERROR) + 2 * 10.0**-DISTANCE_DIGITS


class CellSearch:
    """Finds each query's `k` nearest points, breaking ties by lowest point index."""

    def __init__(self, points: np.ndarray, k: int):
        self.points, self.k = points, k
        self.tree = BoxTree(points.shape[1])
        # Fit the first splits on a subsample to avoid copying the whole cell.
        self.tree.grow(points[:: len(points) // WORKING_ROWS + 1], LEAF_ROWS)
        self.tree.grow(points, LEAF_ROWS)
        self.members = [
            indices
            for _, indices in sorted(self.tree.homes(points), key=lambda item: item[0])
        ]
        leaves = (points[indices] for indices in self.members)
        low, high, self.centres = zip(
            *(
                (leaf.min(axis=0), leaf.max(axis=0), leaf.mean(axis=0))
                for leaf in leaves
            )
        )
        self.tree.set_boxes(low, high)
        self.norms = [
            np.einsum("ij,ij->i", leaf, leaf)
            for leaf in map(self._centred, range(len(self.members)))
        ]

    def _centred(self, leaf: int) -> np.ndarray:
        return self.points.take(self.members[leaf], axis=0) - self.centres[leaf]

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, point index, rounded squared distance) within `radii`, sorted by query and rank."""
        order = np.concatenate([indices for _, indices in self.tree.homes(queries)])
        results = []
        for start in range(0, len(order), QUERY_BATCH):
            batch = order[start : start + QUERY_BATCH]
            query_idx, point_idx, distances = self._search(queries[batch], radii[batch])
            results.append((batch[query_idx], point_idx, distances))
        query_idx, point_idx, distances = map(np.concatenate, zip(*results))
        by_query = np.argsort(query_idx, kind="stable")
        return query_idx[by_query], point_idx[by_query], distances[by_query]

    def _visits(self, queries: np.ndarray, radii: np.ndarray):
        """Yield (leaf, query indices): each query's own leaf first, to shrink its radius, then others within it."""
        query_leaves = self.tree.leaf_of(queries)
        yield from self.tree.homes(queries)
        for leaf, indices, _ in self.tree.within(queries, radii):
            yield leaf, indices[query_leaves[indices] != leaf]

    def _search(self, queries: np.ndarray, radii: np.ndarray):
        best = np.full((len(queries), self.k), np.inf)
        candidates, pending_count = [], 0
        for leaf, indices in self._visits(queries, radii):
            # Estimate distances with a matrix product. This only selects candidates, with a floating-point tolerance.
            centred = queries[indices] - self.centres[leaf]
            norms = np.einsum("ij,ij->i", centred, centred)
            estimate = (
                self.norms[leaf] - 2 * centred @ self._centred(leaf).T + norms[:, None]
            )
            error = RELATIVE_ERROR * (norms + self.norms[leaf].max())
            in_radius = ~(estimate.min(axis=1) - error > radii[indices])
            indices = indices[in_radius]
            estimate = estimate[in_radius]
            error = error[in_radius, None]
            best[indices] = np.partition(
                np.hstack([best[indices], estimate + error]), self.k - 1, axis=1
            )[:, : self.k]
            radii[indices] = np.fmin(
                radii[indices], widen_search_radius(best[indices, -1])
            )
            query_idx, member_idx = np.nonzero(
                ~(estimate - error > radii[indices, None])
            )
            candidates.append((indices[query_idx], self.members[leaf][member_idx]))
            pending_count += len(query_idx)
            if pending_count > MAX_PENDING_PAIRS:
                candidates = [self._top(queries, candidates)[:2]]
                pending_count = 0
        return self._top(queries, candidates)

    def _top(self, queries: np.ndarray, candidates: list):
        query_idx, point_idx = map(np.concatenate, zip(*candidates))
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), WORKING_ROWS):
            chunk = slice(start, start + WORKING_ROWS)
            difference = queries[query_idx[chunk]] - self.points[point_idx[chunk]]
            distances[chunk] = np.round(
                np.einsum("ij,ij->i", difference, difference), DISTANCE_DIGITS
            )
        order = np.lexsort((point_idx, distances, query_idx))
        query_idx = query_idx[order]
        point_idx = point_idx[order]
        distances = distances[order]
        in_top_k = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < self.k
        )
        return query_idx[in_top_k], point_idx[in_top_k], distances[in_top_k]
