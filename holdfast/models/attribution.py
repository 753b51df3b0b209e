"""Exact Shapley values for a decision tree (path-dependent TreeSHAP, Lundberg et al. 2018).

For a given coalition of features, a leaf's value is weighted by a product with one factor per feature on its path.
For a feature in the coalition, the factor indicates whether the row satisfies its splits; for an absent feature, it
is the fraction of the cover that does. The Shapley value is then the integral of a polynomial from 0 to 1, which
Gauss-Legendre quadrature computes exactly. Leaves share the factors of their common path, so one top-down and one
bottom-up pass handle all leaves (Yu et al. 2022). Each pass is vectorised over a tree level and a block of rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from holdfast.models.tree import LEAF, Tree

# Target number of polynomial values per block of rows, chosen so that a block fits in the CPU cache.
BLOCK_VALUES = 2**17
MIN_BLOCK_ROWS = 32
# Maximum number of splits for which a row's split decisions fit in one integer bitmask.
MAX_PATTERN_SPLITS = 64
# For each of a row's three states at an edge, whether it satisfies the feature's splits before and after the edge.
_PASSES_BEFORE = np.array([0.0, 1.0, 1.0])
_PASSES_AFTER = np.array([0.0, 0.0, 1.0])


class _FeatureBounds(NamedTuple):
    """The interval (`low`, `high`] that a path imposes on one feature. A NaN `low` means no lower bound."""

    low: np.ndarray
    high: np.ndarray
    cover_share: np.ndarray

    def passed_by(self, values: np.ndarray) -> np.ndarray:
        return ~(values <= self.low[:, None]) & (values <= self.high[:, None])

    def factors(
        self, passes: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature's factor and relative marginal gain, indexed by edge, quadrature point and state."""
        gains = passes - self.cover_share[:, None, None]
        factors = self.cover_share[:, None, None] + gains * points[:, None]
        return factors, gains / factors


def _compute_edge_bounds(
    tree: Tree, levels: list[np.ndarray]
) -> tuple[np.ndarray, _FeatureBounds, _FeatureBounds, int]:
    """Return each edge's child node and the bounds on its feature before and after the edge.

    Edges are in level order, in left/right pairs. Also returns the maximum number of distinct features on any path.
    """
    children = []
    before = []
    after = []
    max_features = 0
    # For each internal node of a level, the feature and bounds of every ancestor edge. The first entry is a sentinel.
    path_features = np.full((1, 1), LEAF)
    path_bounds = np.array([[[np.nan, np.inf, 1.0]]])
    counts = np.zeros(1, int)
    for nodes in levels:
        same_feature = (path_features == tree.feature[nodes, None]) * np.arange(
            path_features.shape[1]
        )
        last_match = same_feature.max(axis=1)
        parent = np.repeat(np.arange(len(nodes)), 2)
        child = tree.children(nodes)
        prev_bounds = path_bounds[parent, last_match[parent]]
        bounds = prev_bounds.copy()
        bounds[::2, 1] = np.fmin(bounds[::2, 1], tree.threshold[nodes])
        bounds[1::2, 0] = np.fmax(bounds[1::2, 0], tree.threshold[nodes])
        bounds[:, 2] *= tree.cover[child] / tree.cover[nodes[parent]]
        for results, level_result in (
            (children, child),
            (before, prev_bounds),
            (after, bounds),
        ):
            results.append(level_result)
        counts = counts + (last_match == 0)
        max_features = max(max_features, counts.max())
        is_internal = tree.feature[child] != LEAF
        next_parents = parent[is_internal]
        path_features = np.column_stack(
            [path_features[next_parents], tree.feature[nodes[next_parents]]]
        )
        path_bounds = np.hstack([path_bounds[next_parents], bounds[is_internal, None]])
        counts = counts[next_parents]
    return (
        np.concatenate(children),
        _FeatureBounds(*np.vstack(before).T),
        _FeatureBounds(*np.vstack(after).T),
        max_features,
    )


class TreeExplainer:
    """Computes Shapley values from precomputed, row-independent tables. The tree must have at least one split."""

    def __init__(self, tree: Tree):
        levels = tree.levels()
        children, self._before, self._after, max_features = _compute_edge_bounds(
            tree, levels
        )
        self._features = np.repeat(tree.feature[np.concatenate(levels)], 2)
        self._values = tree.value[children]
        ends = 2 * np.cumsum([len(nodes) for nodes in levels])
        self._levels = [
            slice(end - 2 * len(nodes), end) for nodes, end in zip(levels, ends)
        ]
        self._inner = [
            np.flatnonzero(tree.feature[children[level]] != LEAF)
            for level in self._levels
        ]
        self._splits = (
            tree.feature[tree.feature != LEAF],
            tree.threshold[tree.feature != LEAF],
        )
        self._used = np.unique(self._features)
        self._by_feature = (self._used[:, None] == self._features).astype(float)

        points, weights = np.polynomial.legendre.leggauss((max_features + 1) // 2)
        old_factors, old_gains = self._before.factors(_PASSES_BEFORE, (points + 1) / 2)
        new_factors, new_gains = self._after.factors(_PASSES_AFTER, (points + 1) / 2)
        # An edge replaces its feature's factor and cancels the contribution of an earlier edge on the same feature.
        self._growth = new_factors / old_factors
        self._credit = np.ascontiguousarray(
            (weights[:, None] / 2 * (new_gains - old_gains)).mT
        )
        self._block_rows = max(
            BLOCK_VALUES // (len(children) * len(points)), MIN_BLOCK_ROWS
        )

    def _shares(self, columns: np.ndarray) -> np.ndarray:
        values = columns[self._features]
        before = self._before.passed_by(values)
        after = self._after.passed_by(values)
        states = np.stack([~before, before & ~after, after], axis=1).astype(float)
        products, parent_products = [], np.ones((1, 1, 1))
        for level, internal in zip(self._levels, self._inner):
            product = self._growth[level] @ states[level]
            product.reshape(-1, 2, *product.shape[1:])[:] *= parent_products[:, None]
            products.append(product)
            parent_products = product[internal]
        contributions = np.empty_like(states)
        child_sums = 0.0
        for level, internal, subtree_values in zip(
            self._levels[::-1], self._inner[::-1], products[::-1]
        ):
            subtree_values *= self._values[level, None, None]
            subtree_values[internal] = child_sums
            np.matmul(self._credit[level], subtree_values, out=contributions[level])
            child_sums = subtree_values[::2] + subtree_values[1::2]
        return self._by_feature @ np.einsum("efr,efr->er", contributions, states)

    def _distinct(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray | slice]:
        """Deduplicate rows by split decisions, which determine Shapley values. Return them with the inverse index."""
        features, thresholds = self._splits
        if len(features) > MAX_PATTERN_SPLITS:
            return columns, slice(None)
        patterns = np.zeros(
            columns.shape[1], np.min_scalar_type(2 ** len(features) - 1)
        )
        for feature, threshold in zip(features, thresholds):
            patterns += patterns + (columns[feature] <= threshold)
        _, unique_indices, inverse = np.unique(
            patterns, return_index=True, return_inverse=True
        )
        return columns.take(unique_indices, axis=1), inverse

    def add_shares(self, columns: np.ndarray, contributions: np.ndarray) -> None:
        """Add this tree's Shapley values to `contributions` in place.

        Both arrays have shape (features, rows) and must not contain NaN. The values added for a row sum to the
        tree's output minus its expected value.
        """
        distinct, inverse = self._distinct(columns)
        tree_contributions = np.empty((len(self._used), distinct.shape[1]))
        for start in range(0, distinct.shape[1], self._block_rows):
            block = slice(start, start + self._block_rows)
            tree_contributions[:, block] = self._shares(distinct[:, block])
        for feature, feature_contributions in zip(self._used, tree_contributions):
            contributions[feature] += feature_contributions[inverse]
