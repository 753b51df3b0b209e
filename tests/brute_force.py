"""Brute-force reference implementations of the library's optimized algorithms."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int, skip_self: bool = False
) -> list[list[tuple[float, int]]]:
    """Return the (rounded squared distance, row index) pairs of each query's k nearest neighbors."""
    neighbors = []
    for query_index, query in enumerate(queries):
        distances = np.round(((points - query) ** 2).sum(axis=1), 6)
        order = [
            row
            for row in np.argsort(distances, kind="stable")[: k + 1]
            if not (skip_self and row == query_index)
        ]
        neighbors.append([(float(distances[row]), int(row)) for row in order[:k]])
    return neighbors


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def f1(labels, scores) -> float:
    labels = np.asarray(labels) == 1
    predictions = np.asarray(scores) > 0.5
    return 2 * (labels & predictions).sum() / (labels.sum() + predictions.sum())


def log_loss(labels, scores) -> float:
    return float(
        -np.log(
            np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
        ).mean()
    )


def logistic_probabilities(weights: np.ndarray, points: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[0] - points @ weights[1:]))


def logistic_objective(
    weights: np.ndarray, points: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> float:
    return (
        c * len(labels) * log_loss(labels, logistic_probabilities(weights, points))
        + weights[1:] @ weights[1:] / 2
    )


def logistic_minimum(
    points: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Find the intercept and coefficients that minimize `logistic_objective` using Newton's method."""
    design_matrix = np.column_stack([np.ones(len(points)), points])
    weights = np.zeros(design_matrix.shape[1])
    penalty_mask = np.r_[0.0, np.ones(points.shape[1])]
    for _ in range(50):
        p = logistic_probabilities(weights, points)
        hessian = c * (design_matrix.T * (p * (1 - p))) @ design_matrix + np.diag(
            penalty_mask
        )
        weights -= np.linalg.solve(
            hessian, c * design_matrix.T @ (p - labels) + penalty_mask * weights
        )
    return weights


def tree_expected_value(
    nodes: list[dict],
    row: dict[str, float],
    known_features: set[str],
    node_index: int = 0,
) -> float:
    """Return a saved tree's expected output, following `row` at splits on `known_features` and averaging at others."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    children = (node["left_node"], node["right_node"])
    if node["feature"] in known_features:
        return tree_expected_value(
            nodes,
            row,
            known_features,
            children[int(row[node["feature"]] > node["threshold"])],
        )
    return (
        sum(
            nodes[child]["cover"]
            * tree_expected_value(nodes, row, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def shapley_values(nodes: list[dict], row: dict[str, float]) -> dict[str, float]:
    """Compute the Shapley values of `tree_expected_value` by enumerating every subset of the tree's features."""
    features = {node["feature"] for node in nodes} - {None}
    subsets = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    expected_values = {
        subset: tree_expected_value(nodes, row, subset) for subset in subsets
    }
    return {
        feature: sum(
            (expected_values[subset | {feature}] - expected_values[subset])
            / (len(features) * math.comb(len(features) - 1, len(subset)))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }


def top_contribution_indices(contributions, count: int = 3) -> list[int]:
    """Return the indices of the largest contributions by absolute value."""
    return sorted(
        range(len(contributions)), key=lambda i: -round(abs(contributions[i]), 9)
    )[:count]


def shapley_by_leaf(tree, points: np.ndarray) -> np.ndarray:
    """Compute a trained tree's Shapley values using the standard Shapley weights, summing coalitions by size."""
    contributions = np.zeros(points.shape)
    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        if (feature := tree.feature[node]) >= 0:
            on_path, cover_fraction = path.get(feature, (True, 1.0))
            goes_left = points[:, feature] <= tree.threshold[node]
            for child, takes_branch in (
                (tree.left[node], goes_left),
                (tree.right[node], ~goes_left),
            ):
                path_entry = (
                    on_path & takes_branch,
                    cover_fraction * tree.cover[child] / tree.cover[node],
                )
                stack.append((child, path | {feature: path_entry}))
        elif tree.value[node]:
            # by_size[s, f] sums the leaf's weight over all coalitions of s features that exclude feature f.
            feature_count = len(path)
            by_size = np.zeros((feature_count, feature_count, len(points)))
            by_size[:1] = 1
            for i, (on_path, cover_fraction) in enumerate(path.values()):
                next_by_size = by_size * cover_fraction
                next_by_size[1:] += by_size[:-1] * on_path
                next_by_size[:, i] = by_size[:, i]
                by_size = next_by_size
            weighted_sums = np.tensordot(
                [
                    1 / (feature_count * math.comb(feature_count - 1, size))
                    for size in range(feature_count)
                ],
                by_size,
                1,
            )
            for weighted_sum, (feature, (on_path, cover_fraction)) in zip(
                weighted_sums, path.items()
            ):
                contributions[:, feature] += (
                    tree.value[node] * (on_path - cover_fraction) * weighted_sum
                )
    return contributions
