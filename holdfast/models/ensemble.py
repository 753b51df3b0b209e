"""Forests and boosted trees as column expressions. Only the feature vector is sent to Python, in Arrow batches."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.arrays import to_feature_major_matrix, to_matrix, to_vectors
from holdfast.functions.numbers import logistic
from holdfast.models.attribution import TreeExplainer
from holdfast.models.tree import LEAF, Tree

TREE_MODELS = ("forest", "boosted")


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A 'forest' averages its trees into a probability. A 'boosted' model adds them to its intercept, in log-odds."""

    name: str
    trees: list[Tree]
    width: int
    intercept: float = 0.0

    @property
    def _divisor(self) -> int:
        return len(self.trees) if self.name == "forest" else 1

    def output(self) -> Column:
        @F.arrow_udf("double")
        def ensemble_output(features: pa.Array) -> pa.Array:
            columns = to_feature_major_matrix(features, self.width)
            total = sum(tree.value[tree.leaves(columns)] for tree in self.trees)
            return pa.array(self.intercept + total / self._divisor)

        return ensemble_output("features")

    def probability(self) -> Column:
        return self.output() if self.name == "forest" else logistic(self.output())

    def base_value(self, background: Sequence[float] = ()) -> float:
        """Return the expected output. `background` is unused, as node covers supply the background distribution."""
        return (
            self.intercept
            + math.fsum(tree.expected_values()[0] for tree in self.trees)
            / self._divisor
        )

    def shapley_values(self, vectors: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values for each row of `vectors`. Duplicate rows are computed only once."""
        # NaN goes right at every split, as infinity does.
        vectors = np.where(np.isnan(vectors), np.inf, vectors)
        row_bytes = vectors.view(f"V{vectors.itemsize * self.width}").ravel()
        _, unique_indices, inverse = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        columns = np.ascontiguousarray(vectors[unique_indices].T)
        contributions = np.zeros_like(columns)
        for tree in self.trees:
            if tree.feature[0] != LEAF:
                TreeExplainer(tree).add_shares(columns, contributions)
        return contributions.T[inverse] / self._divisor

    def _explained_or_null(self, vectors: np.ndarray) -> pa.Array:
        """Compute Shapley values, bisecting and retrying a failed batch so that only the failing rows get null."""
        try:
            return to_vectors(self.shapley_values(vectors))
        except (ArithmeticError, IndexError, MemoryError, ValueError):
            if len(vectors) > 1:
                return pa.concat_arrays(
                    [
                        self._explained_or_null(half)
                        for half in np.array_split(vectors, 2)
                    ]
                )
            logging.getLogger("holdfast").exception(
                "Could not explain a %s score.", self.name
            )
            return pa.nulls(len(vectors), pa.list_(pa.float64()))

    def contributions(
        self, background: Sequence[float] = (), lenient: bool = False
    ) -> Column:
        """Return each feature's contribution relative to `base_value`. If `lenient`, failing rows get null."""

        @F.arrow_udf("array<double>")
        def ensemble_contributions(features: pa.Array) -> pa.Array:
            vectors = to_matrix(features, self.width)
            return (
                self._explained_or_null(vectors)
                if lenient
                else to_vectors(self.shapley_values(vectors))
            )

        return ensemble_contributions("features")
