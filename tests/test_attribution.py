import numpy as np

from holdfast.models.attribution import TreeExplainer
from holdfast.models.ensemble import TreeEnsemble
from holdfast.models.tree import LEAF, Tree


def test_rows_with_identical_split_decisions_are_explained_once(monkeypatch):
    stump = Tree(
        *map(
            np.array,
            (
                [1, LEAF, LEAF],
                [0.0, 0, 0],
                [1, 0, 0],
                [2, 0, 0],
                [4.0, 1, 3],
                [0.0, 8, 4],
            ),
        )
    )
    vectors = np.random.default_rng(1).normal(size=(1000, 2))
    row_counts = []
    original_shares = TreeExplainer._shares

    def shares_spy(explainer, columns):
        row_counts.append(columns.shape[1])
        return original_shares(explainer, columns)

    monkeypatch.setattr(TreeExplainer, "_shares", shares_spy)
    actual = TreeEnsemble("boosted", [stump], 2).shapley_values(vectors)
    np.testing.assert_allclose(actual, np.where(vectors[:, 1:] <= 0, [0, 3], [0, -1]))
    assert sum(row_counts) == 2
