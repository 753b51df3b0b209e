"""Stratified test sets and cross-validation folds with exact sizes, reproducible across jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import order_key
from holdfast.operators.hash_order import SplitBoundaries, find_split_boundaries
from holdfast.schema import KEY, LABEL, SEED

TEST_SHARE = 0.2
FOLDS = 3


def held_out_size(class_size: int, test_fraction: float = TEST_SHARE) -> int:
    """Return the number of customers in a class to assign to the test set."""
    return int(class_size * test_fraction + 0.5)


def _fold_ends(size: int) -> list[int]:
    return [size * fold // FOLDS for fold in range(1, FOLDS)]


@dataclass(frozen=True, eq=False)
class Split:
    """A stratified split that orders each class by hash, with the test rows first and then the training folds."""

    cuts: SplitBoundaries
    share: float

    def apply(self, customers_df: DataFrame) -> DataFrame:
        """Add ``subset`` ('train' or 'test') and ``fold`` (null for test rows)."""
        is_train = self.cuts.is_beyond(0)
        subset = F.when(is_train, "train").otherwise("test")
        fold = F.when(is_train, self.cuts.passed(range(1, FOLDS)))
        return customers_df.withColumns({"subset": subset, "fold": fold})


def fit_split(
    customers_df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Compute the split for labelled customers. Scans only ids and labels, a few times, without shuffling the rows."""

    def get_boundary_ranks(size: int) -> list[int]:
        test_size = held_out_size(size, test_fraction)
        return [test_size, *(test_size + end for end in _fold_ends(size - test_size))]

    return Split(
        find_split_boundaries(
            customers_df, order_key(KEY, seed), LABEL, get_boundary_ranks
        ),
        test_fraction,
    )


def with_folds(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``fold`` column, stratified by class. Requires a unique ``row_id``."""
    boundaries = find_split_boundaries(
        df, order_key("row_id", f"{seed}|fold"), LABEL, _fold_ends
    )
    return df.withColumn("fold", boundaries.passed(range(FOLDS - 1)))


def stratified_sample(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample `fraction` of each class, rounding the row count down. Requires a unique ``row_id``."""
    boundaries = find_split_boundaries(
        df,
        order_key("row_id", f"{seed}|sample"),
        LABEL,
        lambda size: [int(size * fraction)],
    )
    return df.where(~boundaries.is_beyond(0))
