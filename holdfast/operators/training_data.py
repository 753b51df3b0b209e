"""Prepare training data from labelled customers: split, then scale, then oversample.

This order prevents test data from leaking into the scaler or the synthetic rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import EPSILON, rounded_ratio
from holdfast.operators import features
from holdfast.operators.neighbors import EXACT
from holdfast.operators.oversampling import ClassSizes, generate_synthetic_rows
from holdfast.operators.scaling import Scaler, feature_means, fit_scaler
from holdfast.operators.splitting import TEST_SHARE, Split, fit_split, held_out_size
from holdfast.schema import KEY, LABEL, ROW_COLUMNS
from holdfast.session import (
    materialize,
    run_concurrently,
    small_frame,
    repartition_if_small,
)

BACKGROUND_ROWS = 100


def subset_sizes(
    total_sizes: ClassSizes, test_fraction: float = TEST_SHARE
) -> dict[str, ClassSizes]:
    """Return the class sizes for 'train', 'test' and 'balanced' (the training set after oversampling)."""
    test_sizes = ClassSizes(
        held_out_size(total_sizes.stayed, test_fraction),
        held_out_size(total_sizes.churned, test_fraction),
    )
    train_sizes = ClassSizes(
        total_sizes.stayed - test_sizes.stayed, total_sizes.churned - test_sizes.churned
    )
    return {
        "train": train_sizes,
        "test": test_sizes,
        "balanced": train_sizes.balanced(),
    }


def class_balance(
    spark: SparkSession, sizes_by_stage: dict[str, ClassSizes]
) -> DataFrame:
    """Return the row count and proportion of each non-empty class per stage."""
    rows = [
        (stage, label, count, sizes.total)
        for stage, sizes in sizes_by_stage.items()
        for label, count in enumerate((sizes.stayed, sizes.churned))
        if count
    ]
    counts_df = small_frame(
        spark, rows, f"stage string, {LABEL} int, row_count bigint, total bigint"
    )
    return counts_df.withColumn(
        "share", rounded_ratio(F.col("row_count"), F.col("total"), 3)
    ).drop("total")


@dataclass(frozen=True, eq=False)
class SplitMatrix:
    """An unscaled feature matrix with columns (row_id, churn_binary, features, subset, fold)."""

    rows: DataFrame
    names: tuple[str, ...]
    split: Split

    @classmethod
    def from_matrix(
        cls, matrix_df: DataFrame, feature_names: tuple[str, ...], split: Split
    ) -> SplitMatrix:
        return cls(
            split.apply(matrix_df).withColumnRenamed(KEY, "row_id"),
            feature_names,
            split,
        )

    @classmethod
    def from_customers(cls, labelled_df: DataFrame) -> SplitMatrix:
        """Derive and encode features for labelled customers and split the rows, reading the input once."""
        derived_df = materialize(
            features.derive(repartition_if_small(labelled_df, KEY), LABEL)
        )
        vocabulary, split = run_concurrently(
            derived_df.sparkSession,
            lambda: features.fit_vocabulary(derived_df),
            lambda: fit_split(derived_df),
        )
        feature_names = vocabulary.feature_names()
        return cls.from_matrix(
            derived_df.select(KEY, LABEL, features.encode(feature_names)),
            feature_names,
            split,
        )

    def subset(self, name: str) -> DataFrame:
        return self.rows.where(F.col("subset") == name).select(*ROW_COLUMNS)

    def sizes(self) -> dict[str, ClassSizes]:
        return subset_sizes(
            ClassSizes(*(self.split.cuts.sizes.get(label, 0) for label in (0, 1))),
            self.split.share,
        )

    def fit_scaler(self) -> Scaler:
        return fit_scaler(self.subset("train"), self.names)

    def standardized(self) -> StandardizedSets:
        return standardize(
            self.subset("train"), self.subset("test"), self.names, self.sizes()["train"]
        )


@dataclass(frozen=True, eq=False)
class StandardizedSets:
    """Training and test sets (row_id, churn_binary, features) before oversampling, scaled with training statistics."""

    scaler: Scaler
    train: DataFrame
    test: DataFrame
    train_sizes: ClassSizes

    def synthetic(self, recall: float = EXACT) -> DataFrame:
        return generate_synthetic_rows(
            self.train, self.train_sizes, self.scaler.width, recall
        )

    def balanced(self, recall: float = EXACT) -> DataFrame:
        """Return the union of the training and synthetic rows, distinguished by ``subset``."""
        synthetic_df = self.synthetic(recall).withColumn(
            "row_id", F.col("synthetic_no").cast("string")
        )
        return with_subset(self.train, "train").union(
            with_subset(synthetic_df, "synthetic")
        )


def with_subset(df: DataFrame, name: str) -> DataFrame:
    """Select `ROW_COLUMNS`, preceded by a ``subset`` column set to `name`."""
    return df.select(F.lit(name).alias("subset"), *ROW_COLUMNS)


def standardize(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_names: tuple[str, ...],
    train_sizes: ClassSizes,
) -> StandardizedSets:
    """Fit a scaler to the training rows and apply it to both sets."""
    scaler = fit_scaler(train_df, feature_names)
    return StandardizedSets(
        scaler,
        *(scaler.apply(df.select(*ROW_COLUMNS)) for df in (train_df, test_df)),
        train_sizes,
    )


def background_means(train_df: DataFrame, num_features: int) -> tuple[float, ...]:
    """Return the scaled feature means of the first training rows by id, used as the baseline for explanations."""
    means = feature_means(
        train_df.orderBy("row_id").limit(BACKGROUND_ROWS), num_features
    )
    return tuple(0.0 if abs(mean) < EPSILON else mean for mean in means)
