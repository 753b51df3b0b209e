"""Balance two classes by interpolating between minority-class neighbours (SMOTE, Chawla et al. 2002)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.hashing import hash_bucket, order_key, uniform
from holdfast.operators.hash_order import with_position
from holdfast.operators.neighbors import EXACT, nearest_others
from holdfast.operators.skew import salted_join
from holdfast.schema import LABEL, SEED
from holdfast.session import materialize, small_frame

NEIGHBOR_COUNT = 5
# Number of synthetic rows that fit in one task even if they all join to the same source row.
ROWS_PER_SALT = 50_000
SYNTHETIC_SCHEMA = f"synthetic_no bigint, {LABEL} int, base_id string, neighbor_id string, gap double, features array<double>"


@dataclass(frozen=True)
class ClassSizes:
    stayed: int
    churned: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassSizes:
        return cls(
            *df.select(*(F.count_if(F.col(LABEL) == label) for label in (0, 1))).first()
        )

    @property
    def total(self) -> int:
        return self.stayed + self.churned

    @property
    def minority(self) -> int:
        """The label of the minority class, or the churn label on a tie."""
        return int(self.churned <= self.stayed)

    @property
    def minority_size(self) -> int:
        return min(self.stayed, self.churned)

    @property
    def shortfall(self) -> int:
        """The number of synthetic rows to add. Interpolation requires at least two minority rows."""
        return abs(self.stayed - self.churned) if self.minority_size >= 2 else 0

    def balanced(self) -> ClassSizes:
        majority_size = max(self.stayed, self.churned)
        return ClassSizes(majority_size, majority_size) if self.shortfall else self


def minority_neighbors(
    train_df: DataFrame, sizes: ClassSizes, width: int, recall: float = EXACT
) -> DataFrame:
    """Find each minority-class row's nearest neighbours within that class."""
    return nearest_others(
        train_df.where(F.col(LABEL) == sizes.minority), NEIGHBOR_COUNT, width, recall
    )


def _sample_neighbor_pairs(
    neighbors: DataFrame, sizes: ClassSizes, seed: int
) -> DataFrame:
    """Uniformly sample a ``base_id`` and one of its neighbours (``neighbor_id``) for each ``synthetic_no``."""
    bases = materialize(
        neighbors.select(
            F.col("row_id").alias("base_id"), F.col("neighbors.row_id").alias("choices")
        )
    )
    position = F.floor(uniform("synthetic_no", f"{seed}|base") * sizes.minority_size)
    neighbor_id = F.get(
        "choices", hash_bucket("synthetic_no", f"{seed}|neighbor", F.size("choices"))
    )
    return (
        neighbors.sparkSession.range(1, sizes.shortfall + 1)
        .toDF("synthetic_no")
        .withColumn("position", position)
        .join(with_position(bases, order_key("base_id", seed)), "position")
        .select("synthetic_no", "base_id", neighbor_id.alias("neighbor_id"))
    )


def generate_synthetic_rows(
    train_df: DataFrame,
    sizes: ClassSizes,
    width: int,
    recall: float = EXACT,
    seed: int = SEED,
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Generate the rows that balance `train_df`, each interpolated between a minority row and one of its neighbours.

    Base, neighbour and gap are hashed from ``synthetic_no``, so they are independent of row order and task retries.
    """
    if not sizes.shortfall:
        return small_frame(train_df.sparkSession, [], SYNTHETIC_SCHEMA)
    pairs = _sample_neighbor_pairs(
        minority_neighbors(train_df, sizes, width, recall), sizes, seed
    )
    # Duplicate rows share the same few neighbours, which can skew the join keys.
    use_salt = sizes.shortfall > lane_rows
    sampled = pairs = materialize(pairs) if use_salt else pairs
    minority = train_df.where(F.col(LABEL) == sizes.minority).select(
        "row_id", "features"
    )
    for endpoint in ("base", "neighbor"):
        key = [f"{endpoint}_id"]
        lookup = minority.toDF(f"{endpoint}_id", endpoint)
        pairs = (
            salted_join(pairs, lookup, key, "synthetic_no", counted=sampled)
            if use_salt
            else pairs.join(lookup, key)
        )
    features = F.zip_with(
        "base", "neighbor", lambda start, end: start + F.col("gap") * (end - start)
    )
    return pairs.withColumn("gap", uniform("synthetic_no", f"{seed}|gap")).select(
        "synthetic_no",
        F.lit(sizes.minority).alias(LABEL),
        "base_id",
        "neighbor_id",
        "gap",
        features.alias("features"),
    )
