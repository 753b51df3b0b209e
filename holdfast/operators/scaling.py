"""Summary statistics and standardisation for feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.functions import vectors
from holdfast.session import small_frame

SCALER_SCHEMA = "feature_no int, feature string, scaler_mean double, scaler_std double"
_STATISTICS = ("mean", "variance", "min", "max")


@dataclass(frozen=True)
class Scaler:
    """The ordered feature list with each feature's mean and standard deviation."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> Scaler:
        """Build a scaler from collected rows with the columns in `SCALER_SCHEMA`."""
        sorted_rows = sorted(rows, key=lambda row: row.feature_no)
        return cls(
            *(
                tuple(row[column] for row in sorted_rows)
                for column in ("feature", "scaler_mean", "scaler_std")
            )
        )

    @property
    def width(self) -> int:
        return len(self.names)

    def table(self, spark: SparkSession) -> DataFrame:
        return small_frame(
            spark,
            zip(range(1, self.width + 1), self.names, self.means, self.stds),
            SCALER_SCHEMA,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with its standardised values."""
        return df.withColumn(
            "features", vectors.standardized("features", self.means, self.stds)
        )


def feature_statistics(df: DataFrame, group_column: str | None = None) -> DataFrame:
    """Compute the count, mean, population variance, min and max per group and ``position`` in ``features``."""
    summary = Summarizer.metrics("count", *_STATISTICS).summary(
        array_to_vector(F.col("features"))
    )
    # Group by a constant so empty input yields no rows. Spark ML's Summarizer fails on an empty global aggregation.
    group_key = F.col(group_column) if group_column else F.lit(True).alias("everyone")
    stats = F.arrays_zip(
        *(vector_to_array(F.col(f"summary.{name}")).alias(name) for name in _STATISTICS)
    )
    count = F.col("count")
    return (
        df.groupBy(group_key)
        .agg(summary.alias("summary"))
        .select("*", "summary.count", F.posexplode(stats).alias("position", "figures"))
        .select(
            *([group_column] if group_column else []), "position", count, "figures.*"
        )
        .withColumn("variance", F.col("variance") * (count - 1) / count)
    )


def fit_scaler(train_df: DataFrame, feature_names: Sequence[str]) -> Scaler:
    """Fit means and population standard deviations. A constant feature gets a std of 1 and scales to exactly 0.

    Spark ML's scaler uses the sample standard deviation (n - 1), which does not match how the saved models were fitted.
    """
    has_variance = (F.col("min") < F.col("max")) & (F.col("variance") > 0)
    mean = F.when(has_variance, F.col("mean")).otherwise(F.col("min"))
    std = F.when(has_variance, F.sqrt("variance")).otherwise(1.0)
    stats = sorted(
        feature_statistics(train_df)
        .select("position", mean.alias("mean"), std.alias("std"))
        .collect()
    )
    return Scaler(
        tuple(feature_names) if stats else (),
        tuple(row.mean for row in stats),
        tuple(row.std for row in stats),
    )


def feature_means(df: DataFrame, num_features: int) -> tuple[float, ...]:
    """Return each feature's mean, or 0 for empty input. Unlike ``avg``, this is exact for constant features."""
    means_by_position = dict(
        feature_statistics(df).select("position", "mean").collect()
    )
    return tuple(
        means_by_position.get(position, 0.0) for position in range(num_features)
    )
