"""Feature engineering and encoding for customer attributes.

`derive` computes a customer's numeric and categorical features. `encode` converts a derived row, from either the
store or a scoring request, into a vector for a given feature list. Using a vector instead of one column per dummy
avoids collisions between categories that differ only in case or whitespace. Jobs store and shuffle the derived rows,
which hold each category as a single value, and encode them only at the point of use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions import customer, vectors
from holdfast.functions.columns import without_codegen, constant_array, let, named
from holdfast.functions.numbers import rounded_sort_key, zero_if_null, safe_divide
from holdfast.functions.risk import COMPARISON_DIGITS
from holdfast.operators.profile import unpivot_columns, clamp_correlation
from holdfast.operators.scaling import Scaler, feature_statistics
from holdfast.schema import ADD_ONS, CONTRACTS, KEY, LABEL
from holdfast.session import small_frame

NUMERIC_FEATURES = (
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "paperless_billing",
    "monthly_charges",
    "total_charges",
    "phone_service",
    "total_services",
    "avg_monthly_spend_ratio",
    "combined_risk_flag",
    "payment_risk_flag",
    "contract_ordinal",
)
YES_NO_ATTRIBUTES = ("partner", "dependents", "phone_service", "paperless_billing")
TEXT_ATTRIBUTES = (
    "gender",
    "multiple_lines",
    "internet_service",
    *ADD_ONS,
    "payment_method",
)
CATEGORICAL_FEATURES = (*TEXT_ATTRIBUTES, "tenure_group")

# Up to this many dummies per column, one comparison per dummy is faster than an array lookup.
MAX_INLINE_DUMMIES = 16
FEATURE_LIST_SCHEMA = (
    "feature_no int, feature string, source_column string, category string"
)


def derive(customers_df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return each customer's id, `keep_cols`, and numeric and categorical features."""
    # Total charges are null until the first bill. The customer has paid nothing yet, so zero is correct.
    total_charges = zero_if_null(F.col("total_charges"))
    month_to_month = F.col("contract") == CONTRACTS[0]
    no_tech_support = F.col("tech_support") == "No"
    computed = {
        **{name: customer.yes_flag(name) for name in YES_NO_ATTRIBUTES},
        "total_charges": total_charges,
        "total_services": customer.add_on_count(),
        "avg_monthly_spend_ratio": customer.average_spend(total_charges),
        "combined_risk_flag": customer.at_risk_new_customer_flag(
            month_to_month, no_tech_support
        ),
        "payment_risk_flag": customer.manual_payment_flag(),
        "contract_ordinal": customer.contract_ordinal(),
        "tenure_group": F.coalesce(
            customer.tenure_bucket(), F.lit(customer.UNKNOWN_TENURE)
        ),
    }
    unchanged = [
        name
        for name in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
        if name not in computed
    ]
    return customers_df.select(KEY, *keep_cols, *unchanged, *named(computed))


@dataclass(frozen=True)
class Vocabulary:
    """The categories of each categorical feature in code point order. Dummy encoding drops the first category."""

    categories: dict[str, list[str]]

    def dummies(self) -> list[tuple[str, str]]:
        return [
            (column, value)
            for column in CATEGORICAL_FEATURES
            for value in self.categories[column][1:]
        ]

    def feature_names(self) -> tuple[str, ...]:
        return (
            *NUMERIC_FEATURES,
            *(f"{column}_{value}" for column, value in self.dummies()),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ordered feature list, with the source column and category of each dummy."""
        sources = [(None, None)] * len(NUMERIC_FEATURES) + self.dummies()
        rows = [
            (i, name, *source)
            for i, (name, source) in enumerate(zip(self.feature_names(), sources), 1)
        ]
        return small_frame(spark, rows, FEATURE_LIST_SCHEMA)

    def sparse_features(self) -> Column:
        """Encode a derived row in Spark ML's sparse vector layout, using one lookup per categorical column."""
        indices, offset = [*map(F.lit, range(len(NUMERIC_FEATURES)))], len(
            NUMERIC_FEATURES
        )
        for column in CATEGORICAL_FEATURES:
            position = F.array_position(
                constant_array(self.categories[column][1:], "string"), F.col(column)
            )
            indices.append(offset + F.nullifzero(position).cast("int") - 1)
            offset += len(self.categories[column][1:])
        values = F.array(
            *(_FeatureSpec(name).value() for name in NUMERIC_FEATURES),
            *[F.lit(1.0)] * len(self.categories),
        )

        def build_vector(active_indices: Column) -> Column:
            fields = {
                "type": F.lit(0).cast("byte"),
                "size": F.lit(offset),
                "indices": active_indices,
            }
            return F.struct(
                *named(fields),
                F.slice(values, 1, F.size(active_indices)).alias("values"),
            )

        return let(F.array_compact(F.array(*indices)), build_vector).alias("features")

    def set_dummies(self) -> Column:
        """Return the names of the dummies that equal 1 for a derived row."""
        names = [
            F.when(F.col(column) != values[0], F.concat(F.lit(f"{column}_"), column))
            for column, values in self.categories.items()
            if values
        ]
        return F.array_compact(F.array(*names).cast("array<string>"))


def fit_vocabulary(derived_df: DataFrame) -> Vocabulary:
    """Collect every categorical feature's categories in one pass. The model stores all, regardless of cardinality."""
    pairs = unpivot_columns(derived_df, CATEGORICAL_FEATURES).distinct().collect()
    return Vocabulary(
        {
            column: sorted(v for name, v in pairs if name == column)
            for column in CATEGORICAL_FEATURES
        }
    )


class _FeatureSpec(NamedTuple):
    name: str
    mean: float = 0.0
    std: float = 1.0

    @property
    def source(self) -> str | None:
        """The source categorical column, or None if this feature is not a dummy."""
        return next(
            (
                column
                for column in CATEGORICAL_FEATURES
                if self.name.startswith(f"{column}_")
            ),
            None,
        )

    @property
    def category(self) -> str:
        return self.name.removeprefix(f"{self.source}_")

    def scaled(self, value: Column | float) -> Column | float:
        return (
            value if (self.mean, self.std) == (0, 1) else (value - self.mean) / self.std
        )

    def value(self) -> Column:
        if self.source:
            return F.when(
                F.col(self.source) == self.category, self.scaled(1.0)
            ).otherwise(self.scaled(0.0))
        return F.lit(
            self.scaled(
                F.coalesce(self.name, F.lit(0.0))
                if self.name in NUMERIC_FEATURES
                else 0.0
            )
        )


def _lookup_dummy_values(column: str, dummies: Sequence[_FeatureSpec]) -> Column:
    """Return a column's dummy values, using an expression whose size is independent of the number of dummies."""
    inactive, active = (
        vectors.constant_vector(dummy.scaled(value) for dummy in dummies)
        for value in (0.0, 1.0)
    )

    def encode_one_hot(pos: Column) -> Column:
        parts = (
            F.slice(inactive, 1, pos - 1),
            F.slice(active, pos, 1),
            F.slice(inactive, pos + 1, len(dummies)),
        )
        return F.when(pos > 0, F.concat(*parts)).otherwise(inactive)

    categories = constant_array((dummy.category for dummy in dummies), "string")
    return let(F.array_position(categories, F.col(column)).cast("int"), encode_one_hot)


def _assemble_vector(features: Sequence[_FeatureSpec]) -> Column:
    parts, inlined = [], []
    for column, group in groupby(features, lambda feature: feature.source):
        if len(group := list(group)) > MAX_INLINE_DUMMIES and column:
            parts = [*parts, F.array(*inlined), _lookup_dummy_values(column, group)]
            inlined = []
        else:
            inlined += [feature.value() for feature in group]
    return without_codegen(
        F.concat(*parts, F.array(*inlined)) if parts else F.array(*inlined)
    ).alias("features")


def encode(names: Sequence[str]) -> Column:
    """Encode a derived row as a ``features`` vector. Nulls, unknown categories and unknown features map to 0."""
    return _assemble_vector(list(map(_FeatureSpec, names)))


def encode_scaled(scaler: Scaler) -> Column:
    """`encode` and standardise in one step."""
    return _assemble_vector(
        list(map(_FeatureSpec, scaler.names, scaler.means, scaler.stds))
    )


def label_correlations(features_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, ranked by magnitude; null if either is constant.

    The label is binary, so the correlation can be derived from each class's count, mean and variance.
    """

    def get_class_stat(label: int, statistic: str) -> Column:
        return F.max(F.when(F.col(LABEL) == label, F.col(statistic)))

    positive_rate = get_class_stat(1, "count") / F.sum("count")
    between_std = (get_class_stat(1, "mean") - get_class_stat(0, "mean")) * F.sqrt(
        positive_rate * (1 - positive_rate)
    )
    within_std = F.sqrt(F.sum(F.col("variance") * F.col("count")) / F.sum("count"))
    corr = F.when(
        F.min("min") < F.max("max"),
        clamp_correlation(safe_divide(between_std, F.hypot(between_std, within_std))),
    )
    correlations_df = (
        feature_statistics(features_df, LABEL)
        .groupBy("position")
        .agg(corr.alias("correlation"))
    )
    # The unpartitioned window is safe because there is only one row per feature.
    by_strength = Window.orderBy(
        rounded_sort_key(F.abs("correlation"), COMPARISON_DIGITS).desc_nulls_last(),
        "position",
    )
    return (
        small_frame(
            features_df.sparkSession, enumerate(names), "position int, feature string"
        )
        .join(correlations_df, "position", "left")
        .select(
            "feature",
            "correlation",
            F.row_number().over(by_strength).alias("strength_rank"),
        )
    )
