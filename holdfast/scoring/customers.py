"""Score customer records from the store or the update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.bundle import ModelBundle
from holdfast.models.learning import predict_probabilities
from holdfast.operators import features
from holdfast.operators.scaling import Scaler
from holdfast.schema import KEY


def customer_vectors(
    customers_df: DataFrame, scaler: Scaler, *keep_cols: str
) -> DataFrame:
    """Return each customer's ID, `keep_cols` and scaled ``features`` vector."""
    # Nest the passthrough columns in a struct to avoid name collisions with derived features.
    derived_df = features.derive(customers_df, F.struct(*keep_cols).alias("kept"))
    return derived_df.select(KEY, "kept.*", features.encode_scaled(scaler))


def score_customers(df: DataFrame, bundle: ModelBundle, *keep_cols: str) -> DataFrame:
    """Return one row per model and customer with ``churn_probability`` and `keep_cols`."""
    return predict_probabilities(
        customer_vectors(df, bundle.scaler, *keep_cols),
        bundle.formulas(),
        KEY,
        *keep_cols,
    )
