"""Customer-level column expressions over the customer store schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import count_true, flag
from holdfast.schema import (
    ADD_ONS,
    CONTRACTS,
    LABEL,
    MANUAL_PAYMENT_METHODS,
    MAX_TENURE,
)

# Tenure buckets as (inclusive upper bound in months, label), followed by the labels for longer and unknown tenures.
TENURE_BUCKETS = ((12, "0-12"), (24, "13-24"), (48, "25-48"))
LONG_TENURE = "49+"
UNKNOWN_TENURE = "nan"
NEW_CUSTOMER_MONTHS = 12


def churned() -> Column:
    """Return whether the customer has churned. Null and any value other than 'Yes' count as retained."""
    return F.col("churn").eqNullSafe("Yes")


def churn_label() -> Column:
    """Return the binary (0/1) label column for model training."""
    return churned().cast("int").alias(LABEL)


def yes_flag(column: str) -> Column:
    """Return 1 if the value is exactly 'Yes', otherwise 0."""
    return flag(F.col(column) == "Yes")


def clamped_tenure_bucket() -> Column:
    """Return the tenure bucket, clamping out-of-range values to the first or last bucket."""
    tenure = F.col("tenure")
    return F.coalesce(
        *(F.when(tenure <= upper, label) for upper, label in TENURE_BUCKETS),
        F.lit(LONG_TENURE),
    )


def tenure_bucket() -> Column:
    """Return the tenure bucket, or null if tenure is null or out of range."""
    return F.when(F.col("tenure").between(0, MAX_TENURE), clamped_tenure_bucket())


def add_on_count() -> Column:
    """Count how many of the six add-on services the customer subscribes to."""
    return count_true(F.col(name) == "Yes" for name in ADD_ONS)


def contract_ordinal() -> Column:
    """Encode the contract type as a zero-based ordinal by duration, or null for an unknown type."""
    contract = F.col("contract")
    return F.coalesce(
        *(F.when(contract == name, ordinal) for ordinal, name in enumerate(CONTRACTS))
    )


def average_spend(total_charges: Column) -> Column:
    """Return average charges per month of tenure, falling back to monthly_charges for customers not yet billed."""
    tenure = F.col("tenure")
    return F.when(tenure > 0, total_charges / tenure).otherwise(
        F.col("monthly_charges")
    )


def at_risk_new_customer_flag(
    is_month_to_month: Column, has_no_tech_support: Column
) -> Column:
    """Return 1 for first-year customers on a month-to-month contract without tech support, otherwise 0."""
    return flag(
        (F.col("tenure") < NEW_CUSTOMER_MONTHS)
        & is_month_to_month
        & has_no_tech_support
    )


def manual_payment_flag() -> Column:
    """Return 1 if the payment method requires a manual payment each month, otherwise 0."""
    return flag(F.col("payment_method").isin(*MANUAL_PAYMENT_METHODS))
