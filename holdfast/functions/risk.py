"""Convert model probabilities and feature contributions into risk levels and reasons for retention agents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.columns import constant_array, flag

PROBABILITY_COLUMN = "churn_probability"
DECISION_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.66
MEDIUM_RISK_THRESHOLD = 0.33
REASON_COUNT = 3
# Compare contributions to this many decimal places so floating-point noise does not affect rankings.
COMPARISON_DIGITS = 9


def predicted(probability_col: str = PROBABILITY_COLUMN) -> Column:
    """Return the predicted class (0 or 1)."""
    return flag(F.col(probability_col) > DECISION_THRESHOLD)


def risk_level(
    probability_col: str = PROBABILITY_COLUMN,
    high: float = HIGH_RISK_THRESHOLD,
    medium: float = MEDIUM_RISK_THRESHOLD,
) -> Column:
    """Map the probability to a risk level of 'High', 'Medium' or 'Low'."""
    probability = F.col(probability_col)
    return (
        F.when(probability >= high, "High")
        .when(probability >= medium, "Medium")
        .otherwise("Low")
    )


def display_score_columns() -> dict[str, Column]:
    """Return the rounded probability and risk level for a scoring response. The level uses the unrounded value."""
    return {
        PROBABILITY_COLUMN: F.round(PROBABILITY_COLUMN, 4),
        "risk_level": risk_level(),
    }


def format_percent(probability_col: str = PROBABILITY_COLUMN) -> Column:
    """Format the probability as a percentage string such as '71.0%'."""
    return F.format_string("%.1f%%", F.col(probability_col) * 100)


def feature_name(feature_names: Sequence[str], index: Column) -> Column:
    """Look up a feature name by its zero-based index."""
    return constant_array(feature_names, "string")[index]


def _format_reason(
    feature_names: Sequence[str], reason: Column, risk_label: str
) -> Column:
    effect = F.when(reason["contribution"] > 0, f" increases {risk_label}").otherwise(
        f" decreases {risk_label}"
    )
    return F.concat(feature_name(feature_names, reason["position"]), effect)


def format_customer_reason(feature_names: Sequence[str], reason: Column) -> Column:
    """Format a (position, contribution) struct for analyst reports, using the exact feature name."""
    return _format_reason(feature_names, reason, "churn risk")


def format_request_reason(feature_names: Sequence[str], reason: Column) -> Column:
    """Format a (position, contribution) struct for an agent-facing scoring response."""
    return _format_reason(
        [name.replace("_", " ") for name in feature_names], reason, "risk"
    )
