"""Numeric parsing, plus ratios and monetary totals whose rounding is independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept 'NaN', '980d' and hexadecimal numbers.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_MAX_EXACT_AMOUNT = 1e15
# Values below this magnitude are treated as floating-point error around zero.
EPSILON = 1e-12


def parse_double(text: Column) -> Column:
    """Parse a string as a double, or return null if it is not a finite ASCII decimal."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def parse_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer ('24.0' is accepted), or return null if it is invalid or out of range."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (value % 1 == 0), value.try_cast("int")
    )


def truncate(value: Column) -> Column:
    """Truncate a double of any magnitude toward zero."""
    return value - value % 1


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return an unrounded percentage, or null if `total` is zero."""
    return F.try_divide(part * 100.0, total)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two longs, rounding half away from zero. Integer arithmetic avoids floating-point error on ties."""
    scale = 10**digits
    scaled = F.call_function(
        "div",
        F.abs(numerator) * (2 * scale) + denominator,
        F.nullifzero(denominator) * 2,
    )
    return F.when(numerator < 0, -scaled).otherwise(scaled) / float(scale)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half up to two decimal places."""
    return rounded_ratio(part * 100, total, 2)


def exact_amount(amount: Column) -> Column:
    """Cast an amount to decimal for exact summation. Amounts that are too large become null; see `oversize_amount`."""
    return F.when(F.abs(amount) < _MAX_EXACT_AMOUNT, amount.cast("decimal(28, 12)"))


def oversize_amount(amount: Column) -> Column:
    """Return the amount if it is too large for `exact_amount`, otherwise null."""
    return F.when(F.abs(amount) >= _MAX_EXACT_AMOUNT, amount)


def combine_totals(exact_total: Column, oversize_total: Column) -> Column:
    """Add the exact and oversize subtotals as a double, treating null as 0."""
    return zero_if_null(exact_total.cast("double")) + zero_if_null(oversize_total)


def money_sum(amount: Column) -> Column:
    """Sum monetary amounts, ignoring nulls and returning 0 if there are no values."""
    return combine_totals(F.sum(exact_amount(amount)), F.sum(oversize_amount(amount)))


def rounded_sort_key(value: Column, digits: int) -> Column:
    """Build a sort key that compares values rounded to `digits` decimal places."""
    return F.rint(value * 10.0**digits)


def zero_if_tiny(value: Column) -> Column:
    """Replace values within `EPSILON` of zero with 0 to remove floating-point error."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
