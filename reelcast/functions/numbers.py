"""Numeric expressions. Missing values are null throughout; NaN and infinity become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, exp, lit, try_divide, when

# Two amounts are considered equal if they differ by at most a cent plus floating-point error.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-9


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def to_indicator(condition: Column) -> Column:
    """Cast the condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def is_finite(value: Column | str) -> Column:
    """Return false for null, infinity and NaN, which Spark orders above infinity."""
    return is_true(F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    """Return the value if finite and positive, otherwise null. Sources use 0 for "not reported"."""
    return when((value > 0) & (value < math.inf), value)


def is_within_tolerance(value: Column, expected: Column) -> Column:
    """Check that both amounts are finite and ``value`` is within tolerance of ``expected``."""
    tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    return is_finite(expected) & is_true(F.abs(value - expected) <= tolerance)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return call_function("div", dividend, lit(divisor))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
