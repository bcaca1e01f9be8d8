"""Numeric expressions that propagate nulls and never raise, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, least, lit, try_divide, when

# Added to denominators that may be zero.
EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def is_valid_price(value: Column | str) -> Column:
    """Check that a value is finite and positive, in a form that supports predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp to [low, high]. Null and NaN yield null rather than one of the bounds."""
    is_present = value.isNotNull() & ~isnan(value)
    return when(is_present, greatest(lit(float(low)), least(lit(float(high)), value)))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``, or null if ``old`` is zero."""
    return try_divide(new, old) - 1


def percent_change(new: Column | str, old: Column | str) -> Column:
    return relative_change(new, old) * 100


def gain(change: Column) -> Column:
    """Return the change if it is positive, otherwise 0."""
    return when(change <= 0, 0.0).otherwise(change)


def loss(change: Column) -> Column:
    """Return the absolute change if it is negative, otherwise 0."""
    return when(change >= 0, 0.0).otherwise(-change)
