"""Numeric expressions that handle null, NaN, infinite and zero values."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, try_divide, when


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity, null for null. The range check allows Parquet pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), value)


def one_if_zero(divisor: Column) -> Column:
    """Replace a zero or null divisor with 1, which leaves the dividend unchanged."""
    return when(divisor != 0, divisor).otherwise(1.0)


def per_unit(amount: Column, units: Column) -> Column:
    """Divide by ``units`` clamped to at least 1, to avoid inflated rates on tiny or empty plots."""
    return amount / greatest(units, lit(1.0))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def linspace_value(low: Column, high: Column, index: Column, num_points: int) -> Column:
    """Return point ``index`` (0-based) of ``num_points`` evenly spaced from ``low`` to ``high``."""
    return when(index == num_points - 1, high).otherwise(
        low + index * ((high - low) / (num_points - 1))
    )
