"""Exact, overflow-safe integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def widen_to_decimal(value: Column | str) -> Column:
    """Cast a 64-bit integer to decimal so that addition and subtraction do not overflow."""
    return as_column(value).cast("decimal(20,0)")


def exact_sum(value: Column | str) -> Column:
    """Sum 64-bit integers as ``decimal(38,0)``."""
    return F.sum(as_column(value).cast("decimal(28,0)"))


def truncated_mean(value: Column | str) -> Column:
    """Return the exact mean of the non-null integers, truncated toward zero, or null if there are none."""
    return int_div(exact_sum(value), F.nullifzero(F.count(value)))


def invert_sort_order(value: Column | str) -> Column:
    """Map an integer to a key that sorts in reverse order. Applying this twice returns the original value."""
    return F.bitwise_not(value)
