"""Exact arithmetic for measures. Only :func:`safe_divide` uses floating point."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_UNIT = 100


def net_revenue(
    quantity_col: str = "quantity",
    price_col: str = "list_price",
    discount_col: str = "discount",
) -> Column:
    """Return line item revenue after discount, or null if the discount is null."""
    return F.col(quantity_col) * F.col(price_col) * (1 - F.col(discount_col))


def to_cents(price_col: str) -> Column:
    """Convert a decimal with scale 2 to integer cents, which Spark sums and divides several times faster."""
    return (F.col(price_col) * CENTS_PER_UNIT).cast("bigint")


def truncated_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` truncated toward zero, or null if ``count`` is zero."""
    return F.when(count > 0, F.call_function("div", total, count))


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` to the nearest integer, with ties away from zero. Return null if ``count`` is zero.

    Spark's ``avg`` adds only four decimal places to the input scale, so in a large group a mean just
    below .5 can round up to .5. Integer division avoids this double rounding.
    """
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    return truncated_mean(total * 2 + rounding_offset, count * 2)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_one_of(expression: str, values: Collection[int]) -> Column:
    """Build a SQL ``IN`` predicate for a large set of integers. ``isin`` would call the JVM once per value."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"({expression}) IN ({in_list})") if values else F.lit(False)
