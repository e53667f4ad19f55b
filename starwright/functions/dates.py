"""Date keys, quarters and load times. Timestamps use TIMESTAMP_NTZ, so they do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

QUARTER_FUNCTION = "warehouse_quarter"
UNDATED_QUARTER = 4


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, converting timezone-aware datetimes to UTC first."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def truncate_to_date(column: str) -> Column:
    """Cast a column to a date, dropping the time of day."""
    return F.col(column).cast("date")


def days_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar days from ``start_col`` to ``end_col``, ignoring the time of day."""
    return F.datediff(truncate_to_date(end_col), truncate_to_date(start_col))


def month_key(date_col: Column | str) -> Column:
    """Return the month as a yyyyMM integer key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Return the yyyyMMdd integer key used by the daily date dimensions."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(column: str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return F.expr(
        f"make_date(`{column}` div 10000, mod(`{column}` div 100, 100), mod(`{column}`, 100))"
    )


def year_and_quarter(date_col: Column | str) -> list[Column]:
    """Extract ``year`` and ``quarter`` columns from a date."""
    return [F.year(date_col).alias("year"), F.quarter(date_col).alias("quarter")]


def warehouse_quarter(date_col: Column | str) -> Column:
    """Return the calendar quarter, defaulting to Q4 for null dates."""
    return F.coalesce(F.quarter(date_col), F.lit(UNDATED_QUARTER))


def register_quarter_function(spark: SparkSession) -> None:
    """Register a SQL UDF equivalent to :func:`warehouse_quarter`. Catalyst inlines the body."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {QUARTER_FUNCTION}(moment TIMESTAMP_NTZ) "
        f"RETURNS INT RETURN coalesce(quarter(moment), {UNDATED_QUARTER})"
    )
