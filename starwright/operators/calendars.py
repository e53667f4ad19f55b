"""Generate calendars from a table's date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key, truncate_to_date, year_and_quarter


def date_bounds(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's ``first_day`` and ``last_day``; both are null if it contains no dates."""
    return df.agg(
        F.min(truncate_to_date(column)).alias("first_day"),
        F.max(truncate_to_date(column)).alias("last_day"),
    )


def daily_calendar(df: DataFrame, column: str, key: str = "skey_date") -> DataFrame:
    """Build a date dimension with the key, year, quarter and month of every day in the range of ``column``."""
    dates_df = date_bounds(df, column).select(
        F.explode(F.sequence("first_day", "last_day")).alias("date_value")
    )
    return dates_df.select(
        date_key("date_value").alias(key),
        "date_value",
        *year_and_quarter("date_value"),
        F.month("date_value").alias("month"),
    )


def days_spanned(df: DataFrame, column: str) -> Column:
    """Return an array of all days from the first to the last date in ``column``, as a scalar subquery."""
    return date_bounds(df, column).select(F.sequence("first_day", "last_day")).scalar()


def expand_by_day(df: DataFrame, dates: Column) -> DataFrame:
    """Explode each row over the ``dates`` array, so that days without activity also get a row."""
    return df.withColumn("date_value", dates).withColumn(
        "date_value", F.explode("date_value")
    )
