"""Aggregation recipes for building fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import rounded_mean, net_revenue, truncated_mean
from starwright.operators.calendars import daily_calendar, date_bounds
from starwright.plans.retail import quarter_rows
from starwright.plans.sales import build_line_aggregations
from starwright.sources.extracts import read_table
from starwright.sources.history import current_sources
from starwright.sources.tables import (
    ORDER_HEADERS,
    ORDER_LINES,
    PROCEEDING_VIOLATIONS,
    PROCEEDINGS,
)


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum quantity and amount per product. The amount is returned both exact and rounded to four decimal places."""
    return (
        read_table(spark, folder, ORDER_LINES)
        .groupBy("product_id")
        .agg(*build_line_aggregations())
    )


def agg_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's revenue after discounts."""
    revenue = F.sum(net_revenue()).cast("decimal(38,4)")
    return (
        read_table(spark, folder, ORDER_LINES)
        .groupBy("product_id")
        .agg(revenue.alias("net_revenue"))
    )


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count citations and non-null violation IDs per proceeding."""
    by_proceeding = read_table(spark, folder, PROCEEDING_VIOLATIONS).groupBy(
        "proceeding_id"
    )
    return by_proceeding.agg(
        F.count("*").alias("citations"),
        F.count("violation_id").alias("named_violations"),
    )


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct reports, proceedings and inspectors per polluter."""
    by_polluter = read_table(spark, folder, PROCEEDINGS).groupBy("polluter_id")
    return by_polluter.agg(
        F.count_distinct("report_id").alias("num_reports"),
        F.count_distinct("proceeding_id").alias("num_proceedings"),
        F.count_distinct("inspector_id").alias("num_inspectors"),
    )


def agg_avg_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's mean list price, not weighted by quantity, rounded to an integer."""
    mean = rounded_mean(F.sum("list_price"), F.count("list_price"))
    return (
        read_table(spark, folder, ORDER_LINES)
        .groupBy("product_id")
        .agg(mean.alias("average_price"))
    )


def agg_avg_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's mean quantity per order line, truncated toward zero."""
    mean = truncated_mean(F.sum("quantity"), F.count("quantity"))
    return (
        read_table(spark, folder, ORDER_LINES)
        .groupBy("product_id")
        .agg(mean.alias("average_quantity"))
    )


def agg_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return date_bounds(read_table(spark, folder, ORDER_HEADERS), "order_date")


def calendar_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily calendar spanning the ``recorded_at`` range of the order lines."""
    return daily_calendar(read_table(spark, folder, ORDER_LINES), "recorded_at")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct quarters that contain orders."""
    return quarter_rows(current_sources(spark, folder))
