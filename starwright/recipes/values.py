"""Recipes that apply the warehouse's scalar functions and casts to source tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import (
    QUARTER_FUNCTION,
    date_key,
    truncate_to_date,
    register_quarter_function,
    timestamp_literal,
    utc_now,
)
from starwright.functions.numbers import net_revenue
from starwright.functions.text import full_name
from starwright.schema import EXACT_AMOUNT, ID, MONEY, WHOLE_AMOUNT, Field, TableSpec
from starwright.sources.extracts import read_table
from starwright.sources.history import current_sources
from starwright.sources.tables import ORDER_HEADERS, ORDER_LINES, PROCEEDINGS

_CONVERTED_LINES = TableSpec(
    "Converted_Lines",
    (
        Field("order_id", "string"),
        Field("product_id", ID),
        Field("list_price", WHOLE_AMOUNT),
        Field("net_revenue", "bigint"),
        Field("line_total", MONEY),
    ),
)


def udf_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's year, order quarter and ship quarter, using the warehouse's SQL quarter UDF."""
    register_quarter_function(spark)
    return read_table(spark, folder, ORDER_HEADERS).selectExpr(
        "order_id",
        "year(order_date) AS order_year",
        f"{QUARTER_FUNCTION}(order_date) AS order_quarter",
        f"{QUARTER_FUNCTION}(ship_date) AS ship_quarter",
    )


def fn_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the order date key and ship date key for each order."""
    date_keys = (
        date_key("order_date").alias("skey_date"),
        date_key("ship_date").alias("skey_ship_date"),
    )
    return read_table(spark, folder, ORDER_HEADERS).select("order_id", *date_keys)


def fn_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by calendar quarter. Unlike the warehouse's quarter UDF, this maps null dates to a null quarter."""
    by_quarter = read_table(spark, folder, ORDER_HEADERS).groupBy(
        F.quarter("order_date").alias("quarter")
    )
    return by_quarter.agg(F.count("*").alias("orders"))


def fn_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by order year and recorded year."""
    years = (
        F.year("order_date").alias("order_year"),
        F.year("recorded_at").alias("recorded_year"),
    )
    return (
        read_table(spark, folder, ORDER_HEADERS)
        .groupBy(*years)
        .agg(F.count("*").alias("orders"))
    )


def fn_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count proceedings by month of the year."""
    by_month = read_table(spark, folder, PROCEEDINGS).groupBy(
        F.month("held_at").alias("month")
    )
    return by_month.agg(F.count("*").alias("proceedings"))


def fn_date_add(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day after each order date and whether the order had shipped by then."""
    next_day = F.date_add(truncate_to_date("order_date"), 1)
    shipped_by_next_day = (truncate_to_date("ship_date") <= next_day).alias(
        "shipped_by_then"
    )
    return read_table(spark, folder, ORDER_HEADERS).select(
        "order_id", next_day.alias("next_day"), shipped_by_next_day
    )


def fn_now(
    spark: SparkSession, folder: str, clock: Callable[[], datetime] = utc_now
) -> DataFrame:
    """Count all orders and those with ``recorded_at`` after the current UTC time, a sign of source clock skew."""
    future_count = F.count_if(F.col("recorded_at") > timestamp_literal(clock()))
    return read_table(spark, folder, ORDER_HEADERS).agg(
        F.count("*").alias("orders"), future_count.alias("from_future")
    )


def fn_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current customer's full name, or null if the first or last name is null."""
    customers = current_sources(spark, folder).customers(["first_name", "last_name"])
    return customers.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name")
    )


def fn_null_default(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's discount, defaulting nulls to zero."""
    discount = F.coalesce("discount", F.lit(0)).cast("decimal(4,2)")
    return read_table(spark, folder, ORDER_LINES).select(
        "order_id", "product_id", discount.alias("discount")
    )


def fn_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order line's billed amount minus its net revenue (quantity times discounted price)."""
    excess = (F.col("line_total") - net_revenue()).cast(EXACT_AMOUNT)
    return read_table(spark, folder, ORDER_LINES).select(
        "order_id", "product_id", excess.alias("billed_excess")
    )


def cast_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each proceeding's timestamp to a date."""
    return read_table(spark, folder, PROCEEDINGS).select(
        "proceeding_id", truncate_to_date("held_at").alias("held_on")
    )


def cast_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Cast order lines to a target schema as a write would: string, zero-scale decimal, integer and money."""
    return _CONVERTED_LINES.conform(
        read_table(spark, folder, ORDER_LINES).withColumn("net_revenue", net_revenue())
    )
