"""Row-level query recipes: scans, projections, filters, limits and sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import truncate_to_date
from starwright.functions.text import normalize_text, contains_text
from starwright.operators.merge import AFFECTED, update_changed
from starwright.operators.ordering import add_row_numbers
from starwright.plans.inspections import polluter_rows
from starwright.quality.rules import SPECIALTIES
from starwright.sources.extracts import read_table
from starwright.sources.history import current_sources, previous_sources
from starwright.sources.tables import INSPECTORS, ORDER_HEADERS, ORDER_LINES


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read all order lines using their declared schema."""
    return read_table(spark, folder, ORDER_LINES)


def limit_rows(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary order lines as a preview."""
    return read_table(spark, folder, ORDER_LINES).limit(count)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders with a row number ordered by ship date (nulls first), then order ID."""
    orders = read_table(spark, folder, ORDER_HEADERS).select(
        "order_id", "customer_id", "order_date", "ship_date"
    )
    numbered_orders = add_row_numbers(
        orders, [F.asc_nulls_first("ship_date"), "order_id"], "sort_position"
    )
    return numbered_orders.select("sort_position", *orders.columns)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Return current polluters with columns renamed to match the dimension schema."""
    return polluter_rows(current_sources(spark, folder))


def project_star(spark: SparkSession, folder: str) -> DataFrame:
    """Select all columns of the order lines recorded before their header."""
    lines = read_table(spark, folder, ORDER_LINES).alias("line")
    headers = read_table(spark, folder, ORDER_HEADERS).alias("header")
    recorded_before_header = F.col("line.recorded_at") < F.col("header.recorded_at")
    return (
        lines.join(headers, "order_id").filter(recorded_before_header).select("line.*")
    )


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the buyer count and highest customer spend per territory using chained Spark SQL CTEs."""
    return spark.sql(
        """
        WITH order_values AS (SELECT order_id, sum(line_total) AS value FROM {lines} GROUP BY order_id),
        spending AS (
            SELECT territory_id, sum(value) AS spend
            FROM {headers} JOIN order_values USING (order_id)
            WHERE customer_id IS NOT NULL
            GROUP BY territory_id, customer_id
        )
        SELECT territory_id, count(*) AS buyers, max(spend) AS highest_spend FROM spending GROUP BY territory_id
        """,
        headers=read_table(spark, folder, ORDER_HEADERS),
        lines=read_table(spark, folder, ORDER_LINES),
    )


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that were both recorded and shipped on their order date."""
    order_date = truncate_to_date("order_date")
    is_same_day = (truncate_to_date("recorded_at") == order_date) & (
        truncate_to_date("ship_date") == order_date
    )
    return read_table(spark, folder, ORDER_HEADERS).filter(is_same_day)


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that have an order date but no ship date."""
    return read_table(spark, folder, ORDER_HEADERS).filter(
        F.isnotnull("order_date") & F.isnull("ship_date")
    )


def filter_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers that a sync with the current extract would update, with their new values."""
    previous = previous_sources(spark, folder)
    current = current_sources(spark, folder)
    return (
        update_changed(previous.customers(), current.customers(), ["customer_id"])
        .filter(AFFECTED)
        .drop(AFFECTED)
    )


def filter_like(spark: SparkSession, folder: str, piece: str = "Hello") -> DataFrame:
    """Return current customers whose last name contains the substring ``piece`` (case-insensitive)."""
    return (
        current_sources(spark, folder)
        .customers()
        .filter(contains_text("last_name", piece))
    )


def filter_in(spark: SparkSession, folder: str) -> DataFrame:
    """Return current inspectors with an allowed specialty."""
    return (
        current_sources(spark, folder)
        .table(INSPECTORS)
        .filter(normalize_text("specialty").isin(*SPECIALTIES))
    )


def filter_upper_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that shipped on or before their order date and so never count as open."""
    return read_table(spark, folder, ORDER_HEADERS).filter(
        truncate_to_date("ship_date") <= truncate_to_date("order_date")
    )


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Classify order lines by the first matching condition and return the count and total amount per type."""
    line_type = (
        F.when(F.col("quantity") < 0, "return")
        .when(F.col("quantity") == 0, "empty")
        .when(F.col("discount") > 1, "impossible discount")
        .when(F.col("discount") > 0, "discounted")
        .otherwise("regular")
    )
    lines = read_table(spark, folder, ORDER_LINES)
    return lines.groupBy(line_type.alias("kind")).agg(
        F.count("*").alias("lines"), F.sum("line_total").alias("amount")
    )
