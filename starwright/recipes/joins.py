"""Join recipes for denormalising source tables and joining facts to dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.operators.calendars import daily_calendar
from starwright.operators.groups import skew_safe_semi_join, with_group_totals
from starwright.operators.merge import find_new_rows
from starwright.operators.ordering import add_row_numbers
from starwright.operators.spreading import JoinPartitioner
from starwright.plans import inspections, retail_basic, sales
from starwright.sources.extracts import read_table
from starwright.sources.history import current_sources, previous_sources
from starwright.sources.tables import (
    ORDER_HEADERS,
    ORDER_LINES,
    PROCEEDINGS,
    STORE_CUSTOMERS,
    TERRITORIES,
)


def join_header_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Join order lines to their headers to add the customer ID and order date."""
    lines = read_table(spark, folder, ORDER_LINES).join(
        read_table(spark, folder, ORDER_HEADERS), "order_id"
    )
    return lines.select(
        "order_id", "customer_id", "order_date", "product_id", "quantity", "line_total"
    )


def join_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with a complete category hierarchy, including subcategory and category names."""
    products = sales.get_categorised_products(current_sources(spark, folder))
    return products.select(
        "product_id", "product_name", "subcategory_name", "category_name"
    )


def join_left_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return all products with their brand and category, or null where a lookup has no match."""
    return retail_basic.product_rows(current_sources(spark, folder))


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers added since the previous extract."""
    existing_ids = previous_sources(spark, folder).customers([])
    return find_new_rows(
        existing_ids, current_sources(spark, folder).customers(), ["customer_id"]
    )


def join_not_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates in the order calendar that have no orders."""
    sources = current_sources(spark, folder)
    order_date_keys = (
        sources.table(ORDER_HEADERS)
        .select(date_key("order_date").alias("skey_date"))
        .distinct()
    )
    return find_new_rows(order_date_keys, sales.order_days(sources), ["skey_date"])


def join_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Join each customer version to its territory name from the same extract."""
    customer_versions = read_table(spark, folder, STORE_CUSTOMERS)
    customers = customer_versions.select(
        "customer_id", "extract_no", "territory_id"
    ).distinct()
    joined = customers.join(
        read_table(spark, folder, TERRITORIES), ["extract_no", "territory_id"]
    )
    return joined.select("customer_id", "extract_no", "territory_id", "territory_name")


def join_surrogate_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join order lines to the product surrogate keys an initial load assigns, dropping unmatched lines."""
    sources = current_sources(spark, folder)
    product_keys = add_row_numbers(
        sales.product_rows(sources).select("product_id"), ["product_id"], "skey_product"
    )
    lines = sales.select_line_measures(sources)
    joined = JoinPartitioner(lines).look_up(lines, product_keys, ["product_id"])
    return joined.select("order_id", "skey_product", "quantity", "line_total")


def join_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders to the calendar on a derived date key, dropping orders with a null order date."""
    headers = read_table(spark, folder, ORDER_HEADERS)
    order_date_keys = headers.select(
        "order_id", date_key("order_date").alias("skey_date")
    )
    return order_date_keys.join(daily_calendar(headers, "order_date"), "skey_date")


def join_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Semi-join orders to current customers, so duplicate customer rows do not duplicate orders."""
    sources = current_sources(spark, folder)
    orders = skew_safe_semi_join(
        sources.table(ORDER_HEADERS), sources.table(STORE_CUSTOMERS), ["customer_id"]
    )
    return orders.select(*ORDER_HEADERS.columns)


def join_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Join proceedings with a non-null date to their violations and fines through the bridge table."""
    sources = current_sources(spark, folder)
    citations = inspections.build_citations(sources, sources.table(PROCEEDINGS))
    return citations.select(
        "proceeding_id", "polluter_id", "date_key", "violation_id", "amount"
    )


def join_subtype(spark: SparkSession, folder: str) -> DataFrame:
    """Join each inspector to the employee record with the same ID."""
    return inspections.employed_inspectors(current_sources(spark, folder))


def join_aggregate_back(spark: SparkSession, folder: str) -> DataFrame:
    """Return each citation with its proceeding's citation count and total fine."""
    citations = inspections.get_fined_violations(current_sources(spark, folder))
    aggregations = {
        "cited": (F.sum, F.lit(1)),
        "fine": (F.sum, F.col("amount").cast("decimal(38,2)")),
    }
    return with_group_totals(
        citations, ["proceeding_id"], ["violation_id"], **aggregations
    )
