"""Shipments star schema: quantity and amount by customer territory, ship method, product model and ship date.

Sales are attributed to the order's territory and shipments to the customer's territory, so the two
fact tables may have different totals per territory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.operators.calendars import daily_calendar
from starwright.operators.spreading import (
    DEFAULT_PARTITIONER,
    JoinPartitioner,
    repartition_by_key,
)
from starwright.plans.runs import FactLoad, DimensionLoad, Lookup, StarSchema, Timeline
from starwright.plans.sales import (
    TERRITORY_LOAD,
    select_line_measures,
    build_line_aggregations,
)
from starwright.plans.sales_tables import (
    DIM_PRODUCT_MODEL,
    DIM_SHIP_DATE,
    DIM_SHIP_METHOD,
    FACT_SHIPMENTS,
    NAMESPACE,
)
from starwright.sources.extracts import Sources
from starwright.sources.tables import (
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    SHOP,
    TERRITORIES,
)
from starwright.warehouse.links import with_dimension_keys
from starwright.warehouse.loads import upsert_dimension
from starwright.warehouse.table import Table

GRAIN = ("territory_id", "ship_method_id", "model_id", "date_key")


def method_rows(sources: Sources) -> DataFrame:
    """Return all ship methods with their base charge and rate."""
    return sources.code_list("ship_method", "ship_base", "ship_rate").withColumnRenamed(
        "ship_method_name", "name"
    )


def model_rows(sources: Sources) -> DataFrame:
    """Return all product models, including those that no product references."""
    return sources.code_list("model").withColumnsRenamed(
        {"model_id": "product_model_id", "model_name": "name"}
    )


def ship_days(sources: Sources) -> DataFrame:
    """Build a daily calendar from the earliest to the latest ship date."""
    return DIM_SHIP_DATE.conform(
        daily_calendar(sources.table(ORDER_HEADERS), "ship_date", key="skey_ship_date")
    )


def upsert_ship_days(table: Table, days: DataFrame, load_time: datetime) -> int | None:
    """Upsert the ship date dimension. If nothing has shipped, the calendar is empty and no row count is logged."""
    return upsert_dimension(table, days, load_time) or None


def customer_homes(sources: Sources) -> DataFrame:
    """Return the ``territory_id`` of each customer whose territory exists in the source."""
    return sources.customers(["territory_id"]).join(
        sources.ids(TERRITORIES), "territory_id", "left_semi"
    )


def product_models(sources: Sources) -> DataFrame:
    """Return the ``model_id`` of each product whose model exists in the source."""
    products = sources.table(PRODUCTS).select("product_id", "model_id")
    return products.join(sources.code_list("model"), "model_id", "left_semi")


def filter_shipped_orders(sources: Sources, headers: DataFrame) -> DataFrame:
    """Filter ``headers`` to shipped orders whose ship method, customer and customer territory exist in the source."""
    return (
        headers.filter(F.col("ship_date").isNotNull())
        .select(
            "order_id",
            "customer_id",
            "ship_method_id",
            date_key("ship_date").alias("date_key"),
        )
        .join(sources.code_list("ship_method"), "ship_method_id", "left_semi")
        .join(customer_homes(sources), "customer_id")
        .select("order_id", "territory_id", "ship_method_id", "date_key")
    )


def aggregate_shipments(
    sources: Sources,
    orders: DataFrame,
    lines: DataFrame,
    partitioner: JoinPartitioner = DEFAULT_PARTITIONER,
) -> DataFrame:
    """Aggregate the ``lines`` of :func:`filter_shipped_orders` to the fact grain, for products with a known model."""
    lines_with_model = partitioner.look_up(
        partitioner.join(lines, orders, ["order_id"]),
        product_models(sources),
        ["product_id"],
    )
    return (
        repartition_by_key(lines_with_model, GRAIN, partitioner.tasks)
        .groupBy(*GRAIN)
        .agg(*build_line_aggregations())
    )


def compute_daily_shipments(sources: Sources) -> DataFrame:
    """Compute the daily shipment fact rows, keyed by source IDs."""
    orders = filter_shipped_orders(sources, sources.table(ORDER_HEADERS))
    lines = select_line_measures(sources)
    return aggregate_shipments(sources, orders, lines, JoinPartitioner(lines)).drop(
        "exact_amount"
    )


def fact_rows(sources: Sources, fact: Table) -> DataFrame:
    """Return the shipment fact rows with dimension surrogate keys.

    Keys are looked up after aggregation, when the row count no longer scales with the number of orders.
    """
    return with_dimension_keys(fact, compute_daily_shipments(sources))


METHOD_LOAD = DimensionLoad(DIM_SHIP_METHOD, method_rows)
MODEL_LOAD = DimensionLoad(DIM_PRODUCT_MODEL, model_rows)
DATE_LOAD = DimensionLoad(DIM_SHIP_DATE, ship_days, upsert_ship_days)
FACT_LOAD = FactLoad(FACT_SHIPMENTS, fact_rows, sized_by=ORDER_LINES)

STAR = StarSchema(
    "shipments",
    NAMESPACE,
    reads=SHOP,
    dimensions=(TERRITORY_LOAD, MODEL_LOAD, METHOD_LOAD, DATE_LOAD),
    fact=FACT_LOAD,
    timeline=Timeline(ORDER_HEADERS, "ship_date", DIM_SHIP_DATE, detail=ORDER_LINES),
    control_measure="total_amount",
    lookups=(
        Lookup(ORDER_HEADERS, "customer_id", customer_homes),
        Lookup(
            ORDER_HEADERS,
            "ship_method_id",
            lambda sources: method_rows(sources).select("ship_method_id"),
        ),
        Lookup(ORDER_LINES, "product_id", product_models),
    ),
)
