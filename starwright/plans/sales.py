"""Sales star schema: quantity and amount by order territory, product and order date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.operators.calendars import daily_calendar
from starwright.operators.spreading import JoinPartitioner, repartition_by_key
from starwright.plans.runs import (
    FactLoad,
    DimensionLoad,
    Lookup,
    LoadRun,
    StarSchema,
    Timeline,
)
from starwright.plans.sales_tables import (
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_TERRITORY,
    FACT_SALES,
    NAMESPACE,
)
from starwright.schema import MONEY
from starwright.sources.extracts import Sources
from starwright.sources.tables import (
    LOOKUPS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    TERRITORIES,
)
from starwright.warehouse.links import with_dimension_keys
from starwright.warehouse.loads import insert_missing
from starwright.warehouse.namespace import Warehouse
from starwright.warehouse.table import Table

GRAIN = ("territory_id", "product_id", "date_key")


def get_categorised_products(sources: Sources) -> DataFrame:
    """Return products with a matching subcategory and parent category, using the parent as their category."""
    subcategories = sources.code_list("subcategory", "parent_id").withColumnRenamed(
        "parent_id", "category_id"
    )
    hierarchy = subcategories.join(sources.code_list("category"), "category_id")
    return sources.table(PRODUCTS).drop("category_id").join(hierarchy, "subcategory_id")


def product_rows(sources: Sources) -> DataFrame:
    """Map :func:`get_categorised_products` to the dimension's column names. The model ID is not validated."""
    return get_categorised_products(sources).select(
        "product_id",
        F.col("product_name").alias("name"),
        "product_number",
        "color",
        "standard_cost",
        "list_price",
        F.col("product_size").alias("size"),
        "weight",
        F.col("category_id").alias("product_category_id"),
        F.col("model_id").alias("product_model_id"),
    )


def territory_rows(sources: Sources) -> DataFrame:
    """Return all territories, using the source's year-to-date figures as sales and cost."""
    return sources.table(TERRITORIES).withColumnsRenamed(
        {
            "territory_name": "name",
            "territory_group": "group",
            "sales_ytd": "sales",
            "cost_ytd": "cost",
        }
    )


def order_days(sources: Sources) -> DataFrame:
    """Return one row per day from the earliest order date to the latest."""
    return DIM_DATE.conform(daily_calendar(sources.table(ORDER_HEADERS), "order_date"))


def select_line_measures(sources: Sources) -> DataFrame:
    """Select the order lines' join keys and the measures used by :func:`build_line_aggregations`."""
    return sources.table(ORDER_LINES).select(
        "order_id", "product_id", "quantity", "line_total"
    )


def build_line_aggregations() -> list[Column]:
    """Build the order line aggregate expressions. The amount is rounded to four decimal places only after summing."""
    return [
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").cast(MONEY).alias("total_amount"),
        F.sum("line_total").alias("exact_amount"),
    ]


def filter_valid_orders(sources: Sources, headers: DataFrame) -> DataFrame:
    """Filter ``headers`` to orders with a non-null date and a territory that exists in the source."""
    return (
        headers.filter(F.col("order_date").isNotNull())
        .join(sources.ids(TERRITORIES), "territory_id", "left_semi")
        .select("order_id", "territory_id", date_key("order_date").alias("date_key"))
    )


def aggregate_daily_totals(
    sources: Sources, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join ``lines`` to the orders from :func:`filter_valid_orders` and aggregate to the fact's grain."""
    return (
        lines.join(filter_valid_orders(sources, headers), "order_id")
        .groupBy(*GRAIN)
        .agg(*build_line_aggregations())
    )


def get_active_product_keys(sources: Sources, fact: Table) -> DataFrame:
    """Return surrogate keys for products still in the source, since the dimension also retains delisted ones.

    The result is rebalanced because Spark splits a skewed join key only when both sides come straight from a shuffle.
    """
    active_ids = sources.ids(PRODUCTS).withColumn("listed_id", F.col("product_id"))
    product_keys = with_dimension_keys(fact, active_ids, only=[DIM_PRODUCTS])
    return product_keys.withColumnRenamed("listed_id", "product_id").hint("rebalance")


def fact_rows(sources: Sources, fact: Table) -> DataFrame:
    """Build the sales fact rows. Keys are looked up before aggregating, so the output is partitioned for the merge."""
    orders = filter_valid_orders(sources, sources.table(ORDER_HEADERS))
    lines = select_line_measures(sources)
    partitioner = JoinPartitioner(lines)
    joined_lines = partitioner.join(
        lines,
        with_dimension_keys(fact, orders, only=[DIM_TERRITORY, DIM_DATE]),
        ["order_id"],
    )
    keyed_lines = partitioner.look_up(
        joined_lines, get_active_product_keys(sources, fact), ["product_id"]
    )
    return (
        repartition_by_key(keyed_lines, fact.spec.key, partitioner.tasks)
        .groupBy(*fact.spec.key)
        .agg(*build_line_aggregations())
    )


def compute_daily_sales(sources: Sources) -> DataFrame:
    """Compute the fact rows an initial load would produce, keyed by source IDs, without writing them."""
    totals = aggregate_daily_totals(
        sources, sources.table(ORDER_HEADERS), sources.table(ORDER_LINES)
    )
    valid_totals = totals.join(
        get_categorised_products(sources).select("product_id"),
        "product_id",
        "left_semi",
    )
    return valid_totals.select(*GRAIN, "total_quantity", "total_amount")


PRODUCT_LOAD = DimensionLoad(DIM_PRODUCTS, product_rows)
TERRITORY_LOAD = DimensionLoad(DIM_TERRITORY, territory_rows)
DATE_LOAD = DimensionLoad(DIM_DATE, order_days)
FACT_LOAD = FactLoad(FACT_SALES, fact_rows, sized_by=ORDER_LINES)

STAR = StarSchema(
    "sales",
    NAMESPACE,
    reads=(ORDER_HEADERS, ORDER_LINES, PRODUCTS, LOOKUPS, TERRITORIES),
    dimensions=(PRODUCT_LOAD, TERRITORY_LOAD, DATE_LOAD),
    fact=FACT_LOAD,
    timeline=Timeline(ORDER_HEADERS, "order_date", DIM_DATE, detail=ORDER_LINES),
    control_measure="total_amount",
    lookups=(
        Lookup(ORDER_HEADERS, "territory_id", lambda sources: sources.ids(TERRITORIES)),
        Lookup(ORDER_LINES, "product_id", lambda sources: sources.ids(PRODUCTS)),
        Lookup(
            ORDER_LINES,
            "product_id",
            lambda sources: get_categorised_products(sources).select("product_id"),
        ),
    ),
)


def load_fact(warehouse: Warehouse, sources: Sources, load_time: datetime) -> int:
    """Load the fact table without refreshing its dimensions. Lines with no matching dimension row are dropped."""
    return LoadRun(warehouse, sources, load_time).load(FACT_LOAD)


def seed_calendar(warehouse: Warehouse, sources: Sources, load_time: datetime) -> int:
    """Insert missing order dates into the date dimension. This is a setup step, so it is not logged."""
    return insert_missing(warehouse.table(DIM_DATE), order_days(sources), load_time)
