"""Retail star schema: order count, net revenue and average price by product, customer and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import year_and_quarter
from starwright.functions.numbers import (
    CENTS_PER_UNIT,
    to_cents,
    rounded_mean,
    net_revenue,
)
from starwright.functions.text import full_name
from starwright.operators.spreading import (
    DEFAULT_PARTITIONER,
    JoinPartitioner,
    repartition_by_key,
)
from starwright.plans.runs import FactLoad, DimensionLoad, Lookup, StarSchema, Timeline
from starwright.schema import (
    ID,
    LOAD_TIME,
    WHOLE_AMOUNT,
    Field,
    DimensionReference,
    Partition,
    TableSpec,
    dimension,
    required,
    text,
)
from starwright.sources.extracts import Sources
from starwright.sources.tables import (
    LOOKUPS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    STORE_CUSTOMERS,
)
from starwright.warehouse.links import with_dimension_keys
from starwright.warehouse.namespace import Namespace
from starwright.warehouse.table import Table

DIM_PRODUCT = dimension(
    "Dim_Product",
    surrogate_key="skey_product",
    key=("product_id",),
    fields=(
        required("product_id", ID),
        Field("brand_id", ID),
        Field("category_id", ID),
        *(
            text(name, 255)
            for name in ("product_name", "model_year", "category_name", "brand_name")
        ),
        LOAD_TIME,
    ),
)

DIM_CUSTOMER = dimension(
    "Dim_Customer",
    surrogate_key="skey_customer",
    key=("customer_id",),
    fields=(
        required("customer_id", ID),
        *(text(name, 255) for name in ("full_name", "phone", "email", "city")),
        LOAD_TIME,
    ),
)

DIM_QUARTER = dimension(
    "Dim_Date",
    surrogate_key="skey_date",
    key=("year", "quarter"),
    fields=(Field("quarter", "int"), Field("year", "int")),
)

FACT_REPORTS = TableSpec(
    "Fact_Reports",
    fields=(
        required("skey_product", ID),
        required("skey_customer", ID),
        required("quarter", "int"),
        required("year", "int"),
        Field("total_orders", "bigint"),
        Field("total_sales_amount", "bigint"),
        Field("num_customers", "bigint"),
        Field("num_products_sold", "bigint"),
        Field("average_price", WHOLE_AMOUNT),
        LOAD_TIME,
    ),
    key=("skey_customer", "skey_product", "year", "quarter"),
    links=(
        DimensionReference("skey_product", DIM_PRODUCT, ("product_id",)),
        DimensionReference("skey_customer", DIM_CUSTOMER, ("customer_id",)),
        DimensionReference(None, DIM_QUARTER, ("year", "quarter")),
    ),
    partition=Partition("quarter_key", "year * 10 + quarter"),
)

NAMESPACE = Namespace("retail", (DIM_PRODUCT, DIM_CUSTOMER, DIM_QUARTER, FACT_REPORTS))


def product_rows(sources: Sources) -> DataFrame:
    """Return products that have both a matching brand and a matching category."""
    return (
        sources.table(PRODUCTS)
        .select(
            "product_id",
            "brand_id",
            "category_id",
            "product_name",
            F.col("model_year").cast("string"),
        )
        .join(sources.code_list("brand"), "brand_id")
        .join(sources.code_list("category"), "category_id")
    )


def select_customer_attributes(customers: DataFrame, *carry: str) -> DataFrame:
    """Select the customer dimension attributes, plus any pass-through columns named in ``carry``."""
    full_name_col = full_name("first_name", "last_name").alias("full_name")
    return customers.select(
        "customer_id", *carry, full_name_col, "phone", "email", "city"
    )


def customer_rows(sources: Sources) -> DataFrame:
    """Return deduplicated customers, since the extract contains duplicate rows."""
    return select_customer_attributes(sources.table(STORE_CUSTOMERS)).distinct()


def quarter_rows(sources: Sources) -> DataFrame:
    """Return the distinct order quarters. Null dates yield a null year and quarter, which never match in a join."""
    return (
        sources.table(ORDER_HEADERS).select(*year_and_quarter("order_date")).distinct()
    )


def get_orders_with_quarter(sources: Sources) -> DataFrame:
    """Return orders that have a non-null date and customer ID, with their year and quarter."""
    headers = sources.table(ORDER_HEADERS).filter(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    return headers.select("order_id", "customer_id", *year_and_quarter("order_date"))


def aggregate_order_items(
    orders: DataFrame, lines: DataFrame, spread: JoinPartitioner = DEFAULT_PARTITIONER
) -> DataFrame:
    """Join ``lines`` to ``orders`` and aggregate to one row per order and product.

    This lets callers count a product's orders without a distinct count. The aggregation reuses the join's
    partitioning. Another shuffle is needed only if a skewed order was split across partitions, either by
    ``spread`` or by Spark under the recommended settings.
    """
    by_item = spread.join(lines, orders, ["order_id"]).groupBy(
        *orders.columns, "product_id"
    )
    return by_item.agg(
        F.sum(net_revenue()).alias("net_revenue"),
        F.sum(to_cents("list_price")).alias("price_cents"),
        F.count("list_price").alias("priced_lines"),
    )


def fact_rows(sources: Sources, fact: Table) -> DataFrame:
    """Build the retail fact rows, truncating revenue to whole units.

    Each group has one customer and one product, so both counts are always 1. The grain is almost as fine
    as the order lines, so dimension keys are looked up first (customer keys once per order). The
    aggregation then leaves the rows already partitioned for the merge.
    """
    valid_orders = get_orders_with_quarter(sources)
    orders = with_dimension_keys(
        fact,
        valid_orders,
        only=[DIM_CUSTOMER, DIM_QUARTER],
        spread=JoinPartitioner(valid_orders),
    )
    lines = sources.table(ORDER_LINES).select(
        "order_id", "product_id", "quantity", "list_price", "discount"
    )
    partitioner = JoinPartitioner(lines)
    items = with_dimension_keys(
        fact,
        aggregate_order_items(orders, lines, partitioner),
        only=[DIM_PRODUCT],
        spread=partitioner,
    )
    return (
        repartition_by_key(items, fact.spec.key, partitioner.tasks)
        .groupBy(*fact.spec.key)
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("net_revenue").cast("bigint").alias("total_sales_amount"),
            F.lit(1).alias("num_customers"),
            F.lit(1).alias("num_products_sold"),
            rounded_mean(
                F.sum("price_cents"), F.sum("priced_lines") * CENTS_PER_UNIT
            ).alias("average_price"),
        )
    )


PRODUCT_LOAD = DimensionLoad(DIM_PRODUCT, product_rows)
CUSTOMER_LOAD = DimensionLoad(DIM_CUSTOMER, customer_rows)
QUARTER_LOAD = DimensionLoad(DIM_QUARTER, quarter_rows)
FACT_LOAD = FactLoad(FACT_REPORTS, fact_rows, sized_by=ORDER_LINES)

STAR = StarSchema(
    "retail",
    NAMESPACE,
    reads=(ORDER_HEADERS, ORDER_LINES, STORE_CUSTOMERS, PRODUCTS, LOOKUPS),
    dimensions=(PRODUCT_LOAD, CUSTOMER_LOAD, QUARTER_LOAD),
    fact=FACT_LOAD,
    timeline=Timeline(
        ORDER_HEADERS, "order_date", DIM_QUARTER, detail=ORDER_LINES, quarterly=True
    ),
    control_measure="total_sales_amount",
    lookups=(
        Lookup(ORDER_HEADERS, "customer_id", lambda sources: sources.customers([])),
        Lookup(
            ORDER_LINES,
            "product_id",
            lambda sources: product_rows(sources).select("product_id"),
        ),
    ),
)
