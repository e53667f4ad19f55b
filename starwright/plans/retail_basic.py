"""Basic retail star schema: ordered quantity by product, customer and quarter.

Dimensions are insert-only, except that changed customers are updated. Run logging is disabled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import warehouse_quarter
from starwright.operators.spreading import JoinPartitioner, repartition_by_key
from starwright.plans.retail import get_orders_with_quarter
from starwright.plans.runs import FactLoad, DimensionLoad, Lookup, StarSchema, Timeline
from starwright.schema import (
    ID,
    LOAD_TIME,
    Field,
    DimensionReference,
    Partition,
    TableSpec,
    dimension,
    required,
    text,
)
from starwright.sources.extracts import Sources
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import (
    CUSTOMER_DETAILS,
    LOOKUPS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCTS,
    STORE_CUSTOMERS,
)
from starwright.warehouse.links import with_dimension_keys
from starwright.warehouse.loads import insert_missing, sync_changed
from starwright.warehouse.namespace import Namespace
from starwright.warehouse.table import Table

DIM_PRODUCT = dimension(
    "Dim_Product",
    surrogate_key="skey",
    key=("product_id",),
    fields=(
        required("product_id", ID),
        Field("brand_id", ID),
        Field("category_id", ID),
        Field("model_year", "int"),
        *(text(name, 255) for name in ("product_name", "brand_name", "category_name")),
        LOAD_TIME,
    ),
)

DIM_CUSTOMER = dimension(
    "Dim_Customer",
    surrogate_key="skey",
    key=("customer_id",),
    fields=(
        required("customer_id", ID),
        *(text(name, 255) for name in CUSTOMER_DETAILS),
        LOAD_TIME,
    ),
)

DIM_QUARTER = dimension(
    "Dim_Date",
    surrogate_key="skey",
    key=("year", "quarter"),
    fields=(Field("quarter", "int"), Field("year", "int")),
)

FACT_SALES = TableSpec(
    "Fact_Sales",
    fields=(
        required("dim_product_skey", ID),
        required("dim_customer_skey", ID),
        required("dim_date_skey", ID),
        Field("total_quantity", "bigint"),
        LOAD_TIME,
    ),
    key=("dim_customer_skey", "dim_product_skey", "dim_date_skey"),
    links=(
        DimensionReference("dim_product_skey", DIM_PRODUCT, ("product_id",)),
        DimensionReference("dim_customer_skey", DIM_CUSTOMER, ("customer_id",)),
        DimensionReference("dim_date_skey", DIM_QUARTER, ("year", "quarter")),
    ),
    partition=Partition("dim_date_skey"),
)

NAMESPACE = Namespace(
    "retail_basic", (DIM_PRODUCT, DIM_CUSTOMER, DIM_QUARTER, FACT_SALES), logged=False
)


def product_rows(sources: Sources) -> DataFrame:
    """Return all products. An unmatched brand or category gets a null ID and name."""
    products = sources.table(PRODUCTS).withColumnsRenamed(
        {"brand_id": "brand", "category_id": "category"}
    )
    return (
        products.join(
            sources.code_list("brand"), F.col("brand") == F.col("brand_id"), "left"
        )
        .join(
            sources.code_list("category"),
            F.col("category") == F.col("category_id"),
            "left",
        )
        .select(
            "product_id",
            "brand_id",
            "category_id",
            "model_year",
            "product_name",
            "brand_name",
            "category_name",
        )
    )


def quarter_rows(sources: Sources) -> DataFrame:
    """Return the distinct order quarters. Null dates yield a row with a null year, which never matches in a join."""
    quarters = sources.table(ORDER_HEADERS).select(
        warehouse_quarter("order_date").alias("quarter"),
        F.year("order_date").alias("year"),
    )
    return quarters.distinct()


def fact_rows(sources: Sources, fact: Table) -> DataFrame:
    """Sum quantity by product, customer and quarter. As in the retail schema, dimension keys are looked up first."""
    valid_orders = get_orders_with_quarter(sources)
    orders = with_dimension_keys(
        fact,
        valid_orders,
        only=[DIM_CUSTOMER, DIM_QUARTER],
        spread=JoinPartitioner(valid_orders),
    )
    lines = sources.table(ORDER_LINES).select("order_id", "product_id", "quantity")
    partitioner = JoinPartitioner(lines)
    keyed_lines = with_dimension_keys(
        fact,
        partitioner.join(lines, orders, ["order_id"]),
        only=[DIM_PRODUCT],
        spread=partitioner,
    )
    by_key = repartition_by_key(keyed_lines, fact.spec.key, partitioner.tasks).groupBy(
        *fact.spec.key
    )
    return by_key.agg(F.sum("quantity").alias("total_quantity"))


def insert_customers(table: Table, customers: DataFrame, load_time: datetime) -> int:
    """Insert new customers from a snapshot of the source."""
    with Snapshot(customers) as snapshot:
        return insert_missing(table, snapshot, load_time)


def sync_customers(table: Table, customers: DataFrame, load_time: datetime) -> int:
    """Update changed customers from a snapshot of the source."""
    with Snapshot(customers) as snapshot:
        return sync_changed(table, snapshot, load_time)


def sync_and_insert_customers(
    table: Table, customers: DataFrame, load_time: datetime
) -> int:
    """Upsert customers from a single snapshot, so the update and insert steps see the same source data."""
    with Snapshot(customers) as snapshot:
        updated_count = sync_changed(table, snapshot, load_time) if table.folders else 0
        return updated_count + insert_missing(table, snapshot, load_time)


PRODUCT_LOAD = DimensionLoad(DIM_PRODUCT, product_rows, insert_missing)
QUARTER_LOAD = DimensionLoad(DIM_QUARTER, quarter_rows, insert_missing)
CUSTOMER_INSERT = DimensionLoad(DIM_CUSTOMER, Sources.customers, insert_customers)
CUSTOMER_SYNC = DimensionLoad(DIM_CUSTOMER, Sources.customers, sync_customers)
CUSTOMER_LOAD = DimensionLoad(
    DIM_CUSTOMER, Sources.customers, sync_and_insert_customers
)
FACT_LOAD = FactLoad(FACT_SALES, fact_rows, sized_by=ORDER_LINES)

STAR = StarSchema(
    "retail_basic",
    NAMESPACE,
    reads=(ORDER_HEADERS, ORDER_LINES, STORE_CUSTOMERS, PRODUCTS, LOOKUPS),
    dimensions=(PRODUCT_LOAD, CUSTOMER_LOAD, QUARTER_LOAD),
    fact=FACT_LOAD,
    timeline=Timeline(
        ORDER_HEADERS, "order_date", DIM_QUARTER, detail=ORDER_LINES, quarterly=True
    ),
    control_measure="total_quantity",
    lookups=(
        Lookup(ORDER_HEADERS, "customer_id", lambda sources: sources.customers([])),
        Lookup(ORDER_LINES, "product_id", lambda sources: sources.ids(PRODUCTS)),
    ),
)
