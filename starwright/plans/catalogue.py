"""Two product tables for data that an SCD Type 1 dimension loses: price history and unlisted products."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.history import apply_scd2_extract
from starwright.plans.runs import DimensionLoad
from starwright.schema import (
    ID,
    LOAD_TIME,
    MONEY,
    Field,
    TableSpec,
    dimension,
    required,
    text,
)
from starwright.sources.extracts import Sources
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import ORDER_LINES, PRODUCTS
from starwright.warehouse import writes
from starwright.warehouse.loads import upsert_dimension
from starwright.warehouse.namespace import Namespace
from starwright.warehouse.table import Table

LISTED = "listed"
PLACEHOLDER = "placeholder"
RESOLVED = "resolved"

AS_OF = "as_of"

DIM_SOLD_PRODUCT = dimension(
    "Dim_SoldProduct",
    surrogate_key="skey",
    key=("product_id",),
    fields=(
        required("product_id", ID),
        text("product_name"),
        text("origin", required=True),
        LOAD_TIME,
    ),
)

PRICE_HISTORY = TableSpec(
    "Product_PriceHistory",
    fields=(
        required("product_id", ID),
        required("valid_from", "date"),
        Field("valid_to", "date"),
        required("standard_cost", MONEY),
        required("list_price", MONEY),
    ),
    key=("product_id", "valid_from"),
    unique=True,
)

NAMESPACE = Namespace("catalogue", (DIM_SOLD_PRODUCT, PRICE_HISTORY))


def listed_or_sold_products(sources: Sources) -> DataFrame:
    """Return every product in the catalogue or on an order line; ``listed`` flags those in the catalogue."""
    listed_df = sources.table(PRODUCTS).select(
        "product_id", "product_name", F.lit(True).alias("listed")
    )
    sold_df = sources.table(ORDER_LINES).select("product_id").distinct()
    return listed_df.join(sold_df, "product_id", "full").fillna({"listed": False})


def upsert_with_placeholders(
    table: Table, products: DataFrame, load_time: datetime
) -> int:
    """Upsert listed products and insert a placeholder (inferred member) for each new unlisted product.

    Sales can reference a placeholder immediately. Once the product is listed, its row is populated and
    marked as resolved, and keeps its surrogate key.
    """
    existing_df = table.read().select(
        "product_id", F.col("origin").alias("stored_origin")
    )
    stored_origin = F.col("stored_origin")
    origin = (
        F.when(~F.col("listed"), PLACEHOLDER)
        .when(stored_origin.isin(PLACEHOLDER, RESOLVED), RESOLVED)
        .otherwise(LISTED)
    )
    members_df = (
        products.join(existing_df, "product_id", "left")
        .filter(F.col("listed") | stored_origin.isNull())
        .select("product_id", "product_name", origin.alias("origin"))
    )
    # The upsert reads its source several times, so materialize it to scan the order lines only once.
    with Snapshot(members_df) as snapshot_df:
        return upsert_dimension(table, snapshot_df, load_time)


def price_rows(sources: Sources) -> DataFrame:
    """Select the product id and the price columns tracked in the SCD Type 2 history."""
    return sources.table(PRODUCTS).select("product_id", "standard_cost", "list_price")


def record_prices(table: Table, prices: DataFrame, load_time: datetime) -> int:
    """Apply a full price extract as of the load date and return the number of versions opened or closed."""
    as_of = load_time.date()
    if as_of.isoformat() < table.notes.get(AS_OF, ""):
        raise ValueError(
            f"The history already reaches {table.notes[AS_OF]}; an extract of {as_of} is too old."
        )
    return writes.replace(
        table,
        apply_scd2_extract(table.read(), prices, ["product_id"], as_of),
        {AS_OF: as_of.isoformat()},
    )


SOLD_PRODUCT_LOAD = DimensionLoad(
    DIM_SOLD_PRODUCT, listed_or_sold_products, upsert_with_placeholders
)
PRICE_HISTORY_LOAD = DimensionLoad(PRICE_HISTORY, price_rows, record_prices)
