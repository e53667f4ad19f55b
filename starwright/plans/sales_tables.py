"""Table definitions for the sales and shipments star schemas, which share a warehouse and a territory dimension."""

from __future__ import annotations

from starwright.schema import (
    ID,
    LOAD_TIME,
    MONEY,
    Field,
    DimensionReference,
    TableSpec,
    partition_by_quarter,
    calendar,
    dimension,
    required,
    text,
)
from starwright.warehouse.namespace import Namespace

DIM_PRODUCTS = dimension(
    "Dim_Products",
    surrogate_key="skey_product",
    key=("product_id",),
    fields=(
        required("product_id", ID),
        text("name", 50, required=True),
        text("product_number", 25, required=True),
        text("color", 15),
        required("standard_cost", MONEY),
        required("list_price", MONEY),
        text("size", 5),
        Field("weight", "decimal(8,2)"),
        Field("product_category_id", ID),
        Field("product_model_id", ID),
        LOAD_TIME,
    ),
)

DIM_TERRITORY = dimension(
    "Dim_SalesTerritory",
    surrogate_key="skey_territory",
    key=("territory_id",),
    fields=(
        required("territory_id", ID),
        text("name", 50),
        text("country_region_code", 3),
        text("group", 50),
        Field("sales", MONEY),
        Field("cost", MONEY),
        LOAD_TIME,
    ),
)

DIM_SHIP_METHOD = dimension(
    "Dim_ShipMethod",
    surrogate_key="skey_ship_method",
    key=("ship_method_id",),
    fields=(
        required("ship_method_id", ID),
        text("name", 50, required=True),
        Field("ship_base", MONEY),
        Field("ship_rate", MONEY),
        LOAD_TIME,
    ),
)

DIM_PRODUCT_MODEL = dimension(
    "Dim_ProductModel",
    surrogate_key="skey_product_model",
    key=("product_model_id",),
    fields=(
        required("product_model_id", ID),
        text("name", 50, required=True),
        LOAD_TIME,
    ),
)

DIM_DATE = calendar("Dim_Date", "skey_date", ("quarter",))
DIM_SHIP_DATE = calendar("Dim_ShipDate", "skey_ship_date", ("quarter",))

_MEASURES = (
    required("total_quantity", "bigint"),
    required("total_amount", MONEY),
    LOAD_TIME,
)

FACT_SALES = TableSpec(
    "Fact_Sales",
    fields=(
        required("skey_territory", ID),
        required("skey_product", ID),
        required("skey_date", "int"),
        *_MEASURES,
    ),
    key=("skey_product", "skey_date", "skey_territory"),
    links=(
        DimensionReference("skey_territory", DIM_TERRITORY, ("territory_id",)),
        DimensionReference("skey_product", DIM_PRODUCTS, ("product_id",)),
        DimensionReference("skey_date", DIM_DATE, ("date_key",)),
    ),
    partition=partition_by_quarter("skey_date"),
)

FACT_SHIPMENTS = TableSpec(
    "Fact_Shipments",
    fields=(
        required("skey_territory", ID),
        required("skey_ship_method", ID),
        required("skey_product_model", ID),
        required("skey_ship_date", "int"),
        *_MEASURES,
    ),
    key=("skey_ship_date", "skey_product_model", "skey_territory", "skey_ship_method"),
    links=(
        DimensionReference("skey_territory", DIM_TERRITORY, ("territory_id",)),
        DimensionReference("skey_ship_method", DIM_SHIP_METHOD, ("ship_method_id",)),
        DimensionReference("skey_product_model", DIM_PRODUCT_MODEL, ("model_id",)),
        DimensionReference("skey_ship_date", DIM_SHIP_DATE, ("date_key",)),
    ),
    partition=partition_by_quarter("skey_ship_date"),
)

NAMESPACE = Namespace(
    "sales",
    (
        DIM_PRODUCTS,
        DIM_TERRITORY,
        DIM_DATE,
        FACT_SALES,
        DIM_SHIP_METHOD,
        DIM_PRODUCT_MODEL,
        DIM_SHIP_DATE,
        FACT_SHIPMENTS,
    ),
)
