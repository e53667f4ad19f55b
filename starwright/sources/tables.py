"""Table schemas for the two transactional source systems: a shop and a pollution inspectorate.

Master tables hold numbered full extracts (``extract_no``). Transaction tables are append-only, with
``recorded_at`` holding each row's arrival time. The first column of each table is its ID column.
"""

from __future__ import annotations

from starwright.schema import (
    EXACT_AMOUNT,
    ID,
    MONEY,
    TIMESTAMP,
    Field,
    TableSpec,
    required,
    text,
)

EXTRACT_NO = required("extract_no", "int")
RECORDED_AT = required("recorded_at", TIMESTAMP)

CUSTOMER_DETAILS = (
    "first_name",
    "last_name",
    "phone",
    "email",
    "street",
    "city",
    "state_code",
    "zip_code",
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    (
        required("order_id", ID),
        Field("customer_id", ID),
        Field("territory_id", ID),
        Field("ship_method_id", ID),
        Field("order_date", TIMESTAMP),
        Field("ship_date", TIMESTAMP),
        RECORDED_AT,
    ),
)

ORDER_LINES = TableSpec(
    "order_lines",
    (
        required("order_id", ID),
        required("product_id", ID),
        required("quantity", "int"),
        required("list_price", "decimal(10,2)"),
        Field("discount", "decimal(4,2)"),
        required("line_total", EXACT_AMOUNT),
        RECORDED_AT,
    ),
)

STORE_CUSTOMERS = TableSpec(
    "store_customers",
    (
        required("customer_id", ID),
        EXTRACT_NO,
        Field("territory_id", ID),
        *map(text, CUSTOMER_DETAILS),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        required("product_id", ID),
        EXTRACT_NO,
        text("product_name", required=True),
        text("product_number", required=True),
        text("color"),
        required("standard_cost", MONEY),
        required("list_price", MONEY),
        text("product_size"),
        Field("weight", "decimal(8,2)"),
        Field("subcategory_id", ID),
        Field("model_id", ID),
        Field("brand_id", ID),
        Field("category_id", ID),
        Field("model_year", "int"),
    ),
)

# Historical snapshots of the product catalogue. Not loaded into any star schema.
PRICE_LISTS = TableSpec(
    "price_lists",
    (
        required("product_id", ID),
        required("taken_at", TIMESTAMP),
        required("standard_cost", MONEY),
        required("list_price", MONEY),
    ),
)

TERRITORIES = TableSpec(
    "territories",
    (
        required("territory_id", ID),
        EXTRACT_NO,
        text("territory_name"),
        text("country_region_code"),
        text("territory_group"),
        Field("sales_ytd", MONEY),
        Field("cost_ytd", MONEY),
    ),
)

LOOKUPS = TableSpec(
    "lookups",
    (
        required("lookup_id", ID),
        EXTRACT_NO,
        text("list_name", required=True),
        text("entry_name", required=True),
        Field("parent_id", ID),
        Field("ship_base", MONEY),
        Field("ship_rate", MONEY),
    ),
)

PROCEEDINGS = TableSpec(
    "proceedings",
    (
        required("proceeding_id", ID),
        Field("report_id", ID),
        Field("inspector_id", ID),
        Field("polluter_id", ID),
        Field("held_at", TIMESTAMP),
        RECORDED_AT,
    ),
)

PROCEEDING_VIOLATIONS = TableSpec(
    "proceeding_violations", (required("proceeding_id", ID), Field("violation_id", ID))
)

VIOLATIONS = TableSpec(
    "violations",
    (required("violation_id", ID), EXTRACT_NO, Field("amount", "decimal(10,2)")),
)

POLLUTERS = TableSpec(
    "polluters",
    (
        required("polluter_id", ID),
        EXTRACT_NO,
        text("tax_number"),
        text("polluter_name"),
        text("address"),
        Field("registration_date", TIMESTAMP),
    ),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        required("employee_id", ID),
        EXTRACT_NO,
        text("full_name"),
        text("national_id"),
        text("address"),
    ),
)

INSPECTORS = TableSpec(
    "inspectors", (required("inspector_id", ID), EXTRACT_NO, text("specialty"))
)

SHOP = (ORDER_HEADERS, ORDER_LINES, STORE_CUSTOMERS, PRODUCTS, TERRITORIES, LOOKUPS)
INSPECTORATE = (
    PROCEEDINGS,
    PROCEEDING_VIOLATIONS,
    VIOLATIONS,
    POLLUTERS,
    EMPLOYEES,
    INSPECTORS,
)
SOURCE_TABLES = SHOP + INSPECTORATE
ALL_TABLES = (*SOURCE_TABLES, PRICE_LISTS)
