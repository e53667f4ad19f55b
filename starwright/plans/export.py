"""Denormalized export of the sales star schema for reporting tools that do not support joins."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from starwright.functions.dates import date_from_key, year_and_quarter
from starwright.plans.sales import get_categorised_products, aggregate_daily_totals
from starwright.schema import ID, MONEY, Partition, TableSpec, required, text
from starwright.sources.extracts import Sources
from starwright.sources.tables import ORDER_HEADERS, ORDER_LINES, TERRITORIES
from starwright.warehouse import writes
from starwright.warehouse.table import Table

EXPORT_VIEW = "sales_wide"
SALES_EXPORT = TableSpec(
    "Sales_Wide",
    fields=(
        required("territory_id", ID),
        required("product_id", ID),
        required("date_key", "int"),
        required("total_quantity", "bigint"),
        required("total_amount", MONEY),
        required("year", "int"),
        required("quarter", "int"),
        *map(
            text,
            (
                "territory_name",
                "territory_group",
                "product_name",
                "color",
                "category_name",
            ),
        ),
    ),
    key=("territory_id", "product_id", "date_key"),
    partition=Partition("year"),
)


def build_wide_sales(sources: Sources) -> DataFrame:
    """Return daily sales totals enriched with date, territory and product attributes."""
    products_df = get_categorised_products(sources).select(
        "product_id", "product_name", "color", "category_name"
    )
    return (
        aggregate_daily_totals(
            sources, sources.table(ORDER_HEADERS), sources.table(ORDER_LINES)
        )
        .join(products_df, "product_id")
        .join(sources.table(TERRITORIES), "territory_id")
        .select("*", *year_and_quarter(date_from_key("date_key")))
    )


def export_sales(sources: Sources, location: str, view: str = EXPORT_VIEW) -> Table:
    """Publish the output of :func:`build_wide_sales` under ``location``, replacing any previous export.

    Reporting tools query ``view`` in the session catalog, which always exposes only the latest export.
    The data is plain Parquet partitioned into ``year=...`` directories. Each export uses a new parent directory, so
    tools still reading the previous export are unaffected.
    """
    table = Table(sources.spark, location, SALES_EXPORT, create=True)
    writes.replace(table, build_wide_sales(sources))
    sources.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_build_view_query(table)}")
    return table


def _build_view_query(table: Table) -> str:
    if not table.folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in SALES_EXPORT.types.items()
        )
        return f"SELECT {null_columns} LIMIT 0"
    parent_dir = posixpath.dirname(table.folders[0])
    return f"SELECT {', '.join(SALES_EXPORT.columns)} FROM parquet.`{table.path}/{parent_dir}`"
