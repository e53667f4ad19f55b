"""Predefined queries that run the load plans against a folder of source tables.

Each query loads a new warehouse in the shared scratch directory and returns the resulting data. Most replay
both extracts, so the second load covers unchanged, updated, new and deleted rows.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.folders import TemporaryFolder
from starwright.functions.dates import timestamp_literal
from starwright.functions.numbers import is_one_of
from starwright.operators.merge import find_new_rows, union_by_name
from starwright.plans import (
    catalogue,
    inspections,
    retail,
    retail_basic,
    sales,
    sales_tables,
    shipments,
)
from starwright.plans.erasure import erase_customers, read_stored_customers
from starwright.plans.export import EXPORT_VIEW, export_sales
from starwright.plans.incremental import update
from starwright.plans.runs import DimensionLoad, LoadRun, StarSchema, refresh
from starwright.plans.stars import (
    ALL_STARS,
    compute_control_totals,
    read_fact,
    refresh_and_prune,
)
from starwright.schema import LOAD_TIME
from starwright.session import new_scratch_path
from starwright.sources.history import (
    CURRENT_EXTRACT_TIME,
    PREVIOUS_EXTRACT_TIME,
    current_sources,
    previous_sources,
    source_history,
)
from starwright.warehouse.links import with_source_ids
from starwright.warehouse.namespace import Namespace, Warehouse
from starwright.warehouse.run_log import COMPLETED
from starwright.warehouse.writes import LoadValidationError


def _create_temp_root(spark: SparkSession) -> str:
    return new_scratch_path(spark, "warehouse")


def _load_both_extracts(
    spark: SparkSession, folder: str, namespace: Namespace, load: DimensionLoad
) -> DataFrame:
    warehouse = Warehouse(spark, _create_temp_root(spark), namespace)
    for sources, load_time in source_history(spark, folder):
        LoadRun(warehouse, sources, load_time).load(load)
    return warehouse.read(load.table)


def _refresh_both_extracts(spark: SparkSession, folder: str, star: StarSchema) -> str:
    root = _create_temp_root(spark)
    for sources, load_time in source_history(spark, folder):
        refresh([star], sources, root, load_time)
    return root


def _build_fact_from_both_extracts(
    spark: SparkSession, folder: str, star: StarSchema
) -> DataFrame:
    return read_fact(spark, _refresh_both_extracts(spark, folder, star), star)


def _build_fact_from_current_extract(
    spark: SparkSession, folder: str, star: StarSchema
) -> DataFrame:
    root = _create_temp_root(spark)
    refresh([star], current_sources(spark, folder), root, CURRENT_EXTRACT_TIME)
    return read_fact(spark, root, star).drop(LOAD_TIME.name)


def _build_fact_incrementally(
    spark: SparkSession, folder: str, star: StarSchema
) -> tuple[DataFrame, list[int]]:
    """Load rows recorded before the previous extract, then the rest. Return the fact and the rebuilt periods."""
    root = _create_temp_root(spark)
    sources = current_sources(spark, folder)
    update(
        star,
        replace(sources, recorded_before=PREVIOUS_EXTRACT_TIME),
        root,
        PREVIOUS_EXTRACT_TIME,
    )
    rebuilt_periods = update(star, sources, root, CURRENT_EXTRACT_TIME)
    return read_fact(spark, root, star).drop(LOAD_TIME.name), rebuilt_periods


def refresh_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the sales star schema from both extracts and return its fact table."""
    return _build_fact_from_both_extracts(spark, folder, sales.STAR)


def refresh_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the shipments star schema from both extracts and return its fact table."""
    return _build_fact_from_both_extracts(spark, folder, shipments.STAR)


def refresh_retail(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the retail star schema from both extracts and return its fact table."""
    return _build_fact_from_both_extracts(spark, folder, retail.STAR)


def refresh_inspections(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the inspections star schema from both extracts and return its fact table."""
    return _build_fact_from_both_extracts(spark, folder, inspections.STAR).drop(
        LOAD_TIME.name
    )


def refresh_retail_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the basic retail star schema from both extracts and return its fact with product and customer names."""
    root = _refresh_both_extracts(spark, folder, retail_basic.STAR)
    return read_fact(
        spark, root, retail_basic.STAR, attributes=("product_name", "last_name")
    )


def refresh_all_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all five star schemas once and return their control totals."""
    root = _create_temp_root(spark)
    refresh(ALL_STARS, current_sources(spark, folder), root, CURRENT_EXTRACT_TIME)
    return compute_control_totals(spark, root)


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate failure recovery: interrupt a sales refresh between writing and publishing the fact, then retry.

    Returns the run log entry for each load, with the row count of its table after that attempt.
    """

    def inject_failure(_staged_df: DataFrame) -> None:
        raise InterruptedError("Stopped for a recovery drill.")

    root = _create_temp_root(spark)
    sources = current_sources(spark, folder)
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE)
    failing_load = replace(
        sales.FACT_LOAD,
        table=replace(sales_tables.FACT_SALES, before_publish=inject_failure),
    )
    with suppress(InterruptedError):
        refresh(
            [replace(sales.STAR, fact=failing_load)],
            sources,
            root,
            CURRENT_EXTRACT_TIME,
        )
    row_counts = warehouse.row_counts().withColumn("attempt", F.lit(1))
    refresh([sales.STAR], sources, root, CURRENT_EXTRACT_TIME)
    row_counts = row_counts.unionByName(
        warehouse.row_counts().withColumn("attempt", F.lit(2))
    )

    is_completed = (F.col("status") == COMPLETED).alias("completed")
    log_df = warehouse.log.read().select(
        F.col("run_no").alias("attempt"), "table_name", is_completed, "rows_affected"
    )
    return log_df.join(row_counts, ["attempt", "table_name"])


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run log after two refreshes of the shipments star schema."""
    warehouse = Warehouse(
        spark,
        _refresh_both_extracts(spark, folder, shipments.STAR),
        sales_tables.NAMESPACE,
    )
    return warehouse.log.read().select(
        "run_no", "table_name", "status", "rows_affected", "start_time", "end_time"
    )


def sales_warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Run warehouse setup twice and return the order date dimension, with the pass that inserted each date."""
    warehouse = Warehouse(spark, _create_temp_root(spark), sales_tables.NAMESPACE)
    snapshots = []
    for pass_no, (sources, load_time) in enumerate(
        source_history(spark, folder), start=1
    ):
        sales.seed_calendar(warehouse.create(), sources, load_time)
        snapshots.append(
            warehouse.read(sales_tables.DIM_DATE).withColumn("pass_no", F.lit(pass_no))
        )
    return (
        union_by_name(snapshots)
        .groupBy(*sales_tables.DIM_DATE.columns)
        .agg(F.min("pass_no").alias("added_in"))
    )


def sales_dim_date_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order date dimension after an insert-only seed of a new warehouse."""
    warehouse = Warehouse(
        spark, _create_temp_root(spark), sales_tables.NAMESPACE
    ).create()
    sales.seed_calendar(warehouse, current_sources(spark, folder), CURRENT_EXTRACT_TIME)
    return warehouse.read(sales_tables.DIM_DATE)


def sales_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales product dimension, denormalised from product, subcategory and category."""
    return _load_both_extracts(
        spark, folder, sales_tables.NAMESPACE, sales.PRODUCT_LOAD
    )


def sales_dim_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conformed territory dimension shared by sales and shipments."""
    return _load_both_extracts(
        spark, folder, sales_tables.NAMESPACE, sales.TERRITORY_LOAD
    )


def sales_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily date dimension spanning all order dates."""
    return _load_both_extracts(spark, folder, sales_tables.NAMESPACE, sales.DATE_LOAD)


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return quantity and amount by order territory, product and order date."""
    return _build_fact_from_current_extract(spark, folder, sales.STAR)


def sales_fact_stale_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact after loading current order lines against dimensions from the previous extract."""
    warehouse = Warehouse(spark, _create_temp_root(spark), sales_tables.NAMESPACE)
    LoadRun(
        warehouse, previous_sources(spark, folder), PREVIOUS_EXTRACT_TIME
    ).load_together(sales.STAR.dimensions)
    sales.load_fact(warehouse, current_sources(spark, folder), CURRENT_EXTRACT_TIME)
    return with_source_ids(warehouse.table(sales_tables.FACT_SALES)).drop(
        LOAD_TIME.name
    )


def sales_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales fact after incrementally loading new and late-arriving rows, flagging the rebuilt days."""
    fact, rebuilt_days = _build_fact_incrementally(spark, folder, sales.STAR)
    return fact.withColumn("rebuilt", is_one_of("date_key", rebuilt_days))


def sales_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the denormalised sales table and read it back through a uniquely named reporting view."""
    view_name = f"{EXPORT_VIEW}_{uuid.uuid4().hex}"
    export_sales(
        current_sources(spark, folder), new_scratch_path(spark, "export"), view_name
    )
    return spark.table(view_name)


def ship_dim_method(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ship method dimension, including shipping charges."""
    return _load_both_extracts(
        spark, folder, sales_tables.NAMESPACE, shipments.METHOD_LOAD
    )


def ship_dim_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product model dimension."""
    return _load_both_extracts(
        spark, folder, sales_tables.NAMESPACE, shipments.MODEL_LOAD
    )


def ship_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily date dimension spanning all ship dates."""
    return _load_both_extracts(
        spark, folder, sales_tables.NAMESPACE, shipments.DATE_LOAD
    )


def ship_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return quantity and amount by customer territory, ship method, product model and ship date."""
    return _build_fact_from_current_extract(spark, folder, shipments.STAR)


def ship_fact_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Load the previous extract, then return the stale shipment rows deleted by refreshing from the current one."""
    root = _create_temp_root(spark)
    refresh(
        [shipments.STAR], previous_sources(spark, folder), root, PREVIOUS_EXTRACT_TIME
    )
    deleted_df = refresh_and_prune(
        shipments.STAR, current_sources(spark, folder), root, CURRENT_EXTRACT_TIME
    )
    return deleted_df.drop(LOAD_TIME.name)


def ship_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shipments fact after an incremental update from each extract.

    The second update overwrites the ship dates affected by new rows, customer territory changes and model changes.
    """
    root = _create_temp_root(spark)
    for sources, load_time in source_history(spark, folder):
        update(shipments.STAR, sources, root, load_time)
    return read_fact(spark, root, shipments.STAR).drop(LOAD_TIME.name)


def basic_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the basic customer dimension, loaded insert-only so existing customers keep their original values."""
    return _load_both_extracts(
        spark, folder, retail_basic.NAMESPACE, retail_basic.CUSTOMER_INSERT
    )


def basic_customer_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers from the previous extract after applying updates from the current one."""
    warehouse = Warehouse(spark, _create_temp_root(spark), retail_basic.NAMESPACE)
    LoadRun(warehouse, previous_sources(spark, folder), PREVIOUS_EXTRACT_TIME).load(
        retail_basic.CUSTOMER_INSERT
    )
    LoadRun(warehouse, current_sources(spark, folder), CURRENT_EXTRACT_TIME).load(
        retail_basic.CUSTOMER_SYNC
    )
    return warehouse.read(retail_basic.DIM_CUSTOMER)


def basic_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insert-only basic product dimension, including products with an unknown brand or category."""
    return _load_both_extracts(
        spark, folder, retail_basic.NAMESPACE, retail_basic.PRODUCT_LOAD
    )


def basic_dim_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the insert-only basic quarter dimension."""
    return _load_both_extracts(
        spark, folder, retail_basic.NAMESPACE, retail_basic.QUARTER_LOAD
    )


def basic_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return ordered quantity by product, customer and quarter."""
    return _build_fact_from_current_extract(spark, folder, retail_basic.STAR)


def retail_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retail product dimension, denormalised from product, brand and category."""
    return _load_both_extracts(spark, folder, retail.NAMESPACE, retail.PRODUCT_LOAD)


def retail_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retail customer dimension with full names and contact details."""
    return _load_both_extracts(spark, folder, retail.NAMESPACE, retail.CUSTOMER_LOAD)


def retail_dim_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retail quarter dimension, covering the quarters that have orders."""
    return _load_both_extracts(spark, folder, retail.NAMESPACE, retail.QUARTER_LOAD)


def retail_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, net revenue and average price by product, customer and quarter."""
    return _build_fact_from_current_extract(spark, folder, retail.STAR)


def retail_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retail fact after rebuilding only the quarters with new or late-arriving rows."""
    fact, _ = _build_fact_incrementally(spark, folder, retail.STAR)
    return fact


def insp_dim_polluter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the polluter dimension."""
    return _load_both_extracts(
        spark, folder, inspections.NAMESPACE, inspections.POLLUTER_LOAD
    )


def insp_dim_inspector(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inspector dimension, built from inspectors and their employee records."""
    return _load_both_extracts(
        spark, folder, inspections.NAMESPACE, inspections.INSPECTOR_LOAD
    )


def insp_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily date dimension spanning all proceedings."""
    return _load_both_extracts(
        spark, folder, inspections.NAMESPACE, inspections.DATE_LOAD
    )


def insp_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return reports, proceedings, violations, fines and two averages by polluter, inspector and day."""
    return _build_fact_from_current_extract(spark, folder, inspections.STAR)


def insp_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inspections fact after rebuilding only the days with new or late-arriving proceedings."""
    fact, _ = _build_fact_incrementally(spark, folder, inspections.STAR)
    return fact


def load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the polluter dimension after attempting to load both extracts with text length limits enforced.

    A rejected load is logged as Failed, along with the location of its invalid rows.
    """
    warehouse = Warehouse(
        spark, _create_temp_root(spark), inspections.NAMESPACE, enforce_text_limits=True
    )
    for sources, load_time in source_history(spark, folder):
        with suppress(LoadValidationError):
            LoadRun(warehouse, sources, load_time).load(inspections.POLLUTER_LOAD)
    return warehouse.read(inspections.DIM_POLLUTER).drop(
        inspections.DIM_POLLUTER.surrogate_key
    )


def erase_departed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase customers absent from the current extract; return both retail schemas' customers and fact row counts."""
    root = TemporaryFolder(spark, "warehouse")
    previous = previous_sources(spark, folder)
    refresh(
        [retail_basic.STAR, retail.STAR], previous, root.path, PREVIOUS_EXTRACT_TIME
    )
    deleted_ids = find_new_rows(
        current_sources(spark, folder).customers([]),
        previous.customers([]),
        ["customer_id"],
    )
    for path in erase_customers(spark, root.path, deleted_ids).superseded_paths:
        root.remove_part(path)
    flagged_df = read_stored_customers(spark, root.path).join(
        deleted_ids.withColumn("erased", F.lit(True)), "customer_id", "left"
    )
    detail_cols = ("full_name", "phone", "email", "city", "fact_rows")
    return flagged_df.select(
        "star", "customer_id", F.isnotnull("erased").alias("erased"), *detail_cols
    )


def late_arriving_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return every listed or sold product, with the run that inserted it and whether it began as a placeholder."""
    products = _load_both_extracts(
        spark, folder, catalogue.NAMESPACE, catalogue.SOLD_PRODUCT_LOAD
    )
    added_in = F.when(
        F.col(LOAD_TIME.name) == timestamp_literal(PREVIOUS_EXTRACT_TIME), 1
    ).otherwise(2)
    return products.select(
        "skey", "product_id", "product_name", added_in.alias("added_in"), "origin"
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's cost and price."""
    return _load_both_extracts(
        spark, folder, catalogue.NAMESPACE, catalogue.PRICE_HISTORY_LOAD
    )
