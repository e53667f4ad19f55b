"""Table maintenance recipes: create, insert, upsert, sync and update. Source tables are never modified."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_literal
from starwright.operators import merge
from starwright.plans import shipments
from starwright.schema import (
    ID,
    LOAD_TIME,
    TableSpec,
    partition_by_hash,
    dimension,
    required,
    text,
)
from starwright.session import run_concurrently, new_scratch_path
from starwright.sources.extracts import read_table
from starwright.sources.history import (
    CURRENT_EXTRACT_TIME,
    PREVIOUS_EXTRACT_TIME,
    current_sources,
    previous_sources,
    source_history,
)
from starwright.sources.tables import EMPLOYEES, INSPECTORATE, PRODUCTS, STORE_CUSTOMERS
from starwright.warehouse import loads, writes
from starwright.warehouse.namespace import Namespace, Warehouse
from starwright.warehouse.table import Table

UNKNOWN_MEMBER_ID = -1

_CUSTOMER_COPY = replace(
    STORE_CUSTOMERS, partition=partition_by_hash("customer_id", 32)
)
_CUSTOMER_KEYS = dimension(
    "Customer_Keys",
    "skey",
    key=("customer_id",),
    fields=(required("customer_id", ID), required("batch", "int")),
)
_DIM_EMPLOYEE = dimension(
    "Dim_Employee",
    surrogate_key="skey_employee",
    key=("employee_id",),
    fields=(
        required("employee_id", ID),
        *map(text, ("full_name", "national_id", "address")),
        LOAD_TIME,
    ),
)


def _create_temp_table(spark: SparkSession, spec: TableSpec) -> Table:
    return Table(spark, new_scratch_path(spark, "table"), spec, create=True)


def _with_previous_load_time(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_TIME.name, timestamp_literal(PREVIOUS_EXTRACT_TIME))


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate typed staging tables, rerun the create step, and return their row counts."""
    staging = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), Namespace("staging", INSPECTORATE)
    ).create()
    run_concurrently(
        spark,
        lambda spec: writes.append(
            staging.table(spec), read_table(spark, folder, spec)
        ),
        INSPECTORATE,
    )
    return staging.create().row_counts()


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Append each product extract to an archive table and return its contents."""
    archive = _create_temp_table(spark, PRODUCTS)
    for sources, _ in source_history(spark, folder):
        writes.append(
            archive,
            sources.table(PRODUCTS).withColumn("extract_no", F.lit(sources.extract_no)),
        )
    return archive.read()


def insert_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee dimension with an unknown member for facts with no employee. Unset attributes are null."""
    employees = _create_temp_table(spark, _DIM_EMPLOYEE)
    loads.insert_missing(
        employees, current_sources(spark, folder).table(EMPLOYEES), CURRENT_EXTRACT_TIME
    )
    loads.insert_values(
        employees,
        [{"employee_id": UNKNOWN_MEMBER_ID, "full_name": "Unknown"}],
        CURRENT_EXTRACT_TIME,
    )
    return employees.read()


def upsert_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee dimension after upserting both extracts."""
    employees = _create_temp_table(spark, _DIM_EMPLOYEE)
    for sources, load_time in source_history(spark, folder):
        loads.upsert_dimension(employees, sources.table(EMPLOYEES), load_time)
    return employees.read()


def insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the employee dimension after an insert-only load of both extracts."""
    employees = _create_temp_table(spark, _DIM_EMPLOYEE)
    for sources, load_time in source_history(spark, folder):
        loads.insert_missing(employees, sources.table(EMPLOYEES), load_time)
    return employees.read()


def load_time_default(spark: SparkSession, folder: str) -> DataFrame:
    """Count the members of an upserted dimension by load timestamp, which is set only on insert."""
    return (
        upsert_dimension(spark, folder)
        .groupBy(LOAD_TIME.name)
        .agg(F.count("*").alias("members"))
    )


def rows_affected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the affected and total row counts after each employee upsert."""
    employees = _create_temp_table(spark, _DIM_EMPLOYEE)
    load_metrics = []
    for sources, load_time in source_history(spark, folder):
        affected = loads.upsert_dimension(
            employees, sources.table(EMPLOYEES), load_time
        )
        literals = (
            F.lit(sources.extract_no).alias("extract_no"),
            F.lit(affected).cast("long").alias("rows_affected"),
        )
        load_metrics.append(
            employees.read().agg(*literals, F.count("*").alias("stored_rows"))
        )
    return merge.union_by_name(load_metrics)


def upsert_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert current shipment totals into the previous totals and flag the rows present in the source."""
    target = _with_previous_load_time(
        shipments.compute_daily_shipments(previous_sources(spark, folder))
    )
    source = shipments.compute_daily_shipments(current_sources(spark, folder))
    merged = merge.upsert(
        target,
        source,
        shipments.GRAIN,
        {LOAD_TIME.name: timestamp_literal(CURRENT_EXTRACT_TIME)},
    )
    return merged.withColumnRenamed(merge.AFFECTED, "in_source")


def _sync_customers(spark: SparkSession, folder: str, null_safe: bool) -> DataFrame:
    target = _with_previous_load_time(previous_sources(spark, folder).customers())
    source = current_sources(spark, folder).customers()
    audit_values = {LOAD_TIME.name: timestamp_literal(CURRENT_EXTRACT_TIME)}
    return merge.update_changed(
        target, source, ["customer_id"], audit_values, null_safe=null_safe
    ).drop(merge.AFFECTED)


def update_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Update existing customers from the current extract, without detecting changes to or from null."""
    return _sync_customers(spark, folder, null_safe=False)


def update_changed_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Update existing customers from the current extract, using null-safe change detection."""
    return _sync_customers(spark, folder, null_safe=True)


def update_where(
    spark: SparkSession, folder: str, customer_id: int = 1, last_name: str = "Hello"
) -> DataFrame:
    """Copy the customer table and update one customer's current last name, rewriting only the affected partition."""
    customers = _create_temp_table(spark, _CUSTOMER_COPY)
    writes.replace(customers, read_table(spark, folder, STORE_CUSTOMERS))
    is_current = F.col("extract_no") == current_sources(spark, folder).extract_no
    loads.update_rows(
        customers,
        is_current & (F.col("customer_id") == customer_id),
        {"last_name": F.lit(last_name)},
    )
    return customers.read()


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's gap-free surrogate key and the extract in which it was assigned."""
    key_table = _create_temp_table(spark, _CUSTOMER_KEYS)
    for sources, load_time in source_history(spark, folder):
        loads.insert_missing(
            key_table,
            sources.customers([]).withColumn("batch", F.lit(sources.extract_no)),
            load_time,
        )
    return key_table.read().select("customer_id", "skey", "batch")
