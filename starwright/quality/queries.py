"""Predefined queries that run the source checks and load previews on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import text_differs
from starwright.operators.merge import overwritten_values, preview_upsert
from starwright.plans.runs import LoadRun
from starwright.quality import guarded_loads, source_checks
from starwright.quality.reconciliation import reconcile_sales
from starwright.schema import TableSpec
from starwright.session import new_scratch_path
from starwright.sources.history import current_sources, previous_sources, source_history
from starwright.sources.tables import POLLUTERS, PRODUCTS, STORE_CUSTOMERS, TERRITORIES
from starwright.warehouse.namespace import Warehouse


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each source column required by the fact tables."""
    return source_checks.null_counts(current_sources(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate values in the dimensions' candidate business keys."""
    return source_checks.key_problems(current_sources(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in the transaction tables with no matching parent row in the current source."""
    return source_checks.orphaned_ids(current_sources(spark, folder))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Find inspectors whose specialty is not an allowed value."""
    return source_checks.find_invalid_specialties(current_sources(spark, folder))


def check_fits_type(spark: SparkSession, folder: str) -> DataFrame:
    """Find source strings that exceed the maximum length of their warehouse column."""
    return source_checks.find_length_violations(current_sources(spark, folder))


def check_fits_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction IDs and amounts that would overflow 32-bit ID columns or money columns."""
    return source_checks.find_out_of_range_numbers(current_sources(spark, folder))


def merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview what upserting the current extract into the previous one would insert, update and leave stale."""
    previous = previous_sources(spark, folder)
    current = current_sources(spark, folder)

    def preview_table(spec: TableSpec) -> DataFrame:
        return preview_upsert(
            previous.table(spec).distinct(),
            current.table(spec).distinct(),
            [spec.id_column],
        )

    return source_checks.run_check_per_table(
        (STORE_CUSTOMERS, PRODUCTS, TERRITORIES, POLLUTERS), preview_table
    )


def customer_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer values a refresh would overwrite, classified as filled, cleared, changed or cosmetic."""
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_kind = (
        F.when(old_value.isNull(), "filled")
        .when(new_value.isNull(), "cleared")
        .when(text_differs(old_value, new_value), "changed")
    )
    previous = previous_sources(spark, folder)
    current = current_sources(spark, folder)
    changes = overwritten_values(
        previous.customers(), current.customers(), ["customer_id"]
    )
    return changes.withColumn("change_kind", change_kind.otherwise("cosmetic"))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order lines by month and sales load outcome. Rejected lines are quarantined."""
    return reconcile_sales(
        current_sources(spark, folder), new_scratch_path(spark, "quarantine")
    )


def constraints_on_write(spark: SparkSession, folder: str) -> DataFrame:
    """Load each extract into three tables with length, primary key and domain constraints, and return the results."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), guarded_loads.NAMESPACE
    ).create()
    results, recorded_since = [], None
    for sources, load_time in source_history(spark, folder):
        results_by_table = guarded_loads.load_guarded_tables(
            LoadRun(warehouse, sources, load_time), recorded_since
        )
        results += [
            (name, sources.extract_no, *result)
            for name, result in results_by_table.items()
        ]
        recorded_since = sources.recorded_before
    result_schema = "offered_rows bigint, bad_rows bigint, accepted boolean, rows_after_try bigint, stored_rows bigint"
    return spark.createDataFrame(
        results, f"table_name string, batch int, {result_schema}"
    )
