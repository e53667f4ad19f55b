"""Erasure of customer PII from the retail warehouses, which would otherwise retain it indefinitely."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.merge import union_by_name, update_where
from starwright.plans import retail, retail_basic
from starwright.sources.snapshot import Snapshot
from starwright.warehouse import writes
from starwright.warehouse.namespace import Warehouse
from starwright.warehouse.table import Table

_CUSTOMER_DIMENSIONS = (
    (retail_basic.STAR, retail_basic.DIM_CUSTOMER),
    (retail.STAR, retail.DIM_CUSTOMER),
)


class ErasureResult(NamedTuple):
    """The number of members ``erased`` per star schema, and the superseded files that may still contain their PII."""

    erased: dict[str, int]
    superseded_paths: list[str]


def erase_customers(
    spark: SparkSession, root: str, customers_df: DataFrame
) -> ErasureResult:
    """Null all string attributes of the members whose ``customer_id`` is in ``customers_df``, in both star schemas.

    The operation is idempotent and preserves rows, keys, load times and facts. Like any load, it never deletes
    published files: erasure is complete only once the caller has deleted the returned paths. A later refresh from an
    extract that still contains a customer restores their data.
    """
    erased_counts, superseded_paths = {}, []
    with Snapshot(customers_df.select("customer_id").distinct()) as customer_ids_df:
        for star, spec in _CUSTOMER_DIMENSIONS:
            dimension = Warehouse(spark, root, star.namespace).table(spec)
            erased_counts[star.name] = _erase_members(dimension, customer_ids_df)
            superseded_paths += dimension.unused_paths()
    return ErasureResult(erased_counts, superseded_paths)


def read_stored_customers(spark: SparkSession, root: str) -> DataFrame:
    """Return each customer's stored contact details and ``fact_rows`` count for each retail ``star``."""
    customer_dfs = []
    for star, spec in _CUSTOMER_DIMENSIONS:
        warehouse = Warehouse(spark, root, star.namespace)
        surrogate_key = spec.surrogate_key
        (customer_ref,) = (
            ref for ref in star.fact.table.links if ref.dimension == spec
        )
        fact_counts_df = (
            warehouse.read(star.fact.table)
            .groupBy(F.col(customer_ref.column).alias(surrogate_key))
            .count()
        )
        members_df = warehouse.read(spec)
        details_df = (
            members_df
            if "full_name" in spec.columns
            else retail.select_customer_attributes(members_df, surrogate_key)
        )
        fact_row_count = F.coalesce("count", F.lit(0)).alias("fact_rows")
        columns = (
            F.lit(star.name).alias("star"),
            "customer_id",
            "full_name",
            "phone",
            "email",
            "city",
            fact_row_count,
        )
        customer_dfs.append(
            details_df.join(fact_counts_df, surrogate_key, "left").select(*columns)
        )
    return union_by_name(customer_dfs)


def _erase_members(dimension: Table, customer_ids_df: DataFrame) -> int:
    string_columns = [
        field.name for field in dimension.spec.fields if field.type == "string"
    ]
    has_pii = F.coalesce(*string_columns).isNotNull()
    folders = dimension.folders_holding(
        lambda df: df.filter(has_pii).join(customer_ids_df, "customer_id", "left_semi")
    )
    if not folders:
        return 0
    flagged_df = dimension.read_folders(folders).join(
        customer_ids_df.withColumn("_named", F.lit(True)), "customer_id", "left"
    )
    erased_df = update_where(
        flagged_df,
        F.col("_named") & has_pii,
        dict.fromkeys(string_columns, F.lit(None)),
    )
    return writes.replace_folders(dimension, erased_df, folders)
