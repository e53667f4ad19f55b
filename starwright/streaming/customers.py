"""Streaming upserts into the retail customer dimension, handling duplicate and out-of-order records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.dates import utc_now
from starwright.operators.groups import build_range_filter
from starwright.plans.retail import DIM_CUSTOMER, select_customer_attributes
from starwright.schema import Partition
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import EXTRACT_NO
from starwright.streaming.batches import folders_to_compact, start_foreach_batch
from starwright.warehouse.loads import upsert_into_folders
from starwright.warehouse.namespace import Warehouse

MEMBERS_PER_FOLDER = 250_000

# Surrogate keys are contiguous, so range partitions are evenly sized regardless of the source ID distribution.
LIVE_CUSTOMERS = replace(
    DIM_CUSTOMER,
    name="Dim_Customer_Live",
    fields=(*DIM_CUSTOMER.fields, EXTRACT_NO),
    partition=Partition("key_range", f"skey_customer div {MEMBERS_PER_FOLDER}"),
)


def start_customers(
    customers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates :data:`LIVE_CUSTOMERS` with each customer's latest record by extract number."""
    dimension = warehouse.table(LIVE_CUSTOMERS, create=True)
    return start_foreach_batch(
        customers,
        dimension,
        lambda df, _batch_no: upsert_newer_customers(warehouse, df),
        every,
    )


def upsert_newer_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Upsert customer records that are newer than the stored versions, so replaying a batch is a no-op.

    New customers are appended, and only folders with updated customers or due for compaction are rewritten.
    """
    dimension = warehouse.table(LIVE_CUSTOMERS, create=True)
    source_df = select_customer_attributes(customers, "extract_no")
    latest_df = source_df.groupBy("customer_id").agg(
        F.max_by(F.struct(*source_df.columns), "extract_no").alias("latest")
    )
    in_id_range = build_range_filter(customers, "customer_id")
    existing_df = (
        dimension.read()
        .filter(in_id_range)
        .select("customer_id", F.col("extract_no").alias("stored_no"))
    )
    is_newer = F.col("stored_no").isNull() | (
        F.col("latest.extract_no") > F.col("stored_no")
    )
    with Snapshot(
        latest_df.join(existing_df, "customer_id", "left")
        .filter(is_newer)
        .select("latest.*")
    ) as updates_df:
        if not updates_df.isEmpty():
            affected_folders = dimension.folders_holding(
                lambda df: df.filter(in_id_range).join(
                    updates_df, "customer_id", "left_semi"
                )
            )
            upsert_into_folders(
                dimension,
                sorted({*affected_folders, *folders_to_compact(dimension)}),
                updates_df,
                utc_now(),
            )
