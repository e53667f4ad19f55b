"""Streaming monitor of order counts and recording lag by territory and order day.

State is one row per territory and day regardless of order volume, so Spark's built-in streaming
aggregation can hold it without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.dates import truncate_to_date, days_between
from starwright.operators.merge import upsert
from starwright.schema import ID, TableSpec, required
from starwright.streaming.batches import start_foreach_batch
from starwright.warehouse import writes
from starwright.warehouse.namespace import Warehouse

ON_TIME_DAYS = 1
# Each micro-batch writes one file per state partition, and the state is small, so keep the count low.
STATE_PARTITIONS = 8

DAILY_ORDERS = TableSpec(
    "Monitor_DailyOrders",
    fields=(
        required("territory_id", ID),
        required("order_day", "date"),
        required("num_orders", "bigint"),
        required("late_orders", "bigint"),
        required("max_lag_days", "int"),
    ),
    key=("territory_id", "order_day"),
)


def aggregate_daily_orders(headers: DataFrame) -> DataFrame:
    """Compute order count, late order count and max lag per territory and day, for streaming or batch input."""
    lag_days = days_between("order_date", "recorded_at")
    return (
        headers.dropna(subset=["territory_id", "order_date"])
        .groupBy("territory_id", truncate_to_date("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("num_orders"),
            F.count_if(lag_days > ON_TIME_DAYS).alias("late_orders"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for reading the monitor's stream, leaving the config of ``spark`` unchanged.

    A query's state partition count is permanently fixed by its session's config when it first starts.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(STATE_PARTITIONS))
    return session


def start_order_monitor(
    headers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts into :data:`DAILY_ORDERS`. Batches hold cumulative totals, so writes are idempotent."""

    def upsert_totals(batch_df: DataFrame, _batch_id: int) -> None:
        target = warehouse.table(DAILY_ORDERS)
        writes.replace(target, upsert(target.read(), batch_df, DAILY_ORDERS.key))

    return start_foreach_batch(
        aggregate_daily_orders(headers),
        warehouse.table(DAILY_ORDERS, create=True),
        upsert_totals,
        every,
    )
