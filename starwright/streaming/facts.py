"""Streaming updates to the sales and shipments fact tables from order headers and lines.

Rows can arrive arbitrarily late, so no watermark could safely evict state from Spark's state store. Running
totals are stored in the fact table instead, and each batch rewrites only the affected date partitions. Lines
that cannot be aggregated yet are buffered in a pending table, where only folders with lines to retry are rewritten.
Live facts store the exact amount alongside the four-decimal amount, so rounding does not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.functions.dates import date_from_key, truncate_to_date, utc_now
from starwright.operators.groups import build_range_filter
from starwright.plans import sales, shipments
from starwright.plans.sales_tables import (
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_SHIP_DATE,
    DIM_TERRITORY,
    FACT_SALES,
    FACT_SHIPMENTS,
)
from starwright.schema import (
    EXACT_AMOUNT,
    ID,
    LOAD_TIME,
    Field,
    Partition,
    TableSpec,
    required,
)
from starwright.sources.arrivals import read_since_watermark
from starwright.sources.extracts import Sources
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import ORDER_HEADERS, ORDER_LINES
from starwright.streaming.batches import (
    batch_metadata,
    start_foreach_batch,
    is_batch_committed,
    commit_batch,
)
from starwright.warehouse import writes
from starwright.warehouse.links import with_dimension_keys
from starwright.warehouse.loads import extend_calendar, load_time_assignment
from starwright.warehouse.namespace import Warehouse
from starwright.warehouse.table import Table

WAITING, READY = "waiting", "ready"
_HEADERS_WATERMARK = "headers_read"
_DIMENSION_STATE = "members_known"
_MAX_FILES_PER_DAY = 64


def _live_fact_spec(fact: TableSpec, date_key: str) -> TableSpec:
    fields = (*fact.fields, required("exact_amount", EXACT_AMOUNT))
    return replace(
        fact,
        name=f"{fact.name}_Live",
        fields=fields,
        partition=Partition(date_key, gather=False),
    )


LIVE_SALES = _live_fact_spec(FACT_SALES, "skey_date")
LIVE_SHIPMENTS = _live_fact_spec(FACT_SHIPMENTS, "skey_ship_date")

# Sales lines with unresolved dimension keys, plus those with all three keys resolved in the latest batch.
PENDING_SALES = TableSpec(
    "Stream_PendingSales",
    (
        *ORDER_LINES.fields,
        Field("skey_territory", ID),
        Field("skey_product", ID),
        Field("skey_date", "int"),
    ),
    partition=Partition(
        "state",
        f"if(skey_date IS NULL OR skey_product IS NULL, '{WAITING}', '{READY}')",
        gather=False,
    ),
)
# All order headers seen so far. Columns other than order_id are null if the order does not qualify as a shipment.
SEEN_ORDERS = TableSpec(
    "Stream_SeenOrders",
    (
        required("order_id", ID),
        Field("territory_id", ID),
        Field("ship_method_id", ID),
        Field("date_key", "int"),
    ),
)
PENDING_LINES = replace(ORDER_LINES, name="Stream_WaitingLines")


def start_sales(
    lines: DataFrame, warehouse: Warehouse, sources: Sources, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates :data:`LIVE_SALES` from order lines, extending the date dimension as needed.

    A line is aggregated once its header is in ``sources`` and its territory and product are in the dimensions. Until
    then it stays in :data:`PENDING_SALES`, and is retried in the next batch after its header or new dimension rows arrive.
    """
    fact = warehouse.table(LIVE_SALES, create=True)
    return start_foreach_batch(
        lines, fact, partial(add_sales_batch, warehouse, sources), every
    )


def add_sales_batch(
    warehouse: Warehouse, sources: Sources, lines: DataFrame, batch_no: int
) -> None:
    """Resolve dimension keys, then add the fully resolved lines to the running totals.

    Resolved keys are committed first, so a replayed batch aggregates the same lines even if more headers have arrived.
    """
    pending, fact = (
        warehouse.table(spec, create=True) for spec in (PENDING_SALES, LIVE_SALES)
    )
    if not is_batch_committed(pending, batch_no):
        _resolve_sales_keys(pending, fact, sources, lines, batch_no)
    if not is_batch_committed(fact, batch_no):
        ready_df = pending.read([READY])
        extend_calendar(
            warehouse.table(DIM_DATE, create=True),
            ready_df.select(date_from_key("skey_date")),
        )
        _merge_totals(
            fact,
            ready_df.groupBy(*fact.spec.key).agg(*sales.build_line_aggregations()),
            batch_no,
        )


def start_shipments(
    headers: DataFrame,
    lines: DataFrame,
    warehouse: Warehouse,
    sources: Sources,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :data:`LIVE_SHIPMENTS` from headers and lines arriving in any order.

    The territory, ship method and model dimensions must already be loaded. The ship date dimension is extended as needed.
    """
    events_df = headers.select(
        F.struct(*ORDER_HEADERS.columns).alias("header")
    ).unionByName(
        lines.select(F.struct(*ORDER_LINES.columns).alias("line")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_headers, new_lines = (
            batch_df.filter(F.isnotnull(kind)).select(f"{kind}.*")
            for kind in ("header", "line")
        )
        process_shipments_batch(warehouse, sources, new_headers, new_lines, batch_no)

    return start_foreach_batch(
        events_df, warehouse.table(LIVE_SHIPMENTS, create=True), process_batch, every
    )


def process_shipments_batch(
    warehouse: Warehouse,
    sources: Sources,
    headers: DataFrame,
    lines: DataFrame,
    batch_no: int,
) -> None:
    """Store the headers, aggregate lines with a matching header, and buffer the unmatched lines.

    The pending table is committed last, so a batch replayed before that commit finds the same lines to aggregate.
    """
    specs = (SEEN_ORDERS, LIVE_SHIPMENTS, PENDING_LINES)
    orders, fact, pending = (warehouse.table(spec, create=True) for spec in specs)
    if is_batch_committed(pending, batch_no):
        return
    extend_calendar(
        warehouse.table(DIM_SHIP_DATE, create=True),
        headers.select(truncate_to_date("ship_date")),
    )
    new_orders = headers.select("order_id").join(
        shipments.filter_shipped_orders(sources, headers), "order_id", "left"
    )
    commit_batch(orders, new_orders, batch_no)

    retry_folders = _find_pending_line_folders(pending, headers)
    candidates = pending.read_folders(retry_folders).unionByName(lines)
    # Scan the growing orders table only once. A pending line can only match a new header.
    new_ids = headers.select("order_id").union(lines.select("order_id"))
    orders_in_range = orders.read().filter(build_range_filter(new_ids, "order_id"))
    with Snapshot(
        orders_in_range.join(
            candidates.select("order_id").distinct(), "order_id", "left_semi"
        )
    ) as matched_orders:
        if not is_batch_committed(fact, batch_no):
            totals_df = shipments.aggregate_shipments(
                sources, matched_orders.dropna(), candidates
            )
            _merge_totals(fact, with_dimension_keys(fact, totals_df), batch_no)
        commit_batch(
            pending,
            candidates.join(matched_orders, "order_id", "left_anti"),
            batch_no,
            replacing=retry_folders,
        )


def _resolve_sales_keys(
    pending: Table, fact: Table, sources: Sources, lines: DataFrame, batch_no: int
) -> None:
    """Look up dimension keys for new lines, and retry pending lines after header, master data or dimension changes."""
    headers = sources.table(ORDER_HEADERS)
    header_batch = read_since_watermark(headers, pending.notes.get(_HEADERS_WATERMARK))
    dimension_versions = (
        fact.neighbour(spec).version for spec in (DIM_TERRITORY, DIM_PRODUCTS)
    )
    dimension_state = [sources.edition(sales.STAR.reads), *dimension_versions]
    retry_folders = pending.folders_of([WAITING])
    if dimension_state == pending.notes.get(_DIMENSION_STATE):
        retry_folders = (
            sorted(
                {*retry_folders}
                & {*_find_pending_line_folders(pending, header_batch.rows)}
            )
            if header_batch.any
            else []
        )
    candidates = (
        pending.read_folders(retry_folders)
        .select(*ORDER_LINES.columns)
        .unionByName(lines)
    )
    orders = sales.filter_valid_orders(
        sources, headers.filter(build_range_filter(candidates, "order_id"))
    )
    keyed_orders = with_dimension_keys(
        fact, orders, only=[DIM_TERRITORY]
    ).withColumnRenamed("date_key", "skey_date")
    product_keys = sales.get_active_product_keys(sources, fact)
    keyed_lines = candidates.join(keyed_orders, "order_id", "left").join(
        product_keys, "product_id", "left"
    )
    metadata = {
        _HEADERS_WATERMARK: header_batch.mark,
        _DIMENSION_STATE: dimension_state,
    }
    commit_batch(
        pending,
        keyed_lines,
        batch_no,
        [*retry_folders, *pending.folders_of([READY])],
        metadata,
    )


def _find_pending_line_folders(pending: Table, headers: DataFrame) -> list[str]:
    def filter_matching_lines(lines: DataFrame) -> DataFrame:
        return lines.filter(build_range_filter(headers, "order_id")).join(
            headers, "order_id", "left_semi"
        )

    return pending.folders_holding(filter_matching_lines)


def _merge_totals(fact: Table, totals_df: DataFrame, batch_no: int) -> None:
    with Snapshot(
        fact.spec.conform(totals_df.withColumns(load_time_assignment(fact, utc_now())))
    ) as increment_df:
        partitions = fact.partitions_of(increment_df)
        # Range partitioning keeps files per day low while allowing parallel writes of many days or one large day.
        num_tasks = max(
            1,
            min(
                fact.spark.sparkContext.defaultParallelism,
                _MAX_FILES_PER_DAY * len(partitions),
            ),
        )
        merged_df = (
            fact.read(partitions)
            .unionByName(increment_df)
            .groupBy(*fact.spec.key)
            .agg(
                F.sum("total_quantity").alias("total_quantity"),
                F.sum("exact_amount").alias("exact_amount"),
                F.min(LOAD_TIME.name).alias(LOAD_TIME.name),
            )
            .withColumn("total_amount", F.col("exact_amount"))
            .repartitionByRange(num_tasks, fact.spec.partition.name, *fact.spec.key)
        )
        writes.replace_partitions(fact, merged_df, partitions, batch_metadata(batch_no))
