"""Tests for streaming queries that are stopped, restarted, or fail between any two writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starwright.plans import inspections, retail, sales, sales_tables, shipments
from starwright.plans.runs import LoadRun
from starwright.schema import TableSpec
from starwright.sources.tables import (
    ORDER_HEADERS,
    ORDER_LINES,
    PROCEEDINGS,
    STORE_CUSTOMERS,
)
from starwright.streaming import batches, facts
from starwright.streaming.batches import read_stream, commit_batch
from starwright.streaming.customers import (
    LIVE_CUSTOMERS,
    start_customers,
    upsert_newer_customers,
)
from starwright.streaming.inspections import (
    LIVE_MONTHLY_REPORT,
    SEEN_CITATIONS,
    start_monthly_report,
)
from starwright.streaming.orders import (
    DAILY_ORDERS,
    create_monitor_session,
    start_order_monitor,
)
from starwright.warehouse.links import with_source_ids
from starwright.warehouse.namespace import Warehouse
from starwright.warehouse.table import Table
from tests.building import (
    FIRST_LOAD,
    make_citations,
    deliver,
    header,
    make_inspectorate_tables,
    make_order_line,
    make_proceeding,
    product,
    records_to_df,
    make_shop_tables,
    write_table,
)
from tests.comparing import collect_sorted


class FileStreamSource:
    """A test input directory and a stream that reads one file from it per micro-batch."""

    def __init__(self, spark, tmp_path, spec: TableSpec) -> None:
        self._folder = tmp_path / spec.name
        self._folder.mkdir()
        self._spec = spec
        self._file_numbers = count()
        self.stream = read_stream(spark, str(self._folder), spec, max_files_per_batch=1)

    def deliver(self, *records) -> None:
        staging_path = self._folder / "_draft"
        write_table(staging_path, self._spec, list(records))
        staging_path.rename(self._folder / f"{next(self._file_numbers)}.parquet")


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Run a stream until it publishes to a table, then fail it before Spark commits the batch to the checkpoint."""

    def run_until_crash(spec: TableSpec, start_query) -> None:
        original_publish = Table.publish

        def publish_and_crash(table, folders, notes=None):
            original_publish(table, folders, notes)
            if table.spec == spec:
                raise OSError("crashed on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(Table, "publish", publish_and_crash)
            start_query().awaitTermination()

    return run_until_crash


def test_sales_totals_are_exact_across_batches_and_replays(
    spark, tmp_path, root, sources_of, crash_after_publishing
):
    sources = sources_of(
        **make_shop_tables(
            order_headers=[header(1), header(2, order_date="2024-03-02")]
        )
    )
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE)
    lines = FileStreamSource(spark, tmp_path, ORDER_LINES)
    LoadRun(warehouse, sources, FIRST_LOAD).load_together(sales.STAR.dimensions)

    def start_query():
        return facts.start_sales(lines.stream, warehouse, sources)

    def collect_sales():
        return collect_sorted(
            with_source_ids(warehouse.table(facts.LIVE_SALES)),
            "date_key",
            "total_quantity",
            "total_amount",
        )

    lines.deliver(
        make_order_line(1, line_total="10.000040"),
        make_order_line(2),
        make_order_line(99),
    )
    start_query().awaitTermination()
    assert collect_sales() == [(20240301, 1, 10), (20240302, 1, 1)]
    unaffected_folders = warehouse.table(facts.LIVE_SALES).folders_of([20240302])

    lines.deliver(make_order_line(1, line_total="10.000040"))
    crash_after_publishing(facts.LIVE_SALES, start_query)
    lines.deliver(make_order_line(99))
    start_query().awaitTermination()
    assert collect_sales() == [(20240301, 2, Decimal("20.0001")), (20240302, 1, 1)]
    assert (
        unaffected_folders
        and warehouse.table(facts.LIVE_SALES).folders_of([20240302])
        == unaffected_folders
    )


@pytest.mark.parametrize(
    "crash_point", [facts.PENDING_SALES, facts.LIVE_SALES], ids=lambda spec: spec.name
)
def test_sales_with_new_date_or_late_header_are_counted_exactly_once(
    spark, tmp_path, root, sources_of, crash_after_publishing, crash_point
):
    sources = replace(
        sources_of(**make_shop_tables(products=[product(1), product(2, extract_no=2)])),
        extract_no=1,
    )
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE)
    lines = FileStreamSource(spark, tmp_path, ORDER_LINES)
    LoadRun(warehouse, sources, FIRST_LOAD).load_together(sales.STAR.dimensions)

    def start_query():
        return facts.start_sales(lines.stream, warehouse, sources)

    def collect_sales():
        return collect_sorted(
            with_source_ids(warehouse.table(facts.LIVE_SALES)),
            "date_key",
            "product_id",
            "total_quantity",
        )

    lines.deliver(
        make_order_line(2, quantity=10),
        make_order_line(3, quantity=100),
        make_order_line(1, 2, quantity=1000),
        make_order_line(404),
    )
    start_query().awaitTermination()
    deliver(sources, ORDER_HEADERS, header(2, order_date="2024-03-03"))
    lines.deliver(make_order_line(2))
    crash_after_publishing(crash_point, start_query)
    deliver(
        sources,
        ORDER_HEADERS,
        header(3, order_date="2024-02-29", recorded_at="2025-02-01"),
    )
    lines.deliver(make_order_line(1))
    start_query().awaitTermination()
    assert collect_sales() == [(20240229, 1, 100), (20240301, 1, 1), (20240303, 1, 11)]
    assert warehouse.read(sales_tables.DIM_DATE).count() == 4

    sources = replace(sources, extract_no=2)
    LoadRun(warehouse, sources, FIRST_LOAD).load(sales.PRODUCT_LOAD)
    lines.deliver()
    start_query().awaitTermination()
    assert collect_sales() == [
        (20240229, 1, 100),
        (20240301, 1, 1),
        (20240301, 2, 1000),
        (20240303, 1, 11),
    ]
    assert collect_sorted(
        warehouse.table(facts.PENDING_SALES).read([facts.WAITING]), "order_id"
    ) == [(404,)]


def test_shipment_batch_does_not_rewrite_unaffected_folders(spark, root, sources_of):
    sources = sources_of(**make_shop_tables(order_headers=[]))
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE)
    LoadRun(warehouse, sources, FIRST_LOAD).load_together(shipments.STAR.dimensions)

    def process_and_get_folders(
        batch_no: int, new_header, *new_lines
    ) -> list[list[str]]:
        batch_dfs = records_to_df(spark, ORDER_HEADERS, new_header), records_to_df(
            spark, ORDER_LINES, *new_lines
        )
        facts.process_shipments_batch(warehouse, sources, *batch_dfs, batch_no)
        specs = (facts.LIVE_SHIPMENTS, facts.SEEN_ORDERS, facts.PENDING_LINES)
        return [warehouse.table(spec).folders for spec in specs]

    before = process_and_get_folders(
        0, header(1), make_order_line(1), make_order_line(404)
    )
    after = process_and_get_folders(
        1, header(2, ship_date="2024-03-05"), make_order_line(2), make_order_line(405)
    )
    assert [folders[:1] for folders in after] == before and all(
        len(folders) == 2 for folders in after
    )


@pytest.mark.parametrize(
    "crash_point",
    [facts.SEEN_ORDERS, facts.LIVE_SHIPMENTS, facts.PENDING_LINES],
    ids=lambda spec: spec.name,
)
def test_order_lines_stay_pending_until_header_arrives(
    spark, tmp_path, root, sources_of, crash_after_publishing, crash_point
):
    sources = sources_of(**make_shop_tables(order_headers=[]))
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE)
    headers = FileStreamSource(spark, tmp_path, ORDER_HEADERS)
    lines = FileStreamSource(spark, tmp_path, ORDER_LINES)
    LoadRun(warehouse, sources, FIRST_LOAD).load_together(shipments.STAR.dimensions)

    def start_query():
        return facts.start_shipments(headers.stream, lines.stream, warehouse, sources)

    headers.deliver(header(1), header(3, ship_date=None))
    lines.deliver(
        make_order_line(2, quantity=10), make_order_line(3), make_order_line(4)
    )
    start_query().awaitTermination()
    assert collect_sorted(warehouse.read(facts.PENDING_LINES), "order_id") == [
        (2,),
        (4,),
    ]

    headers.deliver(header(2, ship_date="2024-03-06"))
    lines.deliver(
        make_order_line(1), make_order_line(2), make_order_line(2), make_order_line(4)
    )
    crash_after_publishing(crash_point, start_query)
    start_query().awaitTermination()
    fact_df = with_source_ids(warehouse.table(facts.LIVE_SHIPMENTS))
    assert collect_sorted(fact_df, "date_key", "total_quantity") == [
        (20240304, 1),
        (20240306, 12),
    ]
    assert collect_sorted(warehouse.read(facts.PENDING_LINES), "order_id") == [
        (4,),
        (4,),
    ]
    assert warehouse.read(sales_tables.DIM_SHIP_DATE).count() == 3


def test_stale_and_replayed_customer_records_are_ignored(
    spark, tmp_path, root, crash_after_publishing
):
    warehouse = Warehouse(spark, root, retail.NAMESPACE)
    customers = FileStreamSource(spark, tmp_path, STORE_CUSTOMERS)

    def make_customer(customer_id: int, extract_no: int, city: str | None):
        return {"customer_id": customer_id, "extract_no": extract_no, "city": city}

    def start_query():
        return start_customers(customers.stream, warehouse)

    customers.deliver(
        make_customer(5, 2, "New"),
        make_customer(5, 2, "New"),
        make_customer(6, 1, "Old"),
    )
    start_query().awaitTermination()
    customers.deliver(
        make_customer(5, 1, "Old"),
        make_customer(6, 2, None),
        make_customer(1, 2, "New"),
        make_customer(1, 1, "Old"),
    )
    crash_after_publishing(LIVE_CUSTOMERS, start_query)
    start_query().awaitTermination()
    stored_rows = collect_sorted(
        warehouse.read(LIVE_CUSTOMERS),
        "skey_customer",
        "customer_id",
        "extract_no",
        "city",
    )
    assert stored_rows == [(1, 5, 2, "New"), (2, 6, 2, None), (3, 1, 2, "New")]


def test_customer_batch_rewrites_only_folders_with_changed_rows(spark, root):
    warehouse = Warehouse(spark, root, retail.NAMESPACE)

    def upsert_and_get_folders(customer_id: int, extract_no: int) -> list[str]:
        record = {"customer_id": customer_id, "extract_no": extract_no}
        upsert_newer_customers(warehouse, records_to_df(spark, STORE_CUSTOMERS, record))
        return warehouse.table(LIVE_CUSTOMERS).folders

    (
        (first,),
        (first_after_insert, second),
        (first_after_update, second_after_update),
    ) = (
        upsert_and_get_folders(5, 1),
        upsert_and_get_folders(6, 1),
        upsert_and_get_folders(6, 2),
    )
    assert (
        first == first_after_insert == first_after_update
        and second != second_after_update
    )
    assert collect_sorted(
        warehouse.read(LIVE_CUSTOMERS), "skey_customer", "extract_no"
    ) == [(1, 1), (2, 2)]


def test_monthly_distinct_counts_are_correct_across_batches(
    spark, tmp_path, root, sources_of, crash_after_publishing
):
    sources = sources_of(
        **make_inspectorate_tables(
            proceeding_violations=make_citations(1, 1)
            + make_citations(2, 1, 1)
            + make_citations(3, 1)
        )
    )
    warehouse = Warehouse(spark, root, inspections.NAMESPACE)
    proceedings = FileStreamSource(spark, tmp_path, PROCEEDINGS)

    def start_query():
        return start_monthly_report(proceedings.stream, warehouse, sources)

    proceedings.deliver(
        make_proceeding(1, report_id=7), make_proceeding(3, held_at="2024-02-01")
    )
    start_query().awaitTermination()
    february_folders = warehouse.table(LIVE_MONTHLY_REPORT).folders_of([202402])
    proceedings.deliver(make_proceeding(2, report_id=7, held_at="2024-03-20"))
    crash_after_publishing(SEEN_CITATIONS, start_query)
    start_query().awaitTermination()
    assert collect_sorted(warehouse.read(LIVE_MONTHLY_REPORT)) == [
        (1, 1, 2024, 2, 0, 1, 1, 100, 1, 100),
        (1, 1, 2024, 3, 1, 2, 1, 300, 1, 167),
    ]
    assert (
        february_folders
        and warehouse.table(LIVE_MONTHLY_REPORT).folders_of([202402])
        == february_folders
    )


def test_compacts_only_recent_batches_without_data_loss(spark, root, monkeypatch):
    monkeypatch.setattr(batches, "COMPACTION_SPANS", (2, 4))
    table = Table(spark, root, ORDER_LINES, create=True)
    folder_history = []
    for batch_no in range(8):
        for _ in range(2):
            commit_batch(
                table,
                records_to_df(spark, ORDER_LINES, make_order_line(batch_no)),
                batch_no,
            )
        folder_history.append(table.folders)
    assert (
        list(map(len, folder_history)) == [1, 2, 1, 2, 2, 3, 2, 3]
        and folder_history[-1][0] == folder_history[2][0]
    )
    assert collect_sorted(table.read(), "order_id") == [
        (batch_no,) for batch_no in range(8)
    ]


def test_order_monitor_accepts_arbitrarily_late_orders(
    spark, tmp_path, root, crash_after_publishing
):
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE)
    headers = FileStreamSource(create_monitor_session(spark), tmp_path, ORDER_HEADERS)
    future_dated_header = header(2, order_date="2026-01-02", recorded_at="2026-01-01")
    headers.deliver(header(1, recorded_at="2024-03-02 23:59"), future_dated_header)
    start_order_monitor(headers.stream, warehouse).awaitTermination()
    headers.deliver(
        header(3, recorded_at="2025-03-01"),
        header(4, territory_id=None),
        header(5, order_date=None),
    )
    crash_after_publishing(
        DAILY_ORDERS, lambda: start_order_monitor(headers.stream, warehouse)
    )

    query = start_order_monitor(headers.stream, warehouse, every="100 milliseconds")
    try:
        headers.deliver(header(6, recorded_at="2024-03-03"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(warehouse.read(DAILY_ORDERS)) == [
        (1, date(2024, 3, 1), 3, 2, 365),
        (1, date(2026, 1, 2), 1, 0, -1),
    ]
