"""Test that incremental updates lose no rows, match a full refresh with pruning, and write only changed data."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from starwright.plans import retail_basic, sales, sales_tables, shipments
from starwright.plans.incremental import update
from starwright.plans.runs import refresh
from starwright.plans.stars import ALL_STARS, pruning, read_fact
from starwright.session import run_concurrently
from starwright.sources.extracts import Sources
from starwright.sources.history import source_history
from starwright.sources.tables import ORDER_HEADERS, ORDER_LINES, PROCEEDINGS
from starwright.warehouse.namespace import Warehouse
from tests.building import (
    FIRST_LOAD,
    SECOND_LOAD,
    make_citations,
    deliver,
    header,
    make_inspectorate_tables,
    make_order_line,
    make_proceeding,
    make_shop_tables,
)
from tests.comparing import collect_sorted
from tests.test_stars import fact_rows, log_rows


def update_all(sources: Sources, root: str) -> list[list[int]]:
    """Incrementally update each star schema in a separate warehouse."""
    return run_concurrently(
        sources.spark,
        lambda star: update(star, sources, f"{root}/{star.name}", FIRST_LOAD),
        ALL_STARS,
    )


def assert_equal_facts(spark, updated_root: str, refreshed_root: str) -> None:
    for star in ALL_STARS:
        expected = fact_rows(spark, refreshed_root, star)
        assert (
            expected
            and fact_rows(spark, f"{updated_root}/{star.name}", star) == expected
        ), star.name


def table_files(root: str) -> set[Path]:
    return {path for path in Path(root).rglob("*") if "ETL_Status" not in path.parts}


def test_loads_late_rows_at_own_watermark_or_before_another_tables_watermark(
    spark, root, sources_of
):
    lines = [
        make_order_line(1, recorded_at="2025-01-01 10:00"),
        make_order_line(2, quantity=7, recorded_at="2025-01-01 10:06"),
    ]
    sources = sources_of(
        **make_shop_tables(
            order_headers=[header(1, recorded_at="2025-01-01 10:00")], order_lines=lines
        ),
        **make_inspectorate_tables(
            proceeding_violations=make_citations(1, 1) + make_citations(2, 1)
        ),
    )
    update_all(sources, root)
    later_dates = {"order_date": "2024-08-01", "ship_date": "2024-08-02"}
    deliver(
        sources, ORDER_HEADERS, header(2, **later_dates, recorded_at="2025-01-01 10:05")
    )
    deliver(
        sources,
        ORDER_LINES,
        make_order_line(1, quantity=20, recorded_at="2025-01-01 10:06"),
    )
    deliver(sources, PROCEEDINGS, make_proceeding(2, held_at="2024-08-01"))
    products_table = Warehouse(spark, f"{root}/sales", sales_tables.NAMESPACE).table(
        sales_tables.DIM_PRODUCTS
    )
    assert list(map(len, update_all(sources, root))) == [2, 2, 2, 2, 2]
    assert (
        products_table.neighbour(sales_tables.DIM_PRODUCTS).version
        == products_table.version
    )

    files_before = table_files(root)
    assert update_all(sources, root) == [[]] * 5
    assert table_files(root) == files_before
    refresh(ALL_STARS, sources, f"{root}-refreshed", FIRST_LOAD)
    assert_equal_facts(spark, root, f"{root}-refreshed")
    assert [row[3] for row in fact_rows(spark, f"{root}/sales", sales.STAR)] == [21, 7]


def test_updates_across_extracts_match_full_refreshes_with_pruning(
    spark, root, awkward_folder
):
    for sources, load_time in source_history(spark, awkward_folder):
        update_all(replace(sources, recorded_before=None), root)
        refresh(list(map(pruning, ALL_STARS)), sources, f"{root}-refreshed", load_time)
    assert_equal_facts(spark, root, f"{root}-refreshed")


def test_territory_change_rebuilds_all_ship_dates_for_customer(spark, root, sources_of):
    customer_versions = [
        {"customer_id": 1, "extract_no": extract_no, "territory_id": extract_no}
        for extract_no in (1, 2)
    ]
    headers = [
        header(1),
        header(2, ship_date="2023-05-05"),
        header(3, customer_id=2, ship_date="2024-03-05"),
    ]
    lines = [
        make_order_line(1, quantity=5),
        make_order_line(1, recorded_at="2025-07-01"),
        make_order_line(2),
        make_order_line(3),
    ]
    customers = [*customer_versions, {"customer_id": 2, "territory_id": 1}]
    folder = sources_of(
        **make_shop_tables(
            store_customers=customers, order_headers=headers, order_lines=lines
        )
    ).folder
    rebuilt_periods = [
        update(shipments.STAR, sources, root, load_time)
        for sources, load_time in source_history(spark, folder)
    ]
    assert rebuilt_periods[1] == [20230505, 20240304]
    stored_rows = collect_sorted(
        read_fact(spark, root, shipments.STAR),
        "date_key",
        "territory_id",
        "total_quantity",
    )
    assert stored_rows == [(20230505, 2, 1), (20240304, 2, 6), (20240305, 1, 1)]


def test_incremental_update_rewrites_only_affected_quarter_partitions(
    spark, root, sources_of
):
    late_recorded_at = "2025-06-01"
    headers = [
        header(1, order_date="2023-01-01"),
        header(2, order_date="2024-03-01"),
        header(3, order_date="2024-03-02"),
        header(4, order_date="2025-05-30", recorded_at=late_recorded_at),
        header(5, order_date=None, recorded_at=late_recorded_at),
    ]
    lines = [
        make_order_line(1),
        make_order_line(2),
        make_order_line(2, recorded_at=late_recorded_at),
        make_order_line(3),
        make_order_line(4),
    ]
    sources = sources_of(**make_shop_tables(order_headers=headers, order_lines=lines))
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE)

    initial_sources = replace(sources, recorded_before=FIRST_LOAD)
    assert update(sales.STAR, initial_sources, root, FIRST_LOAD) == [
        20230101,
        20240301,
        20240302,
    ]
    unaffected_paths = warehouse.table(sales_tables.FACT_SALES).folders_of([20231])
    assert update(sales.STAR, sources, root, SECOND_LOAD) == [20240301, 20250530]
    assert update(sales.STAR, sources, root, SECOND_LOAD) == []

    assert (
        unaffected_paths
        and warehouse.table(sales_tables.FACT_SALES).folders_of([20231])
        == unaffected_paths
    )
    assert collect_sorted(
        read_fact(spark, root, sales.STAR),
        "date_key",
        "total_quantity",
        "etl_load_time",
    ) == [
        (20230101, 1, FIRST_LOAD),
        (20240301, 2, FIRST_LOAD),
        (20240302, 1, FIRST_LOAD),
        (20250530, 1, SECOND_LOAD),
    ]
    assert [
        row[3] for row in log_rows(spark, root, sales.STAR) if row[1] == "Fact_Sales"
    ] == [3, 2, 0]


def test_late_arriving_line_rebuilds_entire_quarter_of_quarterly_fact(
    spark, root, sources_of
):
    headers = [
        header(1, order_date="2023-12-31"),
        header(2, order_date="2024-01-01"),
        header(3),
    ]
    lines = [
        make_order_line(1),
        make_order_line(2),
        make_order_line(3),
        make_order_line(3, quantity=10, recorded_at="2025-06-01"),
    ]
    sources = sources_of(**make_shop_tables(order_headers=headers, order_lines=lines))
    assert update(
        retail_basic.STAR,
        replace(sources, recorded_before=FIRST_LOAD),
        root,
        FIRST_LOAD,
    ) == [20234, 20241]
    assert update(retail_basic.STAR, sources, root, SECOND_LOAD) == [20241]
    assert fact_rows(spark, root, retail_basic.STAR) == [
        (1, 1, 2023, 4, 1),
        (1, 1, 2024, 1, 12),
    ]


def test_order_arriving_during_update_is_loaded_by_next_update(spark, root, sources_of):
    sources = sources_of(
        **make_shop_tables(order_lines=[make_order_line(1), make_order_line(2)])
    )
    deliver(sources, ORDER_HEADERS)

    def append_order(_written) -> None:
        deliver(
            sources,
            ORDER_HEADERS,
            header(2, order_date="2025-03-01", recorded_at="2025-03-01"),
        )

    date_load = replace(
        sales.DATE_LOAD,
        table=replace(sales_tables.DIM_DATE, before_publish=append_order),
    )
    star_with_hook = replace(
        sales.STAR, dimensions=(sales.PRODUCT_LOAD, sales.TERRITORY_LOAD, date_load)
    )
    update(star_with_hook, sources, root, FIRST_LOAD)
    update(sales.STAR, sources, root, SECOND_LOAD)
    assert [row[2] for row in fact_rows(spark, root, sales.STAR)] == [
        20240301,
        20250301,
    ]
