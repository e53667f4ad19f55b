"""Test the five star schemas against hand-calculated results."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from starwright.plans import (
    catalogue,
    inspections,
    retail,
    retail_basic,
    sales,
    sales_tables,
    shipments,
)
from starwright.plans.export import EXPORT_VIEW, export_sales
from starwright.plans.runs import LoadRun, StarSchema, refresh
from starwright.plans.stars import (
    ALL_STARS,
    compute_control_totals,
    read_fact,
    refresh_and_prune,
)
from starwright.schema import Field
from starwright.sources.extracts import SourceSchemaError, table_path
from starwright.sources.tables import ORDER_LINES, TERRITORIES
from starwright.warehouse.namespace import Warehouse
from starwright.warehouse.table import Table
from starwright.warehouse.writes import LoadValidationError
from tests.building import (
    FIRST_LOAD,
    SECOND_LOAD,
    make_citations,
    header,
    make_inspectorate_tables,
    make_order_line,
    make_proceeding,
    product,
    make_shop_tables,
    write_table,
)
from tests.comparing import collect_sorted


def fact_rows(spark, root: str, star: StarSchema) -> list[tuple]:
    return collect_sorted(read_fact(spark, root, star).drop("etl_load_time"))


def log_rows(spark, root: str, star: StarSchema) -> list[tuple]:
    return collect_sorted(
        Warehouse(spark, root, star.namespace).log.read(),
        "run_no",
        "table_name",
        "status",
        "rows_affected",
    )


def test_refresh_loads_all_warehouses_and_is_idempotent(spark, root, sources_of):
    sources = sources_of(
        **make_shop_tables(
            order_lines=[make_order_line(1, quantity=2, list_price="3", line_total="5")]
        ),
        **make_inspectorate_tables(),
    )
    for load_time in (FIRST_LOAD, SECOND_LOAD):
        counts = refresh(ALL_STARS, sources, root, load_time)
        assert collect_sorted(compute_control_totals(spark, root)) == [
            ("inspections", 1, 100),
            ("retail", 1, 6),
            ("retail_basic", 1, 2),
            ("sales", 1, 5),
            ("shipments", 1, 5),
        ]
    assert counts["retail_basic"] == {
        "Dim_Product": 0,
        "Dim_Customer": 0,
        "Dim_Date": 0,
        "Fact_Sales": 1,
    }
    assert {
        folder.name: len(list(folder.iterdir())) for folder in Path(root).iterdir()
    } == {
        "sales": 9,
        "retail_basic": 4,
        "retail": 5,
        "inspections": 5,
    }
    shared_log = [
        (run_no, table) for run_no, table, *_ in log_rows(spark, root, sales.STAR)
    ]
    assert shared_log == sorted(
        (run_no, spec.name)
        for run_no in (1, 2)
        for spec in sales_tables.NAMESPACE.tables
    )


def test_invalid_source_schemas_are_rejected_before_any_write(root, sources_of):
    sources = sources_of(**make_shop_tables())
    fields = tuple(
        Field("quantity", "double") if f.name == "quantity" else f
        for f in ORDER_LINES.fields[:-1]
    )
    write_table(
        table_path(sources.folder, ORDER_LINES), replace(ORDER_LINES, fields=fields), []
    )
    Path(table_path(sources.folder, TERRITORIES)).unlink()
    error_pattern = (
        "quantity should be int but is double.*recorded_at.*territories is missing"
    )
    with pytest.raises(SourceSchemaError, match=error_pattern):
        refresh([sales.STAR], sources, root, FIRST_LOAD)
    assert not Path(root).exists()


def test_sales_and_shipments_use_different_territories_and_sum_before_rounding(
    spark, root, sources_of
):
    lines = [
        make_order_line(1, line_total="10.000040"),
        make_order_line(1, line_total="20.000040"),
    ]
    customer = {"customer_id": 1, "territory_id": 2}
    sources = sources_of(
        **make_shop_tables(order_lines=lines, store_customers=[customer, customer])
    )
    refresh([sales.STAR, shipments.STAR], sources, root, FIRST_LOAD)
    assert fact_rows(spark, root, sales.STAR) == [
        (1, 1, 20240301, 2, Decimal("30.0001"))
    ]
    assert fact_rows(spark, root, shipments.STAR) == [
        (2, 1, 1, 20240304, 2, Decimal("30.0001"))
    ]


def test_new_sales_load_for_uncategorised_but_not_delisted_products(
    spark, root, sources_of
):
    products = [
        product(1, extract_no=1),
        product(1, extract_no=2, subcategory_id=None),
        product(2, extract_no=1),
    ]
    lines = [
        make_order_line(1, product_id, recorded_at=day)
        for product_id in (1, 2)
        for day in ("2025-01-01", "2025-06-01")
    ]
    sources = sources_of(**make_shop_tables(products=products, order_lines=lines))
    refresh(
        [sales.STAR],
        replace(sources, extract_no=1, recorded_before=FIRST_LOAD),
        root,
        FIRST_LOAD,
    )
    refresh([sales.STAR], sources, root, SECOND_LOAD)
    assert fact_rows(spark, root, sales.STAR) == [
        (1, 1, 20240301, 2, 2),
        (1, 2, 20240301, 1, 1),
    ]


def test_customer_territory_change_double_counts_shipments_until_pruned(
    spark, root, sources_of
):
    customer_versions = [
        {"customer_id": 1, "extract_no": version, "territory_id": version}
        for version in (1, 2)
    ]
    sources = sources_of(**make_shop_tables(store_customers=customer_versions))
    stale_row, current_row = ((territory, 1, 1, 20240304, 1, 1) for territory in (1, 2))
    refresh([shipments.STAR], replace(sources, extract_no=1), root, FIRST_LOAD)
    refresh([shipments.STAR], sources, root, SECOND_LOAD)
    assert fact_rows(spark, root, shipments.STAR) == [stale_row, current_row]
    assert collect_sorted(
        refresh_and_prune(shipments.STAR, sources, root, SECOND_LOAD)
    ) == [(*stale_row, FIRST_LOAD)]
    assert fact_rows(spark, root, shipments.STAR) == [current_row]


def test_ship_date_row_count_is_null_without_shipments(spark, root, sources_of):
    counts = refresh(
        [shipments.STAR],
        sources_of(**make_shop_tables(order_headers=[header(1, ship_date=None)])),
        root,
        FIRST_LOAD,
    )
    assert (counts["sales"]["Dim_ShipDate"], counts["sales"]["Fact_Shipments"]) == (
        None,
        0,
    )


def test_retail_measures(spark, root, sources_of):
    lines = [
        make_order_line(1, quantity=2, list_price="10", discount="0.10"),
        make_order_line(2, quantity=1, list_price="11", discount="0.01"),
        *[make_order_line(1, 2, list_price="3", discount=None)] * 2,
        make_order_line(1, 3, quantity=-1, list_price="2.99"),
        make_order_line(1, 4),
    ]
    products = [product(1), product(2), product(3), product(4, brand_id=77)]
    sources = sources_of(
        **make_shop_tables(
            order_headers=[header(1), header(2)], order_lines=lines, products=products
        )
    )
    refresh([retail.STAR, retail_basic.STAR], sources, root, FIRST_LOAD)
    assert fact_rows(spark, root, retail.STAR) == [
        (1, 1, 2024, 1, 2, 28, 1, 1, 11),
        (2, 1, 2024, 1, 1, None, 1, 1, 3),
        (3, 1, 2024, 1, 1, -2, 1, 1, 3),
    ]
    basic_fact_df = read_fact(spark, root, retail_basic.STAR, attributes=["brand_id"])
    quantities = collect_sorted(
        basic_fact_df, "product_id", "brand_id", "total_quantity"
    )
    assert quantities == [(1, 1, 3), (2, 1, 2), (3, 1, -1), (4, None, 1)]


@pytest.mark.parametrize(("plan", "undated"), [(retail_basic, 4), (retail, None)])
def test_null_order_dates_insert_a_quarter_row_on_every_run(
    spark, root, sources_of, plan, undated
):
    sources = sources_of(
        order_headers=[
            header(1),
            header(2, order_date=None),
            header(3, order_date=None),
        ]
    )
    warehouse = Warehouse(spark, root, plan.NAMESPACE)
    for load_time in (FIRST_LOAD, SECOND_LOAD):
        LoadRun(warehouse, sources, load_time).load(plan.QUARTER_LOAD)
    assert collect_sorted(warehouse.read(plan.DIM_QUARTER)) == [
        (1, undated, None),
        (2, 1, 2024),
        (3, undated, None),
    ]


def test_inspection_averages_are_weighted_by_citation_count(spark, root, sources_of):
    fine_amounts = enumerate(("100", "200", "300.50", "400", None), start=1)
    sources = sources_of(
        **make_inspectorate_tables(
            violations=[
                {"violation_id": violation_id, "amount": amount}
                for violation_id, amount in fine_amounts
            ],
            proceedings=[
                make_proceeding(1, report_id=7),
                make_proceeding(2),
                make_proceeding(3, report_id=8),
                make_proceeding(4, held_at="2024-03-02"),
                make_proceeding(5, held_at="2024-03-03"),
                make_proceeding(6, held_at="2024-03-03"),
            ],
            proceeding_violations=(
                make_citations(1, 1, 2, 3, 4)
                + make_citations(2, 1, None, 99)
                + make_citations(4, 5, 5)
                + make_citations(5, 5)
                + make_citations(6, 2)
            ),
        )
    )
    refresh([inspections.STAR], sources, root, FIRST_LOAD)
    assert fact_rows(spark, root, inspections.STAR) == [
        (1, 1, 20240301, 1, 2, 4, 1101, 3, 820),
        (1, 1, 20240302, 0, 1, 1, None, 2, None),
        (1, 1, 20240303, 0, 2, 2, 200, 1, 200),
    ]
    assert [status for *_, status, _ in log_rows(spark, root, inspections.STAR)] == [
        "Completed"
    ] * 4


def test_stale_date_dimension_drops_sales_but_fails_inspections(
    spark, root, sources_of
):
    refresh(
        [sales.STAR, inspections.STAR],
        sources_of(**make_shop_tables(), **make_inspectorate_tables()),
        root,
        FIRST_LOAD,
    )
    updated_sources = sources_of(
        **make_shop_tables(order_headers=[header(1, order_date="2024-05-05")]),
        **make_inspectorate_tables(
            proceedings=[make_proceeding(1, held_at="2024-05-05")]
        ),
    )
    assert (
        sales.load_fact(
            Warehouse(spark, root, sales.STAR.namespace), updated_sources, SECOND_LOAD
        )
        == 0
    )
    with pytest.raises(LoadValidationError, match="unknown key in skey_date"):
        LoadRun(
            Warehouse(spark, root, inspections.NAMESPACE), updated_sources, SECOND_LOAD
        ).load(inspections.FACT_LOAD)
    assert [row[2] for row in fact_rows(spark, root, inspections.STAR)] == [20240301]
    assert log_rows(spark, root, inspections.STAR)[-1] == (
        2,
        "Fact_Report",
        "Failed",
        None,
    )


def test_failed_dimension_blocks_only_its_dependent_fact(spark, root, sources_of):
    sources = sources_of(
        **make_shop_tables(products=[product(1, product_name=None)]),
        **make_inspectorate_tables(),
    )
    with pytest.raises(LoadValidationError, match="Dim_Products"):
        refresh([sales.STAR, inspections.STAR], sources, root, FIRST_LOAD)
    assert log_rows(spark, root, sales.STAR) == [
        (1, "Dim_Date", "Completed", 1),
        (1, "Dim_Products", "Failed", None),
        (1, "Dim_SalesTerritory", "Completed", 2),
    ]
    assert len(fact_rows(spark, root, inspections.STAR)) == 1


def test_refresh_can_be_rerun_after_crash_before_publish(
    spark, root, sources_of, monkeypatch
):
    sources = sources_of(**make_shop_tables())
    original_publish = Table.publish

    def crash_on_fact_publish(table, folders, notes=None):
        if table.spec == sales_tables.FACT_SALES and folders:
            raise SystemExit
        original_publish(table, folders, notes)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, "publish", crash_on_fact_publish)
        refresh([sales.STAR], sources, root, FIRST_LOAD)
    assert fact_rows(spark, root, sales.STAR) == []

    refresh([sales.STAR], sources, root, SECOND_LOAD)
    assert fact_rows(spark, root, sales.STAR) == [(1, 1, 20240301, 1, 1)]
    territories_df = Warehouse(spark, root, sales.STAR.namespace).read(
        sales_tables.DIM_TERRITORY
    )
    territory_rows = collect_sorted(
        territories_df, "skey_territory", "territory_id", "etl_load_time"
    )
    assert territory_rows == [(1, 1, FIRST_LOAD), (2, 2, FIRST_LOAD)]
    fact_loads = [
        row for row in log_rows(spark, root, sales.STAR) if row[1] == "Fact_Sales"
    ]
    assert fact_loads == [
        (1, "Fact_Sales", "Running", None),
        (2, "Fact_Sales", "Completed", 1),
    ]


def test_calendar_seed_is_not_logged(spark, root, sources_of):
    warehouse = Warehouse(spark, root, sales_tables.NAMESPACE).create()
    assert (
        sales.seed_calendar(warehouse, sources_of(**make_shop_tables()), FIRST_LOAD)
        == 1
    )
    assert collect_sorted(warehouse.log.read()) == []


def test_late_arriving_product_keeps_placeholder_surrogate_key(spark, root, sources_of):
    products = [
        product(5, extract_no=1, product_name="Old"),
        product(3, extract_no=2, product_name="New"),
    ]
    sources = sources_of(
        products=products,
        order_lines=[
            make_order_line(1, 3),
            make_order_line(1, 5),
            make_order_line(1, 9),
        ],
    )
    warehouse = Warehouse(spark, root, catalogue.NAMESPACE)
    for extract_no in (1, 2, 2):
        LoadRun(warehouse, replace(sources, extract_no=extract_no), FIRST_LOAD).load(
            catalogue.SOLD_PRODUCT_LOAD
        )
    assert collect_sorted(
        warehouse.read(catalogue.DIM_SOLD_PRODUCT).drop("etl_load_time")
    ) == [
        (1, 3, "New", "resolved"),
        (2, 5, "Old", "listed"),
        (3, 9, None, "placeholder"),
    ]


def test_price_history_rejects_older_extract(spark, root, sources_of):
    warehouse = Warehouse(spark, root, catalogue.NAMESPACE)
    sources = sources_of(**make_shop_tables())
    assert (
        LoadRun(warehouse, sources, SECOND_LOAD).load(catalogue.PRICE_HISTORY_LOAD) == 1
    )
    assert (
        LoadRun(warehouse, sources, SECOND_LOAD).load(catalogue.PRICE_HISTORY_LOAD) == 0
    )
    with pytest.raises(ValueError, match="too old"):
        LoadRun(warehouse, sources, FIRST_LOAD).load(catalogue.PRICE_HISTORY_LOAD)


def test_export_partitions_by_year_and_overwrites_previous_export(
    spark, root, sources_of
):
    def export(*years: int) -> Table:
        headers = [header(year, order_date=datetime(year, 7, 1)) for year in years]
        sources = sources_of(
            **make_shop_tables(
                order_headers=headers,
                order_lines=[make_order_line(year) for year in years],
            )
        )
        return export_sales(sources, root)

    for years in ((), (2022, 2023), (2023, 2024)):
        table = export(*years)
        assert [Path(folder).name for folder in table.folders] == [
            f"year={year}" for year in years
        ]
        for exported_df in (table.read(), spark.table(EXPORT_VIEW)):
            assert dict(exported_df.dtypes) == table.spec.types
            assert collect_sorted(exported_df, "year", "quarter", "total_quantity") == [
                (year, 3, 1) for year in years
            ]
