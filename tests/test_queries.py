"""Compare every built-in query that has a SQL equivalent against DuckDB on the same tables."""

from __future__ import annotations

import itertools
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest

from starwright.plans import queries as plan_queries
from starwright.plans import sql as plan_sql
from starwright.quality import queries as quality_queries
from starwright.quality import sql as quality_sql
from starwright.recipes import joins, maintenance, rows, totals, values
from starwright.recipes import sql as recipe_sql
from starwright.reports import queries as report_queries
from starwright.reports import sql as report_sql
from tests.building import header, make_order_line, product, make_shop_tables
from tests.comparing import assert_matches_sql, collect_sorted, sql_rows

EXPECTED = {
    plan_queries.refresh_sales: plan_sql.REFRESHED_SALES,
    plan_queries.refresh_shipments: plan_sql.REFRESHED_SHIPMENTS,
    plan_queries.refresh_retail_basic: plan_sql.REFRESHED_QUANTITIES,
    plan_queries.refresh_retail: plan_sql.REFRESHED_RETAIL,
    plan_queries.refresh_inspections: plan_sql.REFRESHED_INSPECTIONS,
    plan_queries.refresh_all_warehouses: plan_sql.CONTROL_TOTALS,
    plan_queries.refresh_restart: plan_sql.RESTART_OUTCOMES,
    plan_queries.sales_warehouse_setup: plan_sql.SEEDED_CALENDAR,
    plan_queries.sales_dim_date_seed: plan_sql.ORDER_CALENDAR,
    plan_queries.sales_dim_product: plan_sql.SALES_PRODUCTS,
    plan_queries.sales_dim_territory: plan_sql.SALES_TERRITORIES,
    plan_queries.sales_dim_date: plan_sql.ORDER_CALENDAR,
    plan_queries.sales_fact: plan_sql.DAILY_SALES,
    plan_queries.sales_fact_stale_dimensions: plan_sql.SALES_WITH_STALE_DIMENSIONS,
    plan_queries.sales_fact_incremental: plan_sql.SALES_WITH_REBUILT_DAYS,
    plan_queries.sales_star_export: plan_sql.WIDE_SALES,
    plan_queries.ship_dim_method: plan_sql.SHIP_METHODS,
    plan_queries.ship_dim_model: plan_sql.PRODUCT_MODELS,
    plan_queries.ship_dim_date: plan_sql.SHIP_CALENDAR,
    plan_queries.ship_fact: plan_sql.DAILY_SHIPMENTS,
    plan_queries.ship_fact_incremental: plan_sql.DAILY_SHIPMENTS,
    plan_queries.ship_fact_prune: plan_sql.STALE_SHIPMENTS,
    plan_queries.basic_dim_customer: plan_sql.BASIC_CUSTOMERS,
    plan_queries.basic_customer_sync: plan_sql.SYNCED_CUSTOMERS,
    plan_queries.basic_dim_product: plan_sql.BASIC_PRODUCTS,
    plan_queries.basic_dim_quarter: plan_sql.BASIC_QUARTERS,
    plan_queries.basic_fact: plan_sql.QUARTERLY_QUANTITIES,
    plan_queries.retail_dim_product: plan_sql.RETAIL_PRODUCTS,
    plan_queries.retail_dim_customer: plan_sql.RETAIL_CUSTOMERS,
    plan_queries.retail_dim_quarter: plan_sql.RETAIL_QUARTERS,
    plan_queries.retail_fact: plan_sql.QUARTERLY_RETAIL,
    plan_queries.retail_fact_incremental: plan_sql.QUARTERLY_RETAIL,
    plan_queries.insp_dim_polluter: plan_sql.POLLUTERS,
    plan_queries.insp_dim_inspector: plan_sql.INSPECTORS,
    plan_queries.insp_dim_date: plan_sql.PROCEEDING_CALENDAR,
    plan_queries.insp_fact: plan_sql.DAILY_INSPECTIONS,
    plan_queries.insp_fact_incremental: plan_sql.DAILY_INSPECTIONS,
    plan_queries.erase_departed_customers: plan_sql.CUSTOMERS_AFTER_ERASURE,
    plan_queries.load_all_or_nothing: plan_sql.POLLUTERS_WITHIN_LIMITS,
    plan_queries.late_arriving_products: plan_sql.LISTED_AND_PLACEHOLDER_PRODUCTS,
    plan_queries.product_price_history: plan_sql.PRICE_VERSIONS,
    report_queries.insp_monthly_report: report_sql.MONTHLY_INSPECTIONS,
    report_queries.agg_two_level: report_sql.PROCEEDING_MEANS,
    report_queries.inspector_workload: report_sql.INSPECTOR_WORKLOADS,
    report_queries.fines_restatement: report_sql.RESTATED_FINES,
    report_queries.repeat_offences: report_sql.REPEAT_OFFENCES,
    report_queries.violation_patterns: report_sql.FREQUENT_VIOLATION_SETS,
    report_queries.sales_rollup: report_sql.SALES_SUBTOTALS,
    report_queries.category_margin: report_sql.CATEGORY_MARGINS,
    report_queries.margin_at_historic_cost: report_sql.HISTORIC_MARGINS,
    report_queries.territory_year_to_date: report_sql.SALES_TO_DATE,
    report_queries.top_products: report_sql.BEST_SELLERS,
    report_queries.product_abc: report_sql.ABC_CLASSES,
    report_queries.sales_vs_shipments: report_sql.ORDERED_VS_SHIPPED,
    report_queries.open_order_backlog: report_sql.OPEN_ORDERS,
    report_queries.ship_lead_times: report_sql.LEAD_TIMES,
    report_queries.brand_quarter_report: report_sql.BRAND_QUARTERS,
    report_queries.products_bought_together: report_sql.PRODUCT_PAIRS,
    report_queries.customer_cohorts: report_sql.COHORT_RETENTION,
    report_queries.customer_identity_groups: report_sql.IDENTITY_GROUPS,
    quality_queries.check_not_null: quality_sql.NULL_COUNTS,
    quality_queries.check_primary_key: quality_sql.KEY_VIOLATIONS,
    quality_queries.check_foreign_key: quality_sql.ORPHANED_IDS,
    quality_queries.check_domain: quality_sql.INVALID_SPECIALTIES,
    quality_queries.check_fits_type: quality_sql.LENGTH_VIOLATIONS,
    quality_queries.constraints_on_write: quality_sql.GUARDED_BATCHES,
    quality_queries.check_fits_range: quality_sql.OUT_OF_RANGE_NUMBERS,
    quality_queries.merge_preview: quality_sql.UPSERT_COUNTS,
    quality_queries.customer_change_audit: quality_sql.CUSTOMER_CHANGES,
    quality_queries.sales_reconciliation: quality_sql.LINE_OUTCOMES,
    maintenance.create_tables: recipe_sql.STAGED_ROW_COUNTS,
    maintenance.insert_select: recipe_sql.PRODUCT_ARCHIVE,
    maintenance.insert_values: recipe_sql.EMPLOYEES_WITH_UNKNOWN,
    maintenance.upsert_dimension: recipe_sql.UPSERTED_EMPLOYEES,
    maintenance.upsert_fact: recipe_sql.MERGED_SHIPMENTS,
    maintenance.insert_missing: recipe_sql.FIRST_SEEN_EMPLOYEES,
    maintenance.update_changed: recipe_sql.SYNCED_IGNORING_NULLS,
    maintenance.update_changed_null_safe: recipe_sql.SYNCED_INCLUDING_NULLS,
    maintenance.update_where: recipe_sql.CORRECTED_CUSTOMERS,
    maintenance.surrogate_keys: recipe_sql.CUSTOMER_KEYS,
    maintenance.load_time_default: recipe_sql.EMPLOYEES_BY_LOAD_TIME,
    maintenance.rows_affected: recipe_sql.EMPLOYEE_UPSERT_COUNTS,
    rows.scan_table: recipe_sql.ALL_LINES,
    rows.sort_rows: recipe_sql.ORDERS_BY_SHIP_DATE,
    rows.project_rename: recipe_sql.RENAMED_POLLUTERS,
    rows.project_star: recipe_sql.EARLY_LINES,
    rows.cte_chain: recipe_sql.TERRITORY_BUYERS,
    rows.filter_equals: recipe_sql.SAME_DAY_ORDERS,
    rows.filter_null: recipe_sql.UNSHIPPED_ORDERS,
    rows.filter_changed: recipe_sql.CHANGED_CUSTOMERS,
    rows.filter_like: recipe_sql.NAME_MATCHES,
    rows.filter_in: recipe_sql.QUALIFIED_INSPECTORS,
    rows.filter_upper_bound: recipe_sql.NEVER_OPEN_ORDERS,
    rows.case_when: recipe_sql.LINE_TYPES,
    joins.join_header_detail: recipe_sql.LINES_WITH_HEADERS,
    joins.join_snowflake: recipe_sql.CATEGORY_PATHS,
    joins.join_left_lookup: recipe_sql.LABELLED_PRODUCTS,
    joins.join_anti: recipe_sql.NEW_CUSTOMERS,
    joins.join_not_exists: recipe_sql.DAYS_WITHOUT_ORDERS,
    joins.join_composite: recipe_sql.CUSTOMER_TERRITORIES,
    joins.join_surrogate_lookup: recipe_sql.KEYED_LINES,
    joins.join_date_key: recipe_sql.ORDERS_WITH_CALENDAR,
    joins.join_exists: recipe_sql.ORDERS_OF_CUSTOMERS,
    joins.join_bridge: recipe_sql.CITED_VIOLATIONS,
    joins.join_subtype: recipe_sql.EMPLOYED_INSPECTORS,
    joins.join_aggregate_back: recipe_sql.CITATIONS_WITH_TOTALS,
    totals.agg_sum: recipe_sql.PRODUCT_TOTALS,
    totals.agg_net_revenue: recipe_sql.PRODUCT_NET_REVENUES,
    totals.agg_count: recipe_sql.CITATION_COUNTS,
    totals.agg_count_distinct: recipe_sql.POLLUTER_COUNTS,
    totals.agg_avg_decimal: recipe_sql.AVERAGE_PRICES,
    totals.agg_avg_integer: recipe_sql.AVERAGE_QUANTITIES,
    totals.agg_date_bounds: recipe_sql.ORDER_DATE_BOUNDS,
    totals.calendar_daily: recipe_sql.ARRIVAL_CALENDAR,
    totals.distinct_rows: recipe_sql.ORDER_QUARTERS,
    values.udf_quarter: recipe_sql.WAREHOUSE_QUARTERS,
    values.fn_date_key: recipe_sql.ORDER_DATE_KEYS,
    values.fn_quarter: recipe_sql.ORDERS_BY_QUARTER,
    values.fn_year: recipe_sql.ORDERS_BY_YEAR,
    values.fn_month: recipe_sql.PROCEEDINGS_BY_MONTH,
    values.fn_date_add: recipe_sql.NEXT_DAY_SHIPMENTS,
    values.fn_now: recipe_sql.FUTURE_DATED_ORDERS,
    values.fn_concat: recipe_sql.FULL_NAMES,
    values.fn_null_default: recipe_sql.IMPUTED_DISCOUNTS,
    values.fn_arithmetic: recipe_sql.BILLED_EXCESSES,
    values.cast_to_date: recipe_sql.PROCEEDING_DAYS,
    values.cast_to_target: recipe_sql.CONVERTED_LINES,
}

# The queries with the most joins and arithmetic also run on edge-case and empty tables.
COMPLEX_QUERIES = [
    plan_queries.refresh_all_warehouses,
    plan_queries.ship_fact_incremental,
    plan_queries.erase_departed_customers,
    *(
        query
        for query in EXPECTED
        if query.__module__ in (report_queries.__name__, quality_queries.__name__)
    ),
]
CASES = [
    *itertools.product(EXPECTED, ["small"]),
    *itertools.product(COMPLEX_QUERIES, ["awkward", "empty"]),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_folder, awkward_folder, empty_folder):
    """Run the selected comparisons concurrently, since each leaves most cores idle on tables this small."""
    folders = {"small": small_folder, "awkward": awkward_folder, "empty": empty_folder}

    def compare(query, tables: str) -> None:
        assert_matches_sql(
            query(spark, folders[tables]), folders[tables], EXPECTED[query]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


def test_run_log_records_source_row_counts_and_load_order(spark, awkward_folder):
    log_df = plan_queries.run_log(spark, awkward_folder)
    assert_matches_sql(
        log_df.drop("start_time", "end_time"),
        awkward_folder,
        plan_sql.SHIPMENT_LOAD_COUNTS,
    )
    loads = log_df.collect()
    fact_start_times = {
        load.run_no: load.start_time
        for load in loads
        if load.table_name == "Fact_Shipments"
    }
    assert all(load.start_time <= load.end_time for load in loads)
    assert all(
        load.end_time <= fact_start_times[load.run_no]
        for load in loads
        if load.table_name.startswith("Dim_")
    )


def test_preview_returns_ten_source_rows(spark, awkward_folder):
    preview = Counter(collect_sorted(rows.limit_rows(spark, awkward_folder)))
    assert preview.total() == 10 and preview <= Counter(
        sql_rows(awkward_folder, recipe_sql.ALL_LINES)
    )


def test_same_day_filter_compares_dates_and_excludes_nulls(spark, sources_of):
    same_day = {
        "order_date": "2024-03-01 00:00",
        "ship_date": "2024-03-01 23:59:59",
        "recorded_at": "2024-03-01 12:00",
    }
    overrides = [
        {},
        *({column: "2024-03-02"} for column in same_day),
        {"ship_date": None},
        {"order_date": None},
    ]
    sources = sources_of(
        order_headers=[
            header(order_id, **same_day | override)
            for order_id, override in enumerate(overrides)
        ]
    )
    assert collect_sorted(rows.filter_equals(spark, sources.folder), "order_id") == [
        (0,)
    ]


def test_future_dated_order_check_uses_utc(spark, sources_of):
    now = datetime.now(timezone.utc)
    timestamps = [
        now.replace(tzinfo=None) + timedelta(minutes=minutes)
        for minutes in (-30, 0, 30)
    ]
    folder = sources_of(
        order_headers=[
            header(order_id, recorded_at=ts) for order_id, ts in enumerate(timestamps)
        ]
    ).folder
    assert collect_sorted(values.fn_now(spark, folder)) == [(3, 1)]
    assert collect_sorted(
        values.fn_now(
            spark, folder, lambda: now.astimezone(timezone(timedelta(hours=-9)))
        )
    ) == [(3, 1)]
    assert collect_sorted(
        values.fn_now(spark, folder, lambda: now - timedelta(microseconds=1))
    ) == [(3, 2)]


def test_sales_before_first_price_list_use_earliest_cost_and_are_reported_separately(
    spark, sources_of
):
    headers = [header(month, order_date=f"2024-0{month}-01") for month in (1, 2, 3)]
    lines = [
        make_order_line(1, line_total="100"),
        make_order_line(2, line_total="200"),
        make_order_line(3, line_total="400"),
        make_order_line(3, 2),
    ]
    price_lists = [
        {"product_id": 1, "taken_at": f"2024-0{month}-01", "standard_cost": 10 * month}
        for month in (2, 3, 4)
    ]
    tables = make_shop_tables(
        order_headers=headers,
        order_lines=lines,
        products=[product(1), product(2)],
        price_lists=price_lists,
    )
    margins_df = report_queries.margin_at_historic_cost(
        spark, sources_of(**tables).folder
    )
    assert collect_sorted(
        margins_df, "revenue", "costed_revenue", "backdated_revenue", "margin"
    ) == [(701, 600, 100, 630)]
