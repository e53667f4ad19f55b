"""Entry points that run each report against the current extract in a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.calendars import days_spanned
from starwright.operators.groups import skew_safe_semi_join
from starwright.operators.merge import union_by_name
from starwright.operators.spreading import JoinPartitioner
from starwright.plans import retail
from starwright.plans.inspections import employed_inspectors
from starwright.plans.sales import get_categorised_products, compute_daily_sales
from starwright.reports import customers, estimates, inspections, orders, sales
from starwright.session import new_scratch_path
from starwright.sources.extracts import read_table
from starwright.sources.history import current_sources, previous_sources
from starwright.sources.tables import (
    ORDER_HEADERS,
    ORDER_LINES,
    PRICE_LISTS,
    PROCEEDING_VIOLATIONS,
    PROCEEDINGS,
    PRODUCTS,
    STORE_CUSTOMERS,
    TERRITORIES,
)
from starwright.warehouse import writes
from starwright.warehouse.table import Table

JOIN_KEYS = (
    (ORDER_LINES, "product_id"),
    (ORDER_HEADERS, "customer_id"),
    (PROCEEDINGS, "polluter_id"),
    (PROCEEDING_VIOLATIONS, "violation_id"),
)


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales with subtotals at each level of the calendar and territory hierarchies."""
    sources = current_sources(spark, folder)
    return sales.rollup(compute_daily_sales(sources), sources.table(TERRITORIES))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, standard cost and margin by product category and quarter."""
    sources = current_sources(spark, folder)
    return sales.compute_category_margin(
        compute_daily_sales(sources), get_categorised_products(sources)
    )


def margin_at_historic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return margin by territory and quarter, using each product's cost as of the order date."""
    sources = current_sources(spark, folder)
    return sales.compute_margin_at_historic_cost(
        compute_daily_sales(sources), sources.table(PRICE_LISTS)
    )


def territory_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily, trailing and year-to-date sales for every territory, including days without sales."""
    sources = current_sources(spark, folder)
    days = days_spanned(sources.table(ORDER_HEADERS), "order_date")
    return sales.compute_year_to_date_sales(
        compute_daily_sales(sources), sources.table(TERRITORIES), days
    )


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products for each territory and quarter."""
    sources = current_sources(spark, folder)
    return sales.rank_best_sellers(
        compute_daily_sales(sources), sources.table(PRODUCTS)
    )


def product_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return sales.assign_abc_classes(compute_daily_sales(current_sources(spark, folder)))


def sales_vs_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ordered and shipped quantities by territory and quarter."""
    return orders.compare_ordered_and_shipped(current_sources(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders placed but not yet shipped in each territory at the end of each day."""
    sources = current_sources(spark, folder)
    return orders.compute_daily_backlog(
        sources.table(ORDER_HEADERS), sources.table(TERRITORIES)
    )


def ship_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipping lead times in days by ship method and quarter."""
    sources = current_sources(spark, folder)
    return orders.compute_lead_times(
        sources.table(ORDER_HEADERS), sources.code_list("ship_method")
    )


def brand_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retail measures by brand, category and quarter, where distinct customer and product counts vary."""
    sources = current_sources(spark, folder)
    valid_orders = skew_safe_semi_join(
        retail.get_orders_with_quarter(sources),
        sources.table(STORE_CUSTOMERS),
        ["customer_id"],
    )
    lines = sources.table(ORDER_LINES).select(
        "order_id", "product_id", "quantity", "list_price", "discount"
    )
    partitioner = JoinPartitioner(lines)
    return orders.aggregate_by_brand_and_quarter(
        partitioner.join(lines, valid_orders, ["order_id"]),
        retail.product_rows(sources),
        partitioner,
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that frequently appear in the same order."""
    return orders.find_frequent_product_pairs(read_table(spark, folder, ORDER_LINES))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer retention for cohorts defined by first-order quarter."""
    sources = current_sources(spark, folder)
    return customers.compute_cohort_retention(
        sources.table(ORDER_HEADERS), sources.customers([])
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or phone numbers."""
    return customers.resolve_customer_identities(
        current_sources(spark, folder).customers(["email", "phone"])
    )


def insp_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six inspection measures by polluter, inspector and month."""
    sources = current_sources(spark, folder)
    return inspections.build_monthly_report(
        inspections.build_monthly_citations(sources, sources.table(PROCEEDINGS))
    )


def fines_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the change in each polluter's monthly fines between the previous and current extracts by cause."""
    return inspections.compute_restated_fines(
        previous_sources(spark, folder), current_sources(spark, folder)
    )


def agg_two_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean violation count and fine per proceeding by polluter, inspector and day."""
    sources = current_sources(spark, folder)
    proceedings = inspections.filter_valid_proceedings(
        sources, sources.table(PROCEEDINGS)
    )
    return inspections.compute_proceeding_means(
        proceedings, inspections.aggregate_proceeding_fines(sources)
    )


def inspector_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inspector's yearly workload and hit rate."""
    sources = current_sources(spark, folder)
    fines = inspections.aggregate_proceeding_fines(sources)
    return inspections.compute_inspector_workload(
        sources.table(PROCEEDINGS), fines, employed_inspectors(sources)
    )


def repeat_offences(spark: SparkSession, folder: str) -> DataFrame:
    """Find polluters cited again for the same violation within a year."""
    sources = current_sources(spark, folder)
    return inspections.find_repeat_offences(
        sources.table(PROCEEDINGS), sources.table(PROCEEDING_VIOLATIONS)
    )


def violation_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of violations that are frequently cited in the same proceeding."""
    return inspections.find_frequent_violation_sets(
        read_table(spark, folder, PROCEEDING_VIOLATIONS)
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers per territory by month, year and all time, using only stored monthly sketches."""
    table = Table(
        spark,
        new_scratch_path(spark, "sketches"),
        estimates.BUYER_SKETCHES,
        create=True,
    )
    writes.replace(
        table,
        estimates.build_monthly_buyer_sketches(
            read_table(spark, folder, ORDER_HEADERS)
        ),
    )
    return estimates.estimate_buyers_by_period(table.read())


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by territory and year."""
    order_values = orders.compute_order_values(read_table(spark, folder, ORDER_LINES))
    return estimates.estimate_order_value_quantiles(
        read_table(spark, folder, ORDER_HEADERS), order_values
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot product, customer, polluter and violation keys in the transaction tables."""
    return union_by_name(
        estimates.find_hot_keys(read_table(spark, folder, spec), column)
        for spec, column in JOIN_KEYS
    )
