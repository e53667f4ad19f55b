"""Test that large tables are distributed evenly across tasks without changing the results."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starwright.operators import spreading
from starwright.operators.checks import find_orphan_keys
from starwright.operators.merge import delete_by_key
from starwright.plans import queries as plan_queries
from starwright.plans import retail, retail_basic, sales, shipments
from starwright.plans import sql as plan_sql
from starwright.plans.incremental import update
from starwright.plans.runs import LoadRun, StarSchema, refresh
from starwright.plans.stars import read_fact
from starwright.quality.reconciliation import (
    QUARANTINED_LINES,
    classify_order_lines,
    reconcile_sales,
)
from starwright.quality.sql import LINE_OUTCOMES
from starwright.recipes.joins import join_surrogate_lookup
from starwright.recipes.sql import KEYED_LINES
from starwright.reports import queries as report_queries
from starwright.reports import sql as report_sql
from starwright.schema import ID, LOAD_TIME, DimensionReference, TableSpec, required
from starwright.sources.extracts import Sources
from starwright.sources.history import current_sources, source_history
from starwright.warehouse import writes
from starwright.warehouse.namespace import Warehouse
from starwright.warehouse.table import Table
from tests.building import (
    FIRST_LOAD,
    SECOND_LOAD,
    create_df,
    header,
    make_order_line,
    product,
    make_shop_tables,
    write_sources,
)
from tests.comparing import assert_matches_sql, collect_sorted, sql_rows
from tests.test_scale import largest_task_share

MAX_TASK_SHARE = 0.2


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    """Treat a few thousand rows as a large table. By default, Spark would coalesce them into one partition."""
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(spreading, "FEW_MEMBERS", 20)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory) -> Sources:
    """Generate shop data with skewed product, order and customer keys, plus duplicate, late and orphaned lines."""
    rng = random.Random(1)

    def sample_skewed_id(hot_key_probability: float, num_ids: int) -> int:
        return 0 if rng.random() < hot_key_probability else rng.randrange(num_ids)

    lines = [
        make_order_line(
            sample_skewed_id(0.05, 620),
            sample_skewed_id(0.35, 105),
            quantity=rng.randint(-1, 9),
            list_price=f"{rng.randrange(500)}.{rng.randrange(100):02d}",
            discount=rng.choice([None, "0", "0.15"]),
            recorded_at=rng.choice(["2025-01-01", "2025-01-01", "2025-09-01"]),
        )
        for _ in range(3000)
    ]
    tables = make_shop_tables(
        store_customers=[
            {"customer_id": customer_id, "territory_id": 1 + customer_id % 2}
            for customer_id in range(1, 90)
        ]
        + [{"customer_id": 0, "territory_id": 1}] * 2
        + [{"customer_id": 90, "extract_no": 1, "city": "Nowhere"}],
        products=list(map(product, range(100))),
        order_headers=[
            header(
                order_id,
                customer_id=sample_skewed_id(0.3, 95),
                order_date=f"2024-03-{rng.randint(1, 28):02d}",
                ship_date=f"2024-{rng.randint(4, 6):02d}-{rng.randint(1, 28):02d}",
            )
            for order_id in range(600)
        ],
        order_lines=lines + lines[:100],
    )
    return current_sources(
        spark, write_sources(tmp_path_factory.mktemp("busy"), **tables)
    )


def largest_file_share(df) -> float:
    """Return the fraction of rows in the largest file. Each file is sorted and written by a single task."""
    row_counts = [
        count for _, count in df.groupBy(F.input_file_name()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def assert_loaded_evenly(star: StarSchema, sources: Sources, root: str) -> None:
    refresh([star], sources, root, FIRST_LOAD)
    fact_table = Warehouse(sources.spark, root, star.namespace).table(star.fact.table)
    assert largest_file_share(fact_table.read()) < MAX_TASK_SHARE
    assert largest_task_share(star.fact.rows(sources, fact_table)) < MAX_TASK_SHARE


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_key_and_matches_plain_join(spark, how):
    fact_df = spark.range(4000).selectExpr(
        "id div 4 AS value", "if(id % 2 = 0, 0, nullif(id % 301, 7)) AS key"
    )
    dimension_df = create_df(
        spark,
        "key bigint, name string",
        (0, "again"),
        (None, "none"),
        *((n, "one") for n in range(250)),
    )
    joined_df = spreading.JoinPartitioner(fact_df).look_up(
        fact_df, dimension_df, ["key"], how
    )
    assert collect_sorted(joined_df) == collect_sorted(
        fact_df.join(dimension_df, "key", how)
    )
    assert largest_task_share(joined_df) < MAX_TASK_SHARE


@pytest.mark.parametrize(
    "star", [retail.STAR, retail_basic.STAR], ids=lambda star: star.name
)
def test_retail_facts_are_aggregated_and_written_evenly(busy, root, star):
    assert_loaded_evenly(star, busy, root)


@pytest.mark.parametrize(
    "star", [retail.STAR, retail_basic.STAR], ids=lambda star: star.name
)
def test_customer_join_is_salted_and_sizes_partitions_by_row_count(
    spark, busy, root, star, capsys
):
    warehouse = Warehouse(spark, root, star.namespace).create()
    LoadRun(warehouse, busy, FIRST_LOAD).load_together(star.dimensions)
    star.fact.rows(busy, warehouse.table(star.fact.table)).explain()
    salted_shuffle_pattern = (
        r"hashpartitioning\(customer_id\S* _slice\S* (\d+)\), REPARTITION_BY_NUM"
    )
    order_partitions, customer_partitions = map(
        int, re.findall(salted_shuffle_pattern, capsys.readouterr().out)
    )
    assert order_partitions == customer_partitions >= 600 / spreading.ROWS_PER_TASK


@pytest.mark.parametrize(
    "rule, offenders",
    [("unknown key", range(1000, 3000)), ("duplicate key", range(2000))],
)
def test_large_write_distributes_key_validation_evenly(spark, root, rule, offenders):
    members_spec = TableSpec(
        "Members", (required("member_id", ID),), key=("member_id",)
    )
    constraints = (
        {"unique": True}
        if rule == "duplicate key"
        else {"links": (DimensionReference("member_id", members_spec, ("member_id",)),)}
    )
    writes.replace(
        Table(spark, root, members_spec, create=True),
        spark.range(1000).toDF("member_id"),
    )
    visits_table = Table(
        spark, root, replace(members_spec, name="Visits", **constraints), create=True
    )
    with pytest.raises(writes.LoadValidationError) as exc_info:
        writes.replace(
            visits_table, spark.range(5000).selectExpr("id % 3000 AS member_id")
        )
    violations_df = exc_info.value.violations
    invalid_keys_df = violations_df.select(
        "rule", F.regexp_extract("row_key", r"\d+", 0).cast("int")
    )
    assert sorted(map(tuple, invalid_keys_df.collect())) == [
        (rule, member_id) for member_id in offenders
    ]
    assert largest_file_share(violations_df) < MAX_TASK_SHARE


def test_orphan_key_join_uses_requested_partition_count(spark, capsys):
    visits_df = spark.range(3000).selectExpr("nullif(id % 700, 650) AS member_id")
    parent_keys = {"member_id": spark.range(1000).selectExpr("nullif(id % 500, 7)")}
    orphans_df = find_orphan_keys(visits_df, parent_keys, tasks=12)
    orphans_df.explain()
    _, join_plan = capsys.readouterr().out.split("SortMergeJoin")
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", join_plan) == ["12", "12"]
    assert collect_sorted(orphans_df) == collect_sorted(
        find_orphan_keys(visits_df, parent_keys)
    )
    assert {row.missing_id for row in orphans_df.collect()} == {7, *range(500, 700)} - {
        650
    }


def test_erasure_counts_all_fact_rows_on_skewed_data(spark, busy):
    result_df = plan_queries.erase_departed_customers(spark, busy.folder)
    assert_matches_sql(result_df, busy.folder, plan_sql.CUSTOMERS_AFTER_ERASURE)


@pytest.mark.parametrize(
    "star, sql",
    [(retail.STAR, plan_sql.QUARTERLY_RETAIL), (sales.STAR, plan_sql.DAILY_SALES)],
    ids=["retail", "sales"],
)
def test_incremental_update_rebuilds_large_quarter_evenly(spark, busy, root, star, sql):
    for sources, load_time in [
        (replace(busy, recorded_before=FIRST_LOAD), FIRST_LOAD),
        (busy, SECOND_LOAD),
    ]:
        update(star, sources, root, load_time)
        assert (
            largest_file_share(
                Warehouse(spark, root, star.namespace).read(star.fact.table)
            )
            < MAX_TASK_SHARE
        )
    assert_matches_sql(
        read_fact(spark, root, star).drop(LOAD_TIME.name), busy.folder, sql
    )


def test_second_refresh_rewrites_large_quarter_evenly(spark, busy, root):
    for sources, load_time in source_history(spark, busy.folder):
        refresh([retail.STAR], sources, root, load_time)
    assert (
        largest_file_share(
            Warehouse(spark, root, retail.NAMESPACE).read(retail.FACT_REPORTS)
        )
        < MAX_TASK_SHARE
    )
    assert_matches_sql(
        read_fact(spark, root, retail.STAR), busy.folder, plan_sql.REFRESHED_RETAIL
    )


def test_delete_by_key_is_evenly_partitioned_and_null_safe(spark):
    target_df = spark.range(3000).selectExpr(
        "id AS value", "nullif(id div 100, 3) AS a", "nullif(id % 100, 5) AS b"
    )
    remaining_df = delete_by_key(
        target_df, target_df.filter("value % 3 = 0"), ["a", "b"], tasks=12
    )
    assert collect_sorted(remaining_df) == collect_sorted(
        target_df.filter("value % 3 != 0")
    )
    assert largest_task_share(remaining_df) < MAX_TASK_SHARE


def test_sales_are_aggregated_and_written_evenly(spark, busy, root):
    assert_loaded_evenly(sales.STAR, busy, root)
    assert_matches_sql(
        read_fact(spark, root, sales.STAR).drop(LOAD_TIME.name),
        busy.folder,
        plan_sql.DAILY_SALES,
    )


def test_shipments_are_aggregated_and_written_evenly(spark, busy, root):
    star = shipments.STAR
    refresh([star], busy, root, FIRST_LOAD)
    assert largest_task_share(shipments.compute_daily_shipments(busy)) < MAX_TASK_SHARE
    assert (
        largest_file_share(Warehouse(spark, root, star.namespace).read(star.fact.table))
        < MAX_TASK_SHARE
    )
    assert_matches_sql(
        read_fact(spark, root, star).drop(LOAD_TIME.name),
        busy.folder,
        plan_sql.DAILY_SHIPMENTS,
    )


def test_retail_fact_natural_key_lookup_is_evenly_partitioned(spark, busy):
    fact_df = plan_queries.retail_fact(spark, busy.folder)
    assert largest_task_share(fact_df) < MAX_TASK_SHARE
    assert_matches_sql(fact_df, busy.folder, plan_sql.QUARTERLY_RETAIL)


def test_brand_report_sizes_count_distinct_partitions_by_row_count(spark, busy, capsys):
    report_df = report_queries.brand_quarter_report(spark, busy.folder)
    report_df.explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(brand_id.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert int(num_partitions) * spreading.ROWS_PER_TASK >= 3 * 3100
    assert_matches_sql(report_df, busy.folder, report_sql.BRAND_QUARTERS)


def test_product_pair_aggregation_sizes_partitions_by_pair_count(spark, busy, capsys):
    pairs_df = report_queries.products_bought_together(spark, busy.folder)
    pairs_df.explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(item_a.*, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    basket_sizes_sql = "SELECT count(DISTINCT product_id) FROM order_lines WHERE quantity > 0 GROUP BY order_id"
    basket_sizes = sql_rows(busy.folder, basket_sizes_sql)
    assert int(num_partitions) * spreading.ROWS_PER_TASK >= sum(
        size * (size - 1) // 2 for (size,) in basket_sizes
    )
    assert_matches_sql(pairs_df, busy.folder, report_sql.PRODUCT_PAIRS)


def test_order_lines_are_classified_and_quarantined_evenly(
    spark, busy, root, monkeypatch
):
    assert largest_task_share(classify_order_lines(busy)) < MAX_TASK_SHARE
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 40)
    assert_matches_sql(reconcile_sales(busy, root), busy.folder, LINE_OUTCOMES)
    assert largest_file_share(Table(spark, root, QUARANTINED_LINES).read()) < 1 / 3


def test_surrogate_key_lookup_distributes_hot_product_across_tasks(spark, busy):
    keyed_df = join_surrogate_lookup(spark, busy.folder)
    assert largest_task_share(keyed_df) < MAX_TASK_SHARE
    assert_matches_sql(keyed_df, busy.folder, KEYED_LINES)
