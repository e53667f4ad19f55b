"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.groups import (
    skew_safe_semi_join,
    with_group_totals,
    build_range_filter,
)
from starwright.operators.merge import upsert
from starwright.operators.ordering import add_row_numbers
from starwright.plans import retail, sales
from starwright.plans.runs import LoadRun, refresh
from starwright.plans.stars import ALL_STARS
from starwright.reports import queries
from starwright.session import RECOMMENDED_SETTINGS, session_setting
from starwright.sources.history import current_sources, previous_sources
from starwright.sources.tables import ORDER_HEADERS, ORDER_LINES
from starwright.warehouse.namespace import Warehouse
from tests.building import (
    FIRST_LOAD,
    deliver,
    header,
    make_order_line,
    product,
    make_shop_tables,
)

ROWS = 60_000
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# One shuffle each for the order join, the product join and the aggregation.
MAX_ORDER_LINE_SHUFFLES = 3


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    """Simulate cluster scale with no automatic broadcasts, tiny partitions and no forced skew join optimisation."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            FORCE_SKEW_JOIN_CONF: "false",
        }
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def count_order_line_shuffles(df: DataFrame) -> list[int]:
    """Return the number of shuffles downstream of each scan of the order lines."""

    def count_shuffles(node) -> list[int]:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if not children:
            return (
                [0]
                if re.search(r"FileScan parquet \[order_id.*,quantity", node.toString())
                else []
            )
        return [
            count + (node.nodeName() == "Exchange")
            for child in children
            for count in count_shuffles(child)
        ]

    return count_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())


def test_group_totals_distribute_hot_key_across_tasks(skewed):
    assert (
        largest_task_share(
            with_group_totals(skewed, ["key"], ["id"], total=(F.sum, "id"))
        )
        < 0.1
    )


def test_semi_join_handles_skew_on_both_sides(skewed):
    assert largest_task_share(skew_safe_semi_join(skewed, skewed, ["key"])) < 0.1


def test_row_numbering_handles_skewed_leading_sort_key(skewed):
    assert largest_task_share(add_row_numbers(skewed, ["key", "id"], "position")) < 0.1


def test_retail_join_splits_large_order_across_tasks(spark, skewed, configure):
    configure({FORCE_SKEW_JOIN_CONF: RECOMMENDED_SETTINGS[FORCE_SKEW_JOIN_CONF]})
    measure_exprs = ("1 AS quantity", "1.00 AS list_price", "0.00 AS discount")
    lines_df = skewed.selectExpr("key AS order_id", "id AS product_id", *measure_exprs)
    assert (
        largest_task_share(
            retail.aggregate_order_items(spark.range(ROWS).toDF("order_id"), lines_df)
        )
        < 0.1
    )


@pytest.mark.parametrize("star", ALL_STARS, ids=lambda star: star.name)
def test_fact_plans_avoid_forced_broadcasts_and_python_udfs(
    spark, small_folder, root, plan_of, star
):
    sources = current_sources(spark, small_folder)
    warehouse = Warehouse(spark, root, star.namespace).create()
    with session_setting(spark, "spark.sql.shuffle.partitions", "1"):
        LoadRun(warehouse, sources, FIRST_LOAD).load_together(star.dimensions)
    fact_table = warehouse.table(star.fact.table)
    fact_df = star.fact.rows(sources, fact_table)
    plan = plan_of(fact_df)
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python|Window", plan)
    assert "partial_sum" in plan
    if star.name in ("sales", "retail", "retail_basic"):
        target_df = spark.createDataFrame([], fact_table.spec.ddl)
        assert count_order_line_shuffles(
            upsert(target_df, fact_df, fact_table.spec.key)
        ) == [MAX_ORDER_LINE_SHUFFLES]


@pytest.mark.parametrize(
    "report", [queries.sales_vs_shipments, queries.brand_quarter_report]
)
def test_reports_scan_order_lines_once_and_add_one_shuffle(spark, small_folder, report):
    assert count_order_line_shuffles(report(spark, small_folder)) == [
        MAX_ORDER_LINE_SHUFFLES + 1
    ]


def test_full_fact_load_uses_skew_joins_for_hot_order_and_product(
    spark, root, sources_of
):
    num_rows, rng = 6000, random.Random(1)
    lines = [
        make_order_line(0 if i % 3 == 0 else i, 0 if i % 3 == 1 else i)
        for i in range(num_rows)
    ]
    sources = sources_of(
        **make_shop_tables(
            order_headers=list(map(header, range(num_rows))),
            products=list(map(product, range(num_rows))),
        )
    )
    for batch_index in range(8):
        deliver(
            sources,
            ORDER_LINES,
            *(
                {**row, "line_total": rng.randrange(10**9)}
                for row in lines[batch_index::8] * 4
            ),
        )
    refresh([sales.STAR], sources, root, FIRST_LOAD)
    fact_table = Warehouse(spark, root, sales.STAR.namespace).table(
        sales.STAR.fact.table
    )
    assert fact_table.read().agg(F.sum("total_quantity")).first()[0] == 4 * num_rows + 1
    fact_df = sales.fact_rows(sources, fact_table)
    fact_df.collect()
    executed_plan = fact_df._jdf.queryExecution().executedPlan().toString()
    assert {"order_id", "product_id"} <= set(
        re.findall(r"SortMergeJoin\(skew=true\) \[(\w+)", executed_plan)
    )


def test_range_filter_uses_separate_range_for_outlier_id(spark):
    batch_df = spark.range(900_000, 900_100).union(spark.range(5, 6))
    assert (
        spark.range(1_000_000).where(build_range_filter(batch_df, "id")).count() == 101
    )


def test_sales_plan_prunes_columns_and_pushes_down_filters(
    spark, small_folder, plan_of
):
    plan = plan_of(sales.compute_daily_sales(previous_sources(spark, small_folder)))
    assert "LessThan(recorded_at" in plan and "EqualTo(extract_no,1)" in plan
    assert not re.findall(
        "ReadSchema.*(discount|list_price|ship_date|product_name)", plan
    )


def test_batch_range_filter_is_pushed_down_to_scan(spark, small_folder, plan_of):
    headers_df = current_sources(spark, small_folder).table(ORDER_HEADERS)
    batch_df = spark.range(5, 9).toDF("order_id")
    plan = plan_of(headers_df.where(build_range_filter(batch_df, "order_id")))
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,8)" in plan
    assert headers_df.where(build_range_filter(batch_df.limit(0), "order_id")).isEmpty()


def test_top_products_applies_partial_limit_before_shuffle(
    spark, small_folder, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        queries.top_products(spark, small_folder)
    )
