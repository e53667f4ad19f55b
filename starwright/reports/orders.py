"""Reports on orders: backlog, shipping lead times and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import truncate_to_date, days_between, year_and_quarter
from starwright.functions.numbers import (
    CENTS_PER_UNIT,
    to_cents,
    net_revenue,
    safe_divide,
)
from starwright.operators.baskets import frequent_pairs
from starwright.operators.calendars import days_spanned, expand_by_day
from starwright.operators.spreading import (
    DEFAULT_PARTITIONER,
    JoinPartitioner,
    repartition_by_key,
)
from starwright.plans.sales import get_categorised_products
from starwright.plans.shipments import customer_homes, product_models
from starwright.sources.extracts import Sources
from starwright.sources.tables import ORDER_HEADERS, ORDER_LINES, TERRITORIES


def compute_daily_backlog(headers: DataFrame, territories: DataFrame) -> DataFrame:
    """Count each territory's placed orders and end-of-day open orders for every day in the order date range.

    Each order contributes +1 on its order date and -1 on its ship date. The backlog is the running sum of
    these deltas, which avoids exploding each order into one row per day that it stays open.
    """
    order_date = truncate_to_date("order_date")
    ship_date = truncate_to_date("ship_date")
    open_event = F.struct(order_date.alias("date_value"), F.lit(1).alias("change"))
    close_event = F.struct(
        F.greatest(order_date, ship_date).alias("date_value"), F.lit(-1).alias("change")
    )
    daily_changes = (
        headers.filter(order_date.isNotNull())
        .select(
            "territory_id",
            F.inline(F.array(open_event, F.when(ship_date.isNotNull(), close_event))),
        )
        .groupBy("territory_id", "date_value")
        .agg(
            F.count_if(F.col("change") > 0).alias("placed_orders"),
            F.sum("change").alias("change"),
        )
    )
    window = Window.partitionBy("territory_id").orderBy("date_value")
    return (
        expand_by_day(
            territories.select("territory_id"), days_spanned(headers, "order_date")
        )
        .join(daily_changes, ["territory_id", "date_value"], "left")
        .fillna(0, ["placed_orders", "change"])
        .select(
            "territory_id",
            "date_value",
            "placed_orders",
            F.sum("change").over(window).alias("open_orders"),
        )
    )


def compute_lead_times(headers: DataFrame, ship_methods: DataFrame) -> DataFrame:
    """Summarise the days from order to shipment by ship method and ship quarter, excluding negative lead times.

    The percentiles are exact. They are computed from a histogram of lead times rather than by sorting the orders.
    """
    group_columns = ["ship_method_id", "year", "quarter"]
    lead_time_days = days_between("order_date", "ship_date")
    histogram = (
        headers.filter(lead_time_days >= 0)
        .groupBy(
            "ship_method_id",
            *year_and_quarter("ship_date"),
            lead_time_days.alias("days"),
        )
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "reached",
            F.sum("orders").over(Window.partitionBy(*group_columns).orderBy("days")),
        )
        .withColumn(
            "all_orders", F.sum("orders").over(Window.partitionBy(*group_columns))
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("all_orders") * percent, F.col("days")
            )
        )

    return (
        histogram.join(ship_methods, "ship_method_id")
        .groupBy(*group_columns, F.col("ship_method_name").alias("method_name"))
        .agg(
            F.sum("orders").alias("num_orders"),
            safe_divide(F.sum(F.col("orders") * F.col("days")), F.sum("orders")).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def compare_ordered_and_shipped(sources: Sources) -> DataFrame:
    """Compare ordered and shipped quantities by quarter and the conformed territory dimension.

    Orders and products are enriched with the keys of both star schemas, so order lines are read and joined once.
    """
    enriched_orders = (
        sources.table(ORDER_HEADERS)
        .join(
            sources.ids(TERRITORIES).withColumn("sold_in", F.col("territory_id")),
            "territory_id",
            "left",
        )
        .join(
            sources.code_list("ship_method").withColumn("by_method", F.lit(True)),
            "ship_method_id",
            "left",
        )
        .join(
            customer_homes(sources).withColumnRenamed("territory_id", "home"),
            "customer_id",
            "left",
        )
        .select(
            "order_id",
            "sold_in",
            F.when(F.col("by_method"), F.col("home")).alias("shipped_to"),
            *(
                F.trunc(truncate_to_date(name), "quarter").alias(name)
                for name in ("order_date", "ship_date")
            ),
        )
    )
    products = (
        get_categorised_products(sources)
        .select("product_id", "category_id")
        .join(product_models(sources), "product_id", "full")
        .hint("rebalance")
    )

    def build_event(
        kind: str, territory_column: str, date_column: str, product_column: str
    ) -> Column:
        territory_id = F.when(
            F.isnotnull(date_column) & F.isnotnull(product_column),
            F.col(territory_column),
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            territory_id.alias("territory_id"),
            F.col(date_column).alias("day"),
        )

    def sum_quantity(kind: str) -> Column:
        return F.sum(
            F.when(F.col("kind") == kind, F.col("quantity")).otherwise(0)
        ).alias(f"{kind}_quantity")

    events = F.array(
        build_event("ordered", "sold_in", "order_date", "category_id"),
        build_event("shipped", "shipped_to", "ship_date", "model_id"),
    )
    return (
        sources.table(ORDER_LINES)
        .join(enriched_orders, "order_id")
        .join(products, "product_id")
        .select("quantity", F.inline(events))
        .groupBy("territory_id", *year_and_quarter("day"))
        .agg(sum_quantity("ordered"), sum_quantity("shipped"))
        .join(sources.table(TERRITORIES), "territory_id")
        .select(
            "territory_id",
            "year",
            "quarter",
            "territory_name",
            "ordered_quantity",
            "shipped_quantity",
        )
        .withColumn("difference", F.col("ordered_quantity") - F.col("shipped_quantity"))
    )


def aggregate_by_brand_and_quarter(
    lines: DataFrame,
    products: DataFrame,
    partitioner: JoinPartitioner = DEFAULT_PARTITIONER,
) -> DataFrame:
    """Aggregate the retail measures by brand, category and quarter. ``lines`` must include the customer and quarter.

    Each line is exploded into one row each for its order, customer and product id, with amounts on the first only.
    Grouping by id gives exact distinct counts and, unlike ``count_distinct``, lets ``partitioner`` size the tasks.
    """
    group_columns = ["brand_id", "category_id", "year", "quarter"]
    id_columns = {
        "total_orders": "order_id",
        "num_customers": "customer_id",
        "num_products_sold": "product_id",
    }
    key_columns = [*group_columns, "kind", "id"]
    is_order_row = F.col("kind") == 0
    amounts = {"net_revenue": net_revenue(), "price_cents": to_cents("list_price")}
    exploded = (
        partitioner.look_up(
            lines,
            products.select("product_id", "brand_id", "category_id"),
            ["product_id"],
        )
        .select(
            *group_columns,
            "quantity",
            "list_price",
            "discount",
            F.array(*id_columns.values()).alias("ids"),
        )
        .select("*", F.posexplode("ids").alias("kind", "id"))
        .select(
            *key_columns,
            *(
                F.when(is_order_row, amount).alias(name)
                for name, amount in amounts.items()
            ),
        )
    )
    return (
        repartition_by_key(
            exploded,
            key_columns,
            partitioner.tasks and partitioner.tasks * len(id_columns),
        )
        .groupBy(*key_columns)
        .agg(
            *(F.sum(name).alias(name) for name in amounts),
            F.count("price_cents").alias("priced_lines"),
        )
        .groupBy(*group_columns)
        .agg(
            *(
                F.count(F.when(F.col("kind") == kind, F.col("id"))).alias(name)
                for kind, name in enumerate(id_columns)
            ),
            F.sum("net_revenue").cast("decimal(38,4)").alias("net_revenue"),
            safe_divide(
                F.sum("price_cents"), F.sum("priced_lines") * CENTS_PER_UNIT
            ).alias("average_price"),
        )
    )


def find_frequent_product_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Find the product pairs bought together in at least ``min_orders`` orders and compute their lift."""
    items = lines.filter(F.col("quantity") > 0).selectExpr(
        "order_id AS basket", "product_id AS item"
    )
    distinct_items = repartition_by_key(
        items, items.columns, JoinPartitioner(lines).tasks
    ).distinct()
    expected_count = (
        F.col("baskets_a").cast("double") * F.col("baskets_b") / F.col("all_baskets")
    )
    return frequent_pairs(distinct_items, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("pair_baskets").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("pair_baskets") / expected_count).alias("lift"),
    )


def compute_order_values(lines: DataFrame) -> DataFrame:
    """Compute the ``order_value`` of each order that has lines, including returns."""
    return lines.groupBy("order_id").agg(F.sum("line_total").alias("order_value"))
