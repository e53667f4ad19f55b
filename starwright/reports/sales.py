"""Reports on daily sales.

``sales`` is the fact table keyed by source ids, either read with :func:`starwright.plans.stars.read_fact`
or computed from the source by :func:`starwright.plans.sales.compute_daily_sales`. Every report aggregates
before looking up names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import date_from_key, year_and_quarter
from starwright.functions.numbers import safe_divide
from starwright.operators.calendars import expand_by_day
from starwright.operators.groups import top_per_group
from starwright.operators.history import join_as_of, build_history_from_snapshots
from starwright.operators.ordering import add_running_total

REPORTED_AMOUNT = "decimal(38,4)"
ROLLUP_LEVELS = ("year", "quarter", "territory_group", "territory_id")


def _year_quarter_columns() -> list[Column]:
    return year_and_quarter(date_from_key("date_key"))


def _sum_amount(value: Column | str, name: str) -> Column:
    return F.sum(value).cast(REPORTED_AMOUNT).alias(name)


def _sum_measures() -> list[Column]:
    return [
        F.sum("total_quantity").alias("total_quantity"),
        _sum_amount("total_amount", "total_amount"),
    ]


def rollup(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Compute totals at each ``depth`` of :data:`ROLLUP_LEVELS`, from the grand total (0) down to the territory."""
    quarterly = sales.groupBy("territory_id", *_year_quarter_columns()).agg(
        *_sum_measures()
    )
    depth = len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())
    return (
        quarterly.join(
            territories.select("territory_id", "territory_group"), "territory_id"
        )
        .rollup(*ROLLUP_LEVELS)
        .agg(depth.alias("depth"), *_sum_measures())
        .select("depth", *ROLLUP_LEVELS, "total_quantity", "total_amount")
    )


def compute_category_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin by category and quarter, using each product's current standard cost."""
    quarterly = sales.groupBy("product_id", *_year_quarter_columns()).agg(
        *_sum_measures()
    )
    return (
        quarterly.join(products, "product_id")
        .groupBy("category_id", "year", "quarter", "category_name")
        .agg(
            _sum_amount("total_amount", "revenue"),
            _sum_amount(F.col("total_quantity") * F.col("standard_cost"), "cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(REPORTED_AMOUNT))
        .withColumn("margin_rate", safe_divide(F.col("margin"), F.col("revenue")))
    )


def compute_margin_at_historic_cost(
    sales: DataFrame, price_lists: DataFrame
) -> DataFrame:
    """Compute revenue and margin by territory and quarter, using each product's latest listed cost as of the sale.

    Sales that predate the product's first price list use that list's cost and count as ``backdated_revenue``.
    Later sales count as ``costed_revenue``. Products missing from every price list contribute only to ``revenue``.
    """
    costs = build_history_from_snapshots(
        price_lists, ["product_id"], "taken_at", "standard_cost"
    ).hint("rebalance")
    costed = join_as_of(
        sales.withColumn("date_value", date_from_key("date_key")),
        costs,
        ["product_id"],
        "date_value",
    )
    amount = F.col("total_amount")
    return costed.groupBy("territory_id", *_year_quarter_columns()).agg(
        _sum_amount(amount, "revenue"),
        _sum_amount(F.when(~F.col("backdated"), amount).otherwise(0), "costed_revenue"),
        _sum_amount(
            F.when(F.col("backdated"), amount).otherwise(0), "backdated_revenue"
        ),
        _sum_amount(
            amount - F.col("total_quantity") * F.col("standard_cost"), "margin"
        ),
    )


def compute_year_to_date_sales(
    sales: DataFrame, territories: DataFrame, days: Column, trailing_days: int = 28
) -> DataFrame:
    """Compute each territory's daily, trailing and year-to-date sales for every date in ``days``.

    Each window partition has one row per calendar day, regardless of the territory's sales volume.
    """
    daily = sales.groupBy("territory_id", "date_key").agg(
        _sum_amount("total_amount", "amount")
    )
    amounts_by_date = daily.select(
        "territory_id", date_from_key("date_key").alias("date_value"), "amount"
    )
    window = Window.partitionBy("territory_id").orderBy("date_value")
    amount = F.coalesce("amount", F.lit(0))
    trailing_amount = F.sum(amount).over(window.rowsBetween(1 - trailing_days, 0))
    ytd_amount = F.sum(amount).over(
        Window.partitionBy("territory_id", F.year("date_value")).orderBy("date_value")
    )
    return (
        expand_by_day(territories.select("territory_id"), days)
        .join(amounts_by_date, ["territory_id", "date_value"], "left")
        .select(
            "territory_id",
            "date_value",
            amount.cast(REPORTED_AMOUNT).alias("day_amount"),
            trailing_amount.cast(REPORTED_AMOUNT).alias("trailing_amount"),
            ytd_amount.cast(REPORTED_AMOUNT).alias("ytd_amount"),
        )
    )


def rank_best_sellers(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by sales amount for each territory and quarter, breaking ties by lowest id."""
    group_columns = ["territory_id", "year", "quarter"]
    quarterly = sales.groupBy(
        "territory_id", "product_id", *_year_quarter_columns()
    ).agg(*_sum_measures())
    top_products = top_per_group(
        quarterly,
        group_columns,
        [F.desc("total_amount"), "product_id"],
        top_n,
        "sales_rank",
    )
    return top_products.join(
        products.select("product_id", "product_name"), "product_id"
    ).select(
        *group_columns,
        "sales_rank",
        "product_id",
        "product_name",
        "total_quantity",
        "total_amount",
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the cumulative revenue share of the products ranked above them."""
    revenues = (
        sales.groupBy("product_id")
        .agg(_sum_amount("total_amount", "revenue"))
        .filter(F.col("revenue") > 0)
    )
    ranked = add_running_total(
        revenues,
        [F.desc("revenue"), "product_id"],
        "revenue",
        "revenue_before",
        "total",
    )

    def is_below_threshold(percent: int) -> Column:
        return F.col("revenue_before") * 100 < F.col("total") * percent

    abc_class = (
        F.when(is_below_threshold(a_percent), "A")
        .when(is_below_threshold(b_percent), "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id", "revenue", "revenue_before", abc_class.alias("abc_class")
    )
