"""Approximate aggregations using sketches: bounded-size summaries that are built per task and then merged."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.schema import ID, TableSpec, required
from starwright.session import checkpoint

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
SKETCH_BITS = 14
# The relative rank error within a group is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters per potential hot key keeps the count error below 20% of a hot key's row count.
COUNTERS_PER_HOT_KEY = 15
SKETCH_MERGE_PARTITIONS = 512
# Decimals with up to this many digits round-trip through a double without losing precision.
_DOUBLE_DIGITS = 15
_GROUP_COLUMNS = ("territory_id", "year")

BUYER_SKETCHES = TableSpec(
    "Buyer_Sketches",
    fields=(
        required("territory_id", ID),
        required("year", "int"),
        required("month", "int"),
        required("sketch", "binary"),
    ),
    key=("territory_id", "year", "month"),
)


def build_monthly_buyer_sketches(headers: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the buyers for each territory and month."""
    return (
        headers.dropna(subset=["customer_id", "territory_id", "order_date"])
        .groupBy(
            "territory_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per territory for each month (yyyy-MM), each year (yyyy) and ``all`` time."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        sketches.select("territory_id", F.explode(periods).alias("period"), "sketch")
        .groupBy("territory_id", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def estimate_order_value_quantiles(
    headers: DataFrame, order_values: DataFrame
) -> DataFrame:
    """Count orders and estimate the :data:`QUANTILES` of order value by territory and year.

    Each estimate is the exact value of one of the group's orders.
    """
    orders = headers.dropna(subset=["territory_id", "order_date"]).join(
        order_values, "order_id"
    )
    values = orders.select(
        "territory_id", F.year("order_date").alias("year"), "order_value"
    )
    decimal_type = values.schema["order_value"].dataType
    quantiles = F.percentile_approx(
        F.col("order_value").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = values.groupBy(*_GROUP_COLUMNS).agg(
        F.count("*").alias("num_orders"), quantiles.alias("estimate")
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(QUANTILES.values())).alias("share"), "estimate")
    )
    estimates = checkpoint(
        summary.select(*_GROUP_COLUMNS, "num_orders", exploded_quantiles)
    )
    estimates = estimates.withColumn("value", F.col("estimate").cast(decimal_type))
    is_lossy = F.abs("estimate") >= 10.0 ** (_DOUBLE_DIGITS - decimal_type.scale)
    if not estimates.filter(is_lossy).isEmpty():
        estimates = estimates.filter(~is_lossy).unionByName(
            _restore_decimal_precision(estimates.filter(is_lossy), values)
        )
    columns = (
        F.max(F.when(F.col("share") == q, F.col("value"))).alias(name)
        for name, q in QUANTILES.items()
    )
    return estimates.groupBy(*_GROUP_COLUMNS, "num_orders").agg(*columns)


def _restore_decimal_precision(estimates: DataFrame, values: DataFrame) -> DataFrame:
    """Restore the decimal precision lost by computing the quantiles on doubles.

    Values that round to the same double as an estimate have residuals small enough to fit a double without loss.
    The residuals are summarised in a second sketch, which is queried at the quantile's rank among those values.
    """
    rounded = F.col("order_value").cast("double")
    residual = (F.col("order_value") - F.col("value")).cast("double")
    is_match = rounded == F.col("estimate")
    grid = F.expr(
        f"array({', '.join(f'{step / QUANTILE_ACCURACY}D' for step in range(QUANTILE_ACCURACY + 1))})"
    )
    residual_quantiles = F.percentile_approx(
        F.when(is_match, residual), grid, QUANTILE_ACCURACY
    )
    rank = (
        F.col("share") * F.col("num_orders") - F.count_if(rounded < F.col("estimate"))
    ) / F.count_if(is_match)
    step = F.round(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), rank)) * QUANTILE_ACCURACY
    ).cast("int")
    exact_value = F.col("value") + residual_quantiles[step].cast(
        estimates.schema["value"].dataType
    )
    refined = (
        values.join(estimates, list(_GROUP_COLUMNS))
        .groupBy(*estimates.columns)
        .agg(exact_value.alias("exact"))
    )
    return refined.withColumn("value", F.col("exact")).drop("exact")


def find_hot_keys(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Find the keys that make up at least ``min_share`` of a column's non-null values, with estimated row counts.

    The reporting threshold is 75% of ``min_share``. That margin exceeds the sketch's error bound, so there are
    no false negatives. Only one small sketch per task is shuffled, and the sketches are merged in two stages.
    """
    num_counters = ceil(COUNTERS_PER_HOT_KEY / min_share)
    num_candidates = ceil(2 / min_share)
    sketches = (
        df.filter(F.col(column).isNotNull())
        .select(
            column,
            F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_PARTITIONS)).alias(
                "merger"
            ),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {num_counters}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    return (
        sketches.groupBy(F.lit(column).alias("column_name"))
        .agg(top_k.alias("top"), F.sum("rows").alias("rows"))
        .select(
            "column_name", "rows", F.inline("top").alias("key_value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= F.col("rows") * 0.75 * min_share)
        .drop("rows")
    )
