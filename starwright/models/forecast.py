"""Forecast daily orders per territory several weeks ahead.

The forecast is the product of the territory's trailing mean, a weekday factor and a seasonal factor. The
seasonal factor compares the forecast window with the preceding weeks in prior years, so it captures both
seasonality and growth. Both factors are pooled across territories, as small ones have too few orders to estimate them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import truncate_to_date
from starwright.operators.calendars import expand_by_day
from starwright.session import checkpoint

LEVEL_DAYS = 56
BASELINE_DAYS = 365
# A whole number of weeks, so that weekdays align from year to year.
SEASON_DAYS = 364


def forecast_orders(
    headers: DataFrame, territories: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Return the ``forecast`` for each territory and day, trained only on orders before ``start_date``.

    The result also includes ``actual_orders`` and ``baseline``, the territory's daily mean over the previous year.
    """
    if not 0 < days <= SEASON_DAYS - LEVEL_DAYS:
        raise ValueError(f"A forecast covers 1 to {SEASON_DAYS - LEVEL_DAYS} days.")
    day_offset = F.col("ahead")
    daily_df = checkpoint(
        headers.filter(F.col("order_date").isNotNull())
        .groupBy("territory_id", truncate_to_date("order_date").alias("date_value"))
        .agg(F.count("*").alias("orders"))
        .withColumn("ahead", F.datediff("date_value", F.lit(start_date)))
    )
    history_df = daily_df.filter(day_offset < 0)

    def trailing_mean(window_days: int) -> Column:
        return F.sum(F.when(day_offset >= -window_days, F.col("orders"))) / window_days

    levels_df = history_df.groupBy("territory_id").agg(
        trailing_mean(BASELINE_DAYS).alias("baseline"),
        trailing_mean(LEVEL_DAYS).alias("level"),
    )
    factors = F.lit(_weekday_factors(history_df, days))
    horizon = F.sequence(F.lit(start_date), F.date_add(F.lit(start_date), days - 1))
    return (
        expand_by_day(
            territories.select("territory_id").join(levels_df, "territory_id", "left"),
            horizon,
        )
        .join(
            daily_df.filter(day_offset.between(0, days - 1)),
            ["territory_id", "date_value"],
            "left",
        )
        .fillna(0, ["orders", "baseline", "level"])
        .select(
            "territory_id",
            "date_value",
            F.col("orders").alias("actual_orders"),
            "baseline",
            (F.col("level") * factors[F.weekday("date_value")]).alias("forecast"),
        )
    )


def _weekday_factors(history_df: DataFrame, days: int) -> list[float]:
    """Return each weekday's level multiplier, including seasonality over the next ``days``, Monday first."""

    def sum_orders(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("orders"))), F.lit(0))

    day_of_season = F.pmod(F.col("ahead") + LEVEL_DAYS, F.lit(SEASON_DAYS))
    # Include a prior year only if the history also covers its lookback window.
    is_covered = (F.col("ahead") < -LEVEL_DAYS) & (
        F.col("ahead") - day_of_season >= F.col("earliest")
    )
    lookback_orders, horizon_orders, *weekday_counts = (
        history_df.withColumn("earliest", history_df.agg(F.min("ahead")).scalar())
        .agg(
            sum_orders(is_covered & (day_of_season < LEVEL_DAYS)),
            sum_orders(
                is_covered & day_of_season.between(LEVEL_DAYS, LEVEL_DAYS + days - 1)
            ),
            *(
                sum_orders(F.weekday("date_value") == weekday) + 1
                for weekday in range(7)
            ),
        )
        .first()
    )
    seasonality = (
        (horizon_orders / days) / (lookback_orders / LEVEL_DAYS)
        if lookback_orders and horizon_orders
        else 1.0
    )
    return [seasonality * 7 * count / sum(weekday_counts) for count in weekday_counts]
