"""Predict an order's shipping lead time in days.

A few outliers take weeks to ship and would skew a mean. The model therefore sums median residuals,
fitted in turn by ship method, territory, weekday and customer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import days_between, timestamp_literal
from starwright.models.effects import SCORE, AdditiveModel, fit_effects
from starwright.sources.snapshot import Scratch

# The median of fewer orders than this is mostly noise.
MIN_ORDERS_PER_EFFECT = 20
_MEDIAN_ACCURACY = 1000


def fit_lead_times(
    shipped_df: DataFrame, scope: Scratch | None = None
) -> AdditiveModel:
    """Fit the model on order headers that have both an order date and a ship date."""
    lead_time = days_between("order_date", "ship_date")

    def median_residual(score: Column) -> Column:
        median = F.percentile_approx(lead_time - score, 0.5, _MEDIAN_ACCURACY)
        return F.when(F.count("*") >= MIN_ORDERS_PER_EFFECT, median)

    (global_median,) = shipped_df.agg(
        F.percentile_approx(lead_time, 0.5, _MEDIAN_ACCURACY)
    ).first()
    features = [
        F.col("ship_method_id"),
        F.col("territory_id"),
        F.weekday("order_date"),
        F.col("customer_id"),
    ]
    return fit_effects(shipped_df, global_median or 0, features, median_residual, scope)


def predict_lead_times(
    headers: DataFrame, cutoff: datetime, scope: Scratch | None = None
) -> DataFrame:
    """Train on orders shipped before ``cutoff`` and predict lead times for orders placed at or after it."""
    cutoff_ts = timestamp_literal(cutoff)
    model = fit_lead_times(
        headers.filter(
            (F.col("order_date") < cutoff_ts) & (F.col("ship_date") < cutoff_ts)
        ),
        scope,
    )
    return model.score(headers.filter(F.col("order_date") >= cutoff_ts)).select(
        "order_id",
        days_between("order_date", "ship_date").alias("actual_days"),
        F.col(SCORE).alias("predicted_days"),
    )
