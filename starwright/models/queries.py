"""Predefined queries that run the models.

Predictive models are trained on data from before the previous extract and compared with the actuals that followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.models.forecast import forecast_orders
from starwright.models.recommendations import get_purchases_before, recommend
from starwright.models.segments import compute_rfm_features, segment_customers
from starwright.models.ship_delay import predict_lead_times
from starwright.models.violation_risk import predict_risk
from starwright.sources.history import PREVIOUS_EXTRACT_TIME, current_sources
from starwright.sources.tables import (
    ORDER_HEADERS,
    ORDER_LINES,
    PROCEEDING_VIOLATIONS,
    PROCEEDINGS,
    TERRITORIES,
)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's recency, order count and spend, and one of five segments learned from them."""
    sources = current_sources(spark, folder)
    return segment_customers(
        compute_rfm_features(sources.table(ORDER_HEADERS), sources.table(ORDER_LINES))
    )


def order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each territory's daily orders four weeks ahead."""
    sources = current_sources(spark, folder)
    return forecast_orders(
        sources.table(ORDER_HEADERS),
        sources.table(TERRITORIES),
        PREVIOUS_EXTRACT_TIME.date(),
    )


def ship_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual days to ship for each new order."""
    return predict_lead_times(
        current_sources(spark, folder).table(ORDER_HEADERS), PREVIOUS_EXTRACT_TIME
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    sources = current_sources(spark, folder)
    return recommend(
        get_purchases_before(
            sources.table(ORDER_HEADERS),
            sources.table(ORDER_LINES),
            PREVIOUS_EXTRACT_TIME,
        )
    )


def violation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted risk and actual outcome of each new inspection."""
    sources = current_sources(spark, folder)
    return predict_risk(
        sources.table(PROCEEDINGS),
        sources.table(PROCEEDING_VIOLATIONS),
        PREVIOUS_EXTRACT_TIME,
    )
