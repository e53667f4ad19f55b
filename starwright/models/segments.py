"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import truncate_to_date
from starwright.reports.orders import compute_order_values
from starwright.session import checkpoint

RFM_FEATURES = ("recency_days", "num_orders", "spend")
# Training stops once no centroid moves by more than this many standard deviations.
_CENTRE_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def compute_rfm_features(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute :data:`RFM_FEATURES` per customer from dated orders with lines, as of the latest such order overall."""
    rfm_df = checkpoint(
        headers.dropna(subset=["customer_id", "order_date"])
        .join(compute_order_values(lines), "order_id")
        .groupBy("customer_id")
        .agg(
            F.max(truncate_to_date("order_date")).alias("last_day"),
            F.count("*").alias("num_orders"),
            F.sum("order_value").alias("spend"),
        )
    )
    (as_of,) = rfm_df.agg(F.max("last_day")).first()
    return rfm_df.withColumn(
        "recency_days", F.datediff(F.lit(as_of), "last_day")
    ).select("customer_id", *RFM_FEATURES)


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add each customer's ``segment`` using k-means on log-transformed, standardised RFM features."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]
    row_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not row_count:
        return rfm_df.withColumn("segment", F.lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=_CENTRE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
