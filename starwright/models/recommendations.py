"""Product recommendations using cluster-based collaborative filtering.

Customers are grouped into a fixed number of clusters (the ``taste`` column), each a distribution over products
(a mixture of multinomials, fitted by hard expectation-maximisation). The full catalogue is ranked per cluster,
and each customer gets their cluster's top products that they have not purchased. Customers and products are
never cross joined: every step is linear in the number of purchases.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_literal
from starwright.operators.groups import top_per_group
from starwright.operators.ordering import add_row_numbers
from starwright.session import checkpoint

# Smoothing weight: the fraction of a customer's purchases attributed to global popularity rather than their cluster.
BACKGROUND_SHARE = 0.3
_RANKS_PER_BLOCK = 1024


def get_purchases_before(
    headers: DataFrame, lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return distinct ``customer_id`` and ``product_id`` pairs for purchases before ``cutoff``, ignoring return lines."""
    orders_df = headers.filter(
        F.col("customer_id").isNotNull()
        & (F.col("order_date") < timestamp_literal(cutoff))
    )
    return (
        lines.filter(F.col("quantity") > 0)
        .join(orders_df, "order_id")
        .select("customer_id", "product_id")
        .distinct()
    )


def recommend(
    purchases: DataFrame, count: int = 10, tastes: int = 24, num_iterations: int = 2
) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer by ``list_rank``, or all of them if fewer remain.

    ``tastes`` is the number of clusters. ``num_iterations`` is the number of reassignment steps and must be at least 1.
    """
    purchases = checkpoint(purchases)
    assignments_df = _init_clusters(purchases, tastes)
    for _ in range(num_iterations):
        assignments_df = _assign_clusters(
            purchases, _count_buyers(purchases, assignments_df, tastes), tastes
        )
    rankings_df = _rank_catalogue(_count_buyers(purchases, assignments_df, tastes))

    candidates_df = (
        _generate_candidate_ranks(assignments_df, count)
        .join(rankings_df, ["taste", "place"])
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    top_df = top_per_group(
        candidates_df, ["customer_id"], ["place"], count, "list_rank"
    )
    return top_df.select("customer_id", "list_rank", "product_id")


def _init_clusters(purchases: DataFrame, tastes: int) -> DataFrame:
    """Seed one cluster per best seller, assigning each buyer to the least popular seed product they purchased."""
    best_sellers = (
        purchases.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .take(tastes)
    )
    seed_ids = F.lit([row.product_id for row in best_sellers]).cast("array<bigint>")
    cluster_id = F.array_position(seed_ids, F.col("product_id")) - 1
    return checkpoint(
        purchases.filter(cluster_id >= 0)
        .groupBy("customer_id")
        .agg(F.max(cluster_id).alias("taste"))
    )


def _count_buyers(
    purchases: DataFrame, assignments_df: DataFrame, tastes: int
) -> DataFrame:
    """Count each product's buyers in total (``buyers``) and per cluster (the ``by_taste`` array)."""
    by_cluster = F.array(
        *(F.expr(f"count_if(taste = {cluster_id})") for cluster_id in range(tastes))
    )
    joined_df = purchases.join(assignments_df, "customer_id", "left")
    return checkpoint(
        joined_df.groupBy("product_id").agg(
            F.count("*").alias("buyers"), by_cluster.alias("by_taste")
        )
    )


def _assign_clusters(
    purchases: DataFrame, counts_df: DataFrame, tastes: int
) -> DataFrame:
    """Return each customer's most likely cluster (``taste``) and number of purchased products (``owned``)."""
    total, cluster_totals = counts_df.agg(
        F.sum("buyers"), _sum_by_cluster("by_taste", tastes)
    ).first()
    scales = F.lit(
        [
            (1 - BACKGROUND_SHARE) * total / size if size else 0.0
            for size in cluster_totals
        ]
    )
    buyers = F.col("buyers")
    log_likelihood_ratios = F.zip_with(
        "by_taste",
        scales,
        lambda n, scale: F.log(n / buyers * scale + BACKGROUND_SHARE),
    )
    scores_df = (
        purchases.join(
            counts_df.select("product_id", log_likelihood_ratios.alias("evidence")),
            "product_id",
        )
        .groupBy("customer_id")
        .agg(
            _sum_by_cluster("evidence", tastes).alias("fits"),
            F.count("*").alias("owned"),
        )
    )
    cluster_id = F.array_position("fits", F.array_max("fits")) - 1
    return checkpoint(
        scores_df.select("customer_id", cluster_id.alias("taste"), "owned")
    )


def _sum_by_cluster(column: str, tastes: int) -> Column:
    return F.array(
        *(F.expr(f"sum({column}[{cluster_id}])") for cluster_id in range(tastes))
    )


def _rank_catalogue(counts_df: DataFrame) -> DataFrame:
    """Return each product's zero-based rank (``place``) per cluster, breaking ties by global popularity."""
    exploded_df = counts_df.select(
        "product_id", "buyers", F.posexplode("by_taste").alias("taste", "own_buyers")
    )
    ranked_df = add_row_numbers(
        exploded_df,
        ["taste", F.desc("own_buyers"), F.desc("buyers"), "product_id"],
        "position",
    )
    rank = F.pmod(F.col("position") - 1, F.lit(max(counts_df.count(), 1)))
    return ranked_df.select("taste", rank.alias("place"), "product_id")


def _generate_candidate_ranks(assignments_df: DataFrame, count: int) -> DataFrame:
    """Generate the first ``owned + count`` ranks per customer, so at least ``count`` remain after excluding purchases.

    Ranks are generated in blocks and repartitioned to avoid skew from customers who purchased most of the catalogue.
    """
    max_rank = F.col("owned") + count - 1
    blocks_df = assignments_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_BLOCK)))
    )
    ranks = F.sequence(
        "first", F.least(F.col("first") + _RANKS_PER_BLOCK - 1, max_rank)
    )
    return blocks_df.repartition("customer_id", "first").select(
        "customer_id", "taste", F.explode(ranks).alias("place")
    )
