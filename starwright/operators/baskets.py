"""Frequent pair and itemset mining. Both operators expect distinct ``basket`` and ``item`` rows."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.groups import top_per_group
from starwright.operators.spreading import (
    JoinPartitioner,
    repartition_by_key,
    estimate_num_partitions,
)
from starwright.session import checkpoint

TILE_ITEMS = 500
_PAIR_KEY = ("item_a", "item_b")
_TILE_KEY = ("basket", "tile_a", "tile_b")


def frequent_pairs(
    df: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the exact set of pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    The count columns are ``pair_baskets``, ``baskets_a``, ``baskets_b`` and ``all_baskets``. Three optimisations
    mitigate the quadratic cost of large baskets (those with more than ``tile_items`` items):

    * Items below the minimum support cannot be in a frequent pair and are pruned first.
    * Each item is excluded from the ``min_baskets - 1`` largest of its large baskets. A frequent pair is still
      generated from its smallest shared basket, and the excluded baskets are added to its count by lookup.
    * The rest of a large basket is split into tiles of about ``tile_items`` items per side, each with its own join key.

    Pairs far outnumber items, so their shuffle is sized by pair count and carries only the two IDs until aggregation.
    """
    df = checkpoint(df)
    sizes_df = checkpoint(df.groupBy("basket").agg(F.count("*").alias("size")))
    is_large = F.col("size") > tile_items
    num_baskets, max_size = sizes_df.agg(F.count("*"), F.max("size")).first()
    support_df = (
        df.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    support_df = checkpoint(support_df)
    partitioner = JoinPartitioner(df)
    pruned_df = partitioner.look_up(df, support_df.select("item"), ["item"])
    items_df = partitioner.join(
        pruned_df, sizes_df.filter(F.col("size") > 1), ["basket"]
    )
    if min_baskets > 1 and (max_size or 0) > tile_items:
        large_df = checkpoint(items_df.filter(is_large))
        excluded_df = checkpoint(
            top_per_group(
                large_df, ["item"], [F.desc("size"), "basket"], min_baskets - 1, "place"
            )
        )
        included_df = items_df.filter(~is_large).unionByName(
            large_df.join(excluded_df, ["basket", "item"], "left_anti")
        )
        included_sizes_df = included_df.groupBy("basket").agg(
            F.count("*").alias("size")
        )
        pairs_df = _add_excluded_counts(
            _count_pairs(included_df, included_sizes_df, tile_items, partitioner.tasks),
            excluded_df,
            large_df,
        )
    else:
        pairs_df = _count_pairs(items_df, sizes_df, tile_items, partitioner.tasks)
    frequent_df = pairs_df.filter(F.col("pair_baskets") >= min_baskets)
    for side in "ab":
        frequent_df = frequent_df.join(
            support_df.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    count_cols = (
        "baskets_a",
        "baskets_b",
        "pair_baskets",
        F.lit(num_baskets).cast("bigint").alias("all_baskets"),
    )
    return frequent_df.select(*_PAIR_KEY, *count_cols)


def _count_pairs(
    df: DataFrame, sizes_df: DataFrame, tile_items: int, tasks: int | None
) -> DataFrame:
    """Count pairs with a tiled self-join in ``tasks`` partitions. Basket sizes determine the aggregation's partitions."""
    max_pairs = (
        sizes_df.agg(F.sum(F.col("size") * (F.col("size") - 1))).first()[0] or 0
    ) // 2
    num_tiles = F.ceil(F.col("size") / tile_items)
    item_tile = F.pmod(F.xxhash64("item"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))

    def build_side(side: str, other_side: str) -> DataFrame:
        tile_cols = (
            item_tile.alias(f"tile_{side}"),
            all_tiles.alias(f"tile_{other_side}"),
        )
        return repartition_by_key(
            df.select("basket", F.col("item").alias(f"item_{side}"), *tile_cols),
            _TILE_KEY,
            tasks,
        )

    pairs_df = (
        build_side("a", "b")
        .join(build_side("b", "a"), list(_TILE_KEY))
        .filter(F.col("item_a") < F.col("item_b"))
    )
    by_pair = repartition_by_key(
        pairs_df, _PAIR_KEY, estimate_num_partitions(df.sparkSession, max_pairs)
    ).groupBy(*_PAIR_KEY)
    return by_pair.agg(F.count("*").alias("pair_baskets"))


def _add_excluded_counts(
    pairs_df: DataFrame, excluded_df: DataFrame, large_df: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but from which either was excluded."""
    exclusion_lists_df = (
        excluded_df.groupBy("item")
        .agg(F.collect_list("basket").alias("spared"))
        .hint("rebalance")
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            exclusion_lists_df.toDF(f"item_{side}", f"spared_{side}"),
            f"item_{side}",
            "left",
        )
    excluded_baskets = F.coalesce(
        F.array_union("spared_a", "spared_b"), "spared_a", "spared_b"
    )
    exploded_df = pairs_df.select(
        *_PAIR_KEY, "pair_baskets", F.explode_outer(excluded_baskets).alias("basket")
    )
    for side in "ab":
        lookup_df = large_df.select(
            "basket",
            F.col("item").alias(f"item_{side}"),
            F.lit(True).alias(f"holds_{side}"),
        )
        exploded_df = exploded_df.join(lookup_df, ["basket", f"item_{side}"], "left")
    total = F.max("pair_baskets") + F.count_if(F.col("holds_a") & F.col("holds_b"))
    return exploded_df.groupBy(*_PAIR_KEY).agg(total.alias("pair_baskets"))


def frequent_itemsets(
    df: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return each sorted itemset (``items``) whose ``baskets`` count meets the absolute and relative minimum support.

    Infrequent items are pruned before baskets are collected into arrays. At most (mean basket size) /
    ``min_support`` distinct items remain, which bounds each array regardless of the basket's original size.
    Parallel FP-growth then mines the itemsets without candidate generation.
    """
    df = checkpoint(df)
    min_count = max(
        min_baskets, ceil(df.select("basket").distinct().count() * min_support)
    )
    frequent_df = checkpoint(
        df.groupBy("item").count().filter(F.col("count") >= min_count).select("item")
    )
    grouped_df = (
        df.join(frequent_df, "item", "left_semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
    )
    baskets_df = checkpoint(grouped_df.select("items"))
    # FPGrowth uses ceil(minSupport * basket count), so subtract 0.5 to avoid rounding up past min_count.
    adjusted_support = (min_count - 0.5) / max(baskets_df.count(), min_count)
    model = FPGrowth(itemsCol="items", minSupport=adjusted_support).fit(baskets_df)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("baskets")
    )
