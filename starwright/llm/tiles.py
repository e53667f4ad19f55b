"""Split groups of any size into bounded tiles for all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.tasks import hash_bucket, enable_skew_split


def build_pair_tiles(
    entries: DataFrame, key_cols: Sequence[str], member_col: str, tile_size: int
) -> DataFrame:
    """Return tiles (key columns, ``left``, ``right``) that cover each pair of members in a group exactly once.

    If ``right`` is null, the tile covers all pairs within ``left``; otherwise it covers their cross product.
    A group of up to ``tile_size`` members produces one row. A larger group is hashed into buckets of about that size,
    with one row per pair of buckets. Single-member groups are dropped. Members are sorted so that a task retried
    after executor loss produces the same results.
    """
    group_sizes = entries.groupBy(*key_cols).count().filter(F.col("count") > 1)
    bucket_counts = group_sizes.select(
        *key_cols, F.ceil(F.col("count") / tile_size).alias("slices")
    )
    # Spark's size estimate ignores the explode that produces the entries, so hint a merge join to prevent a broadcast.
    bucketed = (
        entries.hint("merge")
        .join(enable_skew_split(bucket_counts), list(key_cols))
        .select(
            *key_cols,
            member_col,
            hash_bucket(F.col("slices"), member_col).alias("own"),
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"),
        )
    )
    is_left = F.col("own") <= F.col("other")
    tiles = bucketed.groupBy(
        *key_cols,
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
    ).agg(
        F.sort_array(F.collect_list(F.when(is_left, F.col(member_col)))).alias("left"),
        F.sort_array(F.collect_list(F.when(~is_left, F.col(member_col)))).alias(
            "right"
        ),
    )
    return tiles.select(
        *key_cols,
        "left",
        F.when(F.col("low") != F.col("high"), F.col("right")).alias("right"),
    )
