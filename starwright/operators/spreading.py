"""Partition sizing and skew handling that keep rows per task roughly constant in joins and aggregations.

Spark sizes shuffle partitions by compressed bytes. Narrow numeric rows compress so well that a task may have to sort or
aggregate millions of them, and more if a key is skewed. This module derives the partition count from the row count and
salts skewed join keys. Neither affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
FEW_MEMBERS = 100_000
# Keep salt buckets small so that a partition that receives several is not much larger than the others.
_BUCKETS_PER_TASK = 16
_SAMPLES_PER_BUCKET = 32
_BUCKET = "_slice"
_BUCKET_COUNT = "_slices"


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or ``None`` to defer to Spark if they fit in one partition."""
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], tasks: int | None
) -> DataFrame:
    """Shuffle into ``tasks`` partitions that Spark will not coalesce. Joining or grouping on ``key`` reuses the shuffle."""
    return rows.repartition(tasks, *key) if tasks else rows


class JoinPartitioner:
    """Sizes join partitions for ``table`` and DataFrames derived from it. Without a table, sizing is left to Spark.

    The table should be materialized: it is counted eagerly and, if large, its key columns are scanned for each join.

    Attributes:
        tasks: The table's partition count, from :func:`estimate_num_partitions`.
    """

    def __init__(self, table: DataFrame | None = None) -> None:
        self._table = table
        self.tasks = (
            None
            if table is None
            else estimate_num_partitions(table.sparkSession, table.count())
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner or left join, salting skewed keys and replicating their lookup rows to each salt bucket.

        The salt is a hash of all columns in ``rows``, so drop unneeded columns first.
        """
        join_keys = list(key)
        if (
            self.tasks
            and (skewed_keys_df := self._frequent_keys(join_keys)) is not None
        ):
            num_buckets = F.coalesce(_BUCKET_COUNT, F.lit(1))
            row_salt = F.pmod(F.xxhash64(*rows.columns), num_buckets)
            all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
            rows = rows.join(skewed_keys_df, join_keys, "left").select(
                *rows.columns, row_salt.alias(_BUCKET)
            )
            lookup_df = lookup_df.join(skewed_keys_df, join_keys, "left").select(
                *lookup_df.columns, all_salts.alias(_BUCKET)
            )
            join_keys = [*join_keys, _BUCKET]
        return (
            repartition_by_key(rows, join_keys, self.tasks)
            .join(repartition_by_key(lookup_df, join_keys, self.tasks), join_keys, how)
            .drop(_BUCKET)
        )

    def look_up(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Like :meth:`join`, but count ``lookup_df`` first and let Spark broadcast it if it is small."""
        if self.tasks and lookup_df.count() > FEW_MEMBERS:
            return self.join(rows, lookup_df, key, how)
        return rows.join(lookup_df, list(key), how)

    def _frequent_keys(self, key: Sequence[str]) -> DataFrame | None:
        """Return the skewed keys with their estimated salt bucket counts. There are at most a few such keys per task.

        The result is collected to the driver so that both sides of a join and any retried task see the same keys.
        """
        rows_per_bucket = ROWS_PER_TASK / _BUCKETS_PER_TASK
        sample_fraction = min(1.0, _SAMPLES_PER_BUCKET / rows_per_bucket)
        grouped_sample = (
            self._table.select(*key).sample(sample_fraction, seed=0).groupBy(*key)
        )
        skewed_keys_df = grouped_sample.agg(
            F.ceil(F.count("*") / (sample_fraction * rows_per_bucket)).alias(
                _BUCKET_COUNT
            )
        ).filter(F.col(_BUCKET_COUNT) > 2)
        arrow_table = skewed_keys_df.toArrow()
        return (
            F.broadcast(
                skewed_keys_df.sparkSession.createDataFrame(
                    arrow_table, skewed_keys_df.schema
                )
            )
            if len(arrow_table)
            else None
        )


DEFAULT_PARTITIONER = JoinPartitioner()
