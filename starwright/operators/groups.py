"""Joins and aggregations that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 1024
MAX_RANGES = 32
_SALT_COLUMN = "_slice"
_SLOTS = 4096
# An ID range this small fits in one or two Parquet pages, so splitting it would not skip any data.
_SHORT_RANGE = 20_000

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_totals(
    rows: DataFrame, key: Sequence[str], salt_cols: Sequence[str], **aggs: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row, e.g. ``order_total=(F.sum, "line_total")``.

    A window would send a whole group to one task, as would a plain join to the aggregate, which Spark
    cannot split. Instead, each group is salted with a hash of ``salt_cols``. Only the partial aggregates are
    merged in one task, and rows are joined on the salted key. The function must therefore be able to merge
    its own partial results: ``sum``, ``min`` or ``max``. Rows with a null key are dropped.
    """
    salted_df = rows.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(*salt_cols), F.lit(SALT_BUCKETS))
    )
    by_salted_key = salted_df.groupBy(*key, _SALT_COLUMN)
    partials_df = by_salted_key.agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(*key)
    totals_df = partials_df.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted_df.join(totals_df, [*key, _SALT_COLUMN]).drop(_SALT_COLUMN)


def skew_safe_semi_join(
    rows: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``right_df``. Either side may have a hot key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Rebalancing
    the distinct keys prevents it from reusing their partitioning, at the cost of one extra shuffle.
    """
    return rows.join(
        right_df.select(*key).distinct().hint("rebalance"), list(key), "left_semi"
    )


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate from a few ranges that cover all values of the integer ``column`` in ``rows``.

    Applying it to the other side of a join does not change the result. IDs increase over time, so when ``rows`` are
    recent, Parquet statistics let the scan skip most of a large table. An old outlier ID adds only one narrow range.
    """
    min_id, max_id = rows.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return F.lit(False)
    intervals = [(min_id, max_id)]
    if max_id - min_id > _SHORT_RANGE:
        bucket = F.floor(F.col(column) / ((max_id - min_id) / _SLOTS))
        by_bucket = rows.dropna(subset=column).groupBy(bucket)
        intervals = [
            row[1:] for row in by_bucket.agg(F.min(column), F.max(column)).collect()
        ]
    return reduce(
        or_,
        (
            F.col(column).between(start, end)
            for start, end in covering_ranges(intervals)
        ),
    )


def covering_ranges(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge disjoint inclusive ``intervals`` into at most :data:`MAX_RANGES` ranges, excluding the widest gaps."""
    intervals = sorted(intervals)
    gaps = [
        (prev_end, next_start)
        for (_, prev_end), (next_start, _) in pairwise(intervals)
        if next_start - prev_end > 1
    ]
    widest_gaps = sorted(
        nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = (
        [intervals[0][0], *chain.from_iterable(widest_gaps), intervals[-1][1]]
        if intervals
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))


def top_per_group(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``rank_col``.

    Spark limits each input partition to ``limit`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
