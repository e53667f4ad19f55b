"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, each partition is processed by its own task, and per-partition subtotals
provide the global offsets. Spark samples the data to choose range bounds, so partitions are checkpointed
before they are aggregated. This ensures that a retried task sees exactly the rows that were counted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint
from starwright.sources.snapshot import Scratch, materialize

_RANGE = "_range"
_SEQUENCE = "_sequence"
_MAX_DECIMAL_DIGITS = 38


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    scope: Scratch | None = None,
) -> DataFrame:
    """Add consecutive row numbers in the given order as ``output_col``, starting at ``after + 1``.

    If ``scope`` is given, the sorted copy is deleted when the scope is released instead of waiting for Spark's cleanup.
    """
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_RANGE: F.spark_partition_id(), _SEQUENCE: F.monotonically_increasing_id()}
        )
    )
    partitioned_df = materialize(sorted_df, scope) if scope else checkpoint(sorted_df)
    partition_stats = (
        partitioned_df.groupBy(_RANGE).agg(F.min(_SEQUENCE), F.count("*")).collect()
    )
    offsets, next_number = {}, after + 1
    for partition_id, min_sequence, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_sequence
        next_number += row_count
    return partitioned_df.withColumn(
        output_col, F.col(_SEQUENCE) + _lookup_by_range(offsets, "bigint")
    ).drop(_RANGE, _SEQUENCE)


def add_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    running_total_col: str,
    grand_total_col: str,
) -> DataFrame:
    """Add the running total of ``value_col``, excluding the current row, and its grand total over all rows.

    ``order_by`` must uniquely identify each row, since ties cannot be split across range partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn(_RANGE, F.spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy(_RANGE).agg(F.sum(value_col).alias(value_col))
    sum_type = subtotals_df.schema[value_col].dataType.simpleString()
    offsets, total = {}, 0
    with localcontext() as context:
        context.prec = _MAX_DECIMAL_DIGITS
        for partition_id, subtotal in sorted(subtotals_df.collect()):
            offsets[partition_id] = total
            total += subtotal or 0
    preceding_window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_running_total = F.coalesce(
        F.sum(value_col).over(preceding_window), F.lit(0)
    )
    return partitioned_df.withColumns(
        {
            running_total_col: (
                partition_running_total + _lookup_by_range(offsets, sum_type)
            ).cast(sum_type),
            grand_total_col: F.lit(str(total)).cast(sum_type),
        }
    ).drop(_RANGE)


def _lookup_by_range(
    values: Mapping[int, int | float | Decimal], sql_type: str
) -> Column:
    """Look up the value for each row's range partition in a constant array."""
    values_csv = ",".join(
        str(values.get(partition_id, 0))
        for partition_id in range(max(values, default=0) + 1)
    )
    return F.split(F.lit(values_csv), ",").cast(f"array<{sql_type}>")[F.col(_RANGE)]
