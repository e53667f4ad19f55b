"""Helpers for running Python functions over Arrow batches, bucketing rows, and materializing intermediate results."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.session import session_setting
from starwright.sources.snapshot import Scratch, materialize

Item = TypeVar("Item")
Rows = Iterable[tuple]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_NUMERIC_ELEMENT_TYPES = (pa.int32(), pa.int64(), pa.float32(), pa.float64())


def stage(df: DataFrame, scratch: Scratch | None) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files.

    Losing an executor then recomputes only part of one step, and a job needs disk space only for its largest step.
    Arrow batches are kept small during the write, since both the JVM and Python hold a batch off-heap.
    """
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), session_setting(
        spark, _ARROW_BATCH_BYTES_CONF, str(_BATCH_BYTES)
    ):
        return materialize(df, scratch)


def estimate_num_buckets(df: DataFrame, row_size: Column, bucket_size: int) -> int:
    """Return the number of buckets needed for ``row_size`` to sum to about ``bucket_size`` per bucket."""
    return max(1, ceil((df.agg(F.sum(row_size)).first()[0] or 0) / bucket_size))


def hash_bucket(num_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash ``keys`` to a bucket id below ``num_buckets``. Deterministic, so retried tasks assign the same buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def enable_skew_split(df: DataFrame) -> DataFrame:
    """Rebalance an aggregate for a skewed join: Spark splits skewed partitions only if both sides are new shuffles."""
    return df.hint("rebalance")


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition through ``func`` as tuples.

    Numeric arrays are passed as NumPy arrays and may be returned as NumPy arrays.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(batches):
        for chunk in chunks(
            func(_batches_to_tuples(batches)),
            _BATCH_BYTES,
            lambda row: sum(map(sys.getsizeof, row)),
        ):
            yield _to_record_batch(chunk, arrow_schema)

    return df.mapInArrow(_copy_function_name(wrapper, func), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply ``func`` to each group's rows, excluding the key column. The caller must keep group sizes bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(group):
        return pa.table(
            _to_record_batch(list(func(_iter_group_rows(group, key))), arrow_schema)
        )

    return df.groupBy(key).applyInArrow(_copy_function_name(wrapper, func), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[Rows, Rows], Rows],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but cogroup two DataFrames and pass ``func`` the rows from both sides for each key."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(left_group, right_group):
        return pa.table(
            _to_record_batch(
                list(
                    func(
                        _iter_group_rows(left_group, key),
                        _iter_group_rows(right_group, key),
                    )
                ),
                arrow_schema,
            )
        )

    # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
    grouped = [df.toDF(*df.columns).groupBy(key) for df in (left, right)]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(_copy_function_name(wrapper, func), schema)
    )


def map_values(
    func: Callable[..., tuple], schema: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to each row's ``inputs`` and return a struct column. Other columns never leave the JVM."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def wrapper(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return _to_record_batch(
            [func(*row) for row in _batches_to_tuples([batch])], arrow_schema
        ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it in a second Python worker for filters on its result.
    return F.arrow_udf(
        _copy_function_name(wrapper, func), return_type
    ).asNondeterministic()(*inputs)


def chunks(
    items: Iterable[Item], limit: int, size_func: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Yield consecutive chunks of items, ending each chunk as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _copy_function_name(wrapper: Callable, wrapped: Callable) -> Callable:
    """Copy the wrapped function's name to its wrapper so that it appears in query plans."""
    wrapper.__name__ = getattr(wrapped, "func", wrapped).__name__
    return wrapper


def _iter_group_rows(group: pa.Table, key: str) -> Iterator[tuple]:
    return _batches_to_tuples(group.drop_columns(key).to_batches())


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, batch.num_rows * _BATCH_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield from zip(*map(_values, batch.slice(start, step).columns))


def _values(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        is_lossless = (
            column.type.value_type in _NUMERIC_ELEMENT_TYPES
            and column.values.null_count == 0
        )
    else:
        is_lossless = column.null_count == 0
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_lossless
        else column.to_pylist()
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [
        pa.array(list(values), field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
