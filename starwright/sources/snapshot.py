"""Immutable snapshots of mutable sources and reused intermediate results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starwright.folders import TemporaryFolder
from starwright.functions.dates import timestamp_literal
from starwright.schema import LOAD_TIME

# Use small row groups and check sizes from the first row, so tables with very large values need little memory to read.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Snapshot:
    """A point-in-time copy of a DataFrame, with an optional load time column.

    The copy is written to the shared directory. Caching is not enough: Spark recomputes lost cache blocks from
    the source, which may have changed by then. When used as a context manager, the snapshot is deleted on exit.
    """

    def __init__(self, rows: DataFrame, load_time: datetime | None = None) -> None:
        if load_time:
            rows = rows.withColumn(LOAD_TIME.name, timestamp_literal(load_time))
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = TemporaryFolder(self._spark, "snapshot")
        rows.write.options(**_WRITE_OPTIONS).parquet(self._folder.path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder.path)

    def release(self) -> None:
        """Delete the snapshot. This is a no-op if it has already been deleted."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.read()

    def __exit__(self, *_exc_info: object) -> None:
        self.release()


class Scratch:
    """A context manager that tracks snapshots and releases them all on exit.

    Functions that return a lazy DataFrame backed by snapshots accept a scope. Pass one and write the result inside
    the ``with`` block. Without a scope, the snapshots remain in the shared directory.
    """

    def __init__(self) -> None:
        self._snapshots: list[Snapshot] = []

    def adopt(self, snapshot: Snapshot) -> DataFrame:
        self._snapshots.append(snapshot)
        return snapshot.read()

    def release(self) -> None:
        while self._snapshots:
            self._snapshots.pop().release()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release()


def materialize(rows: DataFrame, scope: Scratch | None) -> DataFrame:
    """Materialize ``rows`` as a snapshot that is released when ``scope`` exits."""
    return (scope or Scratch()).adopt(Snapshot(rows))
