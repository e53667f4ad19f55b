"""A warehouse stores the tables of one or more star schemas and their run log in a dedicated folder."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starwright.folders import Folder
from starwright.operators.merge import union_by_name
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.warehouse.run_log import ETL_STATUS, RunLog
from starwright.warehouse.table import Table, stored_tables


@dataclass(frozen=True)
class Namespace:
    """A warehouse definition. Table names only need to be unique within a namespace."""

    name: str
    tables: tuple[TableSpec, ...]
    logged: bool = True


class Warehouse:
    """A namespace stored under the folder ``root``.

    Strings are never truncated. With ``enforce_text_limits``, a load is rejected if any value exceeds
    its column's declared length.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: Namespace,
        *,
        enforce_text_limits: bool = False,
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        self.location = f"{root.rstrip('/')}/{namespace.name}"
        self.log = RunLog(spark, self.location) if namespace.logged else None
        self._enforce_text_limits = enforce_text_limits

    def create(self) -> Warehouse:
        """Create missing tables as empty tables with their declared schemas. Existing tables are unchanged."""
        run_concurrently(
            self.spark,
            lambda spec: self.table(spec, create=True),
            self.namespace.tables,
        )
        if self.log:
            self.log.create()
        return self

    def table(self, spec: TableSpec, *, create: bool = False) -> Table:
        """Open the latest version of a table."""
        if self._enforce_text_limits:
            spec = replace(spec, enforce_text_limits=True)
        return Table(self.spark, self.location, spec, create=create)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(spec).read()

    def row_counts(self) -> DataFrame:
        """Return the current row count of each table as ``stored_rows``."""
        return union_by_name(
            self.read(spec).selectExpr(
                f"'{spec.name}' AS table_name", "count(*) AS stored_rows"
            )
            for spec in self.namespace.tables
        )


def register_views(spark: SparkSession, root: str) -> None:
    """Register the current version of every table under ``root`` as the temp view ``<namespace>_<table>``."""
    for name in Folder(spark, root).names():
        for table in stored_tables(spark, f"{root}/{name}"):
            table.read().createOrReplaceTempView(f"{name}_{table.spec.name}")
        log = RunLog(spark, f"{root}/{name}")
        if log.exists():
            log.read().createOrReplaceTempView(f"{name}_{ETL_STATUS.name}")


def unused_paths(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the unreferenced paths of every table under ``root``; see :meth:`Table.unused_paths`."""
    for name in Folder(spark, root).names():
        for table in stored_tables(spark, f"{root}/{name}"):
            yield from table.unused_paths()
