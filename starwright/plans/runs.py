"""Load orchestration: load dimensions concurrently, then facts, recording each load in the run log."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from starwright.operators.spreading import estimate_num_partitions
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import Sources
from starwright.warehouse.loads import upsert_dimension, upsert_fact
from starwright.warehouse.namespace import Namespace, Warehouse
from starwright.warehouse.table import Table

RowsAffected = dict[str, int | None]


@dataclass(frozen=True)
class DimensionLoad:
    """Dimension load definition: ``rows`` builds the source rows and ``merge`` writes them to the target table."""

    table: TableSpec
    rows: Callable[[Sources], DataFrame]
    merge: Callable[[Table, DataFrame, datetime], int | None] = upsert_dimension

    def apply(self, table: Table, sources: Sources, load_time: datetime) -> int | None:
        return self.merge(table, self.rows(sources), load_time)


@dataclass(frozen=True)
class FactLoad:
    """Fact load definition. ``rows`` also receives the target table, to look up dimension keys at the cheapest step.

    ``sized_by`` is a source table whose row count is an upper bound on the number of output rows.
    """

    table: TableSpec
    rows: Callable[[Sources, Table], DataFrame]
    delete_missing: bool = False
    sized_by: TableSpec | None = None

    def size(self, sources: Sources) -> int:
        """Return the estimated row count used for partition sizing, or 0 if unknown."""
        return sources.table(self.sized_by).count() if self.sized_by else 0

    def apply(self, table: Table, sources: Sources, load_time: datetime) -> int:
        num_partitions = estimate_num_partitions(table.spark, self.size(sources))
        return upsert_fact(
            table,
            self.rows(sources, table),
            load_time,
            delete_missing=self.delete_missing,
            tasks=num_partitions,
        )


@dataclass(frozen=True)
class Timeline:
    """The source date column that maps rows to a fact's date dimension, ``calendar``.

    Attributes:
        detail: A child table that references ``table`` by ID and whose rows may arrive late.
        quarterly: Whether the fact has a quarterly rather than daily grain.
    """

    table: TableSpec
    column: str
    calendar: TableSpec
    detail: TableSpec | None = None
    quarterly: bool = False

    @property
    def period(self) -> str:
        """SQL expression for the period key of a row in ``table``: yyyyQ or yyyyMMdd."""
        if self.quarterly:
            return f"year({self.column}) * 10 + quarter({self.column})"
        return f"year({self.column}) * 10000 + month({self.column}) * 100 + day({self.column})"

    def days_of(self, period: int) -> tuple[int, int]:
        """Return the date ordinals of a period's first and last day."""
        if not self.quarterly:
            return (
                date(period // 10000, period // 100 % 100, period % 100).toordinal(),
            ) * 2
        year, last_month = period // 10, period % 10 * 3
        last_day = date(year, last_month, monthrange(year, last_month)[1])
        return date(year, last_month - 2, 1).toordinal(), last_day.toordinal()


@dataclass(frozen=True)
class Lookup:
    """A fact's master data lookup for the foreign key ``column`` of the transaction ``table``.

    ``rows`` returns the valid IDs in that column, along with any attributes that affect how they are aggregated.
    """

    table: TableSpec
    column: str
    rows: Callable[[Sources], DataFrame]


@dataclass(frozen=True)
class StarSchema:
    """A fact table, its dimensions, their source tables, and the control measure used to reconcile loads."""

    name: str
    namespace: Namespace
    reads: tuple[TableSpec, ...]
    dimensions: tuple[DimensionLoad, ...]
    fact: FactLoad
    timeline: Timeline
    control_measure: str
    lookups: tuple[Lookup, ...] = ()


class LoadRun:
    """A batch of loads into one warehouse that share the same sources, load time and run number."""

    def __init__(
        self, warehouse: Warehouse, sources: Sources, load_time: datetime
    ) -> None:
        self.warehouse = warehouse
        self.sources = sources
        self.load_time = load_time
        self.run_no = warehouse.log.start_run() if warehouse.log else None

    def change(
        self, spec: TableSpec, operation: Callable[[Table], int | None]
    ) -> int | None:
        """Run ``operation`` on a table as a single logged load and return the affected row count it reports."""

        def run_operation() -> int | None:
            return operation(self.warehouse.table(spec, create=True))

        log = self.warehouse.log
        return (
            log.record(self.run_no, spec.name, run_operation)
            if log
            else run_operation()
        )

    def load(self, load: DimensionLoad | FactLoad) -> int | None:
        """Run a single load and return the number of rows affected."""
        return self.change(
            load.table, lambda table: load.apply(table, self.sources, self.load_time)
        )

    def load_together(self, loads: Iterable[DimensionLoad | FactLoad]) -> RowsAffected:
        """Run independent loads concurrently. Duplicate loads run only once."""
        unique_loads = list(dict.fromkeys(loads))
        counts = run_concurrently(self.warehouse.spark, self.load, unique_loads)
        return {
            load.table.name: count
            for load, count in zip(unique_loads, counts, strict=True)
        }


def refresh(
    stars: Sequence[StarSchema],
    sources: Sources,
    root: str,
    load_time: datetime,
    *,
    enforce_text_limits: bool = False,
) -> dict[str, RowsAffected]:
    """Refresh star schemas in the warehouses under ``root`` and return the rows affected by warehouse and table.

    Sources are validated for required columns and types before anything is written. Missing tables are
    created. A warehouse's fact loads start only after all its dimensions have loaded, and a failure in one
    warehouse does not block the others. After any failure, rerun this function to complete the refresh.
    """
    sources.verify(dict.fromkeys(spec for star in stars for spec in star.reads))

    def refresh_warehouse(namespace: Namespace) -> RowsAffected:
        namespace_stars = [star for star in stars if star.namespace == namespace]
        warehouse = Warehouse(
            sources.spark, root, namespace, enforce_text_limits=enforce_text_limits
        ).create()
        run = LoadRun(warehouse, sources, load_time)
        dimension_counts = run.load_together(
            load for star in namespace_stars for load in star.dimensions
        )
        return dimension_counts | run.load_together(
            star.fact for star in namespace_stars
        )

    namespaces = list(dict.fromkeys(star.namespace for star in stars))
    counts = run_concurrently(sources.spark, refresh_warehouse, namespaces)
    return {
        namespace.name: count
        for namespace, count in zip(namespaces, counts, strict=True)
    }
