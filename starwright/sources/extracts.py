"""Read and validate the source extracts for a load."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.folders import Folder
from starwright.functions.dates import timestamp_literal
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.tables import (
    CUSTOMER_DETAILS,
    EXTRACT_NO,
    LOOKUPS,
    RECORDED_AT,
    STORE_CUSTOMERS,
)


class SourceSchemaError(Exception):
    """Raised when a source table or column is missing, or a column has an unexpected type."""


def table_path(source_dir: str, spec: TableSpec) -> str:
    """Return the path to a source table's Parquet file or directory."""
    return f"{source_dir.rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read a full source table, including all extracts."""
    return spark.read.schema(spec.ddl).parquet(table_path(source_dir, spec))


@dataclass(frozen=True, eq=False)
class Sources:
    """One extract of the master tables, plus the transactions recorded before an optional cutoff time."""

    spark: SparkSession
    folder: str
    extract_no: int
    recorded_before: datetime | None = None
    conditions: tuple[tuple[TableSpec, Column], ...] = ()

    def narrowed(self, spec: TableSpec, condition: Column) -> Sources:
        """Return a copy of these sources with one table filtered by ``condition``."""
        return replace(self, conditions=(*self.conditions, (spec, condition)))

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a table, applying its filters and the extract number or cutoff time."""
        df = read_table(self.spark, self.folder, spec)
        for filtered_spec, condition in self.conditions:
            if filtered_spec == spec:
                df = df.filter(condition)
        if EXTRACT_NO in spec.fields:
            return df.filter(F.col(EXTRACT_NO.name) == self.extract_no).drop(
                EXTRACT_NO.name
            )
        if RECORDED_AT in spec.fields and self.recorded_before:
            return df.filter(
                F.col(RECORDED_AT.name) < timestamp_literal(self.recorded_before)
            )
        return df

    def all_extracts(self, spec: TableSpec) -> DataFrame:
        """Read all extracts of a master table, including the ``extract_no`` column."""
        return read_table(self.spark, self.folder, spec)

    def ids(self, spec: TableSpec) -> DataFrame:
        """Select a table's ID column for existence checks."""
        return self.table(spec).select(spec.id_column)

    def code_list(self, list_name: str, *columns: str) -> DataFrame:
        """Return one lookup list as ``<list>_id`` and ``<list>_name``, plus any additional ``columns``."""
        lookup_df = self.table(LOOKUPS).filter(F.col("list_name") == list_name)
        return lookup_df.selectExpr(
            f"lookup_id AS {list_name}_id", f"entry_name AS {list_name}_name", *columns
        )

    def customers(self, columns: Iterable[str] = CUSTOMER_DETAILS) -> DataFrame:
        """Return deduplicated customers. The shop database is read without locks, so extracts contain duplicates."""
        return self.table(STORE_CUSTOMERS).select("customer_id", *columns).distinct()

    def edition(self, specs: Iterable[TableSpec]) -> str:
        """Return a fingerprint of the extract number and the files of the master tables in ``specs``."""
        master_dirs = (
            Folder(self.spark, table_path(self.folder, spec))
            for spec in specs
            if EXTRACT_NO in spec.fields
        )
        return " ".join(
            [
                str(self.extract_no),
                *(table_dir.signature() for table_dir in master_dirs),
            ]
        )

    def verify(self, specs: Iterable[TableSpec]) -> None:
        """Raise :class:`SourceSchemaError` unless the files have the declared columns and types.

        Spark reads missing Parquet columns as nulls, which would otherwise be loaded silently.
        """
        errors = [
            error
            for mismatches in run_concurrently(self.spark, self._mismatches, specs)
            for error in mismatches
        ]
        if errors:
            raise SourceSchemaError("; ".join(errors))

    def _mismatches(self, spec: TableSpec) -> list[str]:
        path = table_path(self.folder, spec)
        if not Folder(self.spark, path).exists():
            return [f"{spec.name} is missing"]
        actual_types = dict(self.spark.read.parquet(path).dtypes)
        return [
            f"{spec.name}.{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
            for field in spec.fields
            if actual_types.get(field.name) != field.type
        ]
