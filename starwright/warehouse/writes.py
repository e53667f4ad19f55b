"""Write-audit-publish: the single write path for all warehouse tables.

Rows are computed once and staged in unpublished files. Row-level violations are counted during that write;
unique and foreign keys are then checked on the staged key columns. If any check fails, nothing is published.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starwright.operators import checks
from starwright.operators.merge import AFFECTED, union_by_name
from starwright.operators.spreading import (
    JoinPartitioner,
    repartition_by_key,
    estimate_num_partitions,
)
from starwright.schema import TableSpec
from starwright.warehouse.table import Table

LAST_KEY = "last_key"

CommitMetadata = Mapping[str, Any]


class LoadValidationError(Exception):
    """Raised when a load violates its table's constraints and is not published.

    Attributes:
        violations: One row per violation, with ``rule``, ``column_name`` and ``row_key``.
        report_path: Path to the violation report.
    """

    def __init__(
        self, spec: TableSpec, violations: DataFrame, report_path: str
    ) -> None:
        counts = sorted(violations.groupBy("rule", "column_name").count().collect())
        summary = ", ".join(
            f"{count} x {rule} in {column}" for rule, column, count in counts
        )
        super().__init__(
            f"{spec.name} was not published: {summary}. The rows are listed in {report_path}"
        )
        self.violations = violations
        self.report_path = report_path
        self._spec = spec

    def without_offenders(self, rows: DataFrame) -> DataFrame:
        """Filter out the ``rows`` whose key appears in a violation, so the load can be retried."""
        types = self._spec.types
        key_columns = [
            F.col(name).cast(types[name]).alias(name)
            for name in self._spec.key or self._spec.columns
        ]
        invalid_keys_df = self.violations.select(F.col("row_key").alias("_offender"))
        return rows.join(
            invalid_keys_df,
            F.to_json(F.struct(*key_columns)) == F.col("_offender"),
            "left_anti",
        )


def replace(
    table: Table,
    rows: DataFrame,
    notes: CommitMetadata | None = None,
    *,
    tasks: int | None = None,
) -> int:
    """Overwrite the table with ``rows``. Like all writes, return the number of rows affected."""
    return replace_folders(table, rows, table.folders, notes, tasks=tasks)


def append(table: Table, rows: DataFrame, notes: CommitMetadata | None = None) -> int:
    """Append ``rows`` without rewriting existing files. Unique keys must not be duplicated or already exist."""
    return replace_folders(table, rows, [], notes)


def replace_partitions(
    table: Table,
    rows: DataFrame,
    partitions: Collection[Any],
    notes: CommitMetadata | None = None,
    *,
    tasks: int | None = None,
) -> int:
    """Overwrite only the given partitions with ``rows``, which must all belong to those partitions."""
    return replace_folders(
        table, rows, table.folders_of(partitions), notes, tasks=tasks
    )


def replace_folders(
    table: Table,
    rows: DataFrame,
    replaced_folders: Collection[str],
    notes: CommitMetadata | None = None,
    *,
    tasks: int | None = None,
) -> int:
    """Replace the data in ``replaced_folders`` with ``rows``. Other files are unchanged.

    For ``tasks``, see :meth:`Table.cluster`.
    """
    spec, replaced_folders = table.spec, set(replaced_folders)
    retained_folders = [
        folder for folder in table.folders if folder not in replaced_folders
    ]
    if AFFECTED not in rows.columns:
        rows = rows.withColumn(AFFECTED, F.lit(True))
    # Observe after the last shuffle so the metrics stay exact if a lost stage is recomputed.
    observation = Observation()
    observed_df = table.cluster(spec.conform(rows, AFFECTED), tasks).observe(
        observation, *_write_metrics(spec)
    )
    written_folders = table.stage(observed_df.drop(AFFECTED))
    metrics = observation.get
    staged_folders = written_folders if metrics["written"] else []

    _validate_staged_rows(
        table,
        staged_folders,
        retained_folders,
        metrics["written"],
        has_invalid_rows=metrics["invalid"] > 0,
    )
    if spec.before_publish:
        spec.before_publish(table.read_folders(staged_folders))
    if spec.surrogate_key and staged_folders:
        notes = {
            **(notes or {}),
            LAST_KEY: max(metrics[LAST_KEY], table.notes.get(LAST_KEY, 0)),
        }
    if staged_folders or notes or retained_folders != table.folders:
        table.publish([*retained_folders, *staged_folders], notes)
    return metrics["affected"]


def violates_row_constraints(spec: TableSpec) -> Column:
    """Return a predicate matching rows that violate a not-null, length or allowed-values constraint."""
    is_invalid = checks.any_null(spec.required_columns) | checks.any_overlong(
        spec.enforced_limits
    )
    return is_invalid | checks.any_outside_domain(spec.domains)


def _write_metrics(spec: TableSpec) -> Iterator[Column]:
    yield F.count("*").alias("written")
    yield F.count_if(AFFECTED).alias("affected")
    yield F.count_if(violates_row_constraints(spec)).alias("invalid")
    if spec.surrogate_key:
        yield F.max(spec.surrogate_key).alias(LAST_KEY)


def _validate_staged_rows(
    table: Table,
    staged_folders: Sequence[str],
    retained_folders: Sequence[str],
    row_count: int,
    has_invalid_rows: bool,
) -> None:
    """Raise :class:`LoadValidationError` if any row in ``staged_folders`` violates a constraint."""
    spec = table.spec
    if not staged_folders or not (has_invalid_rows or spec.unique or spec.links):
        return
    staged_df = table.read_folders(staged_folders)
    violation_dfs = [
        *(_find_row_violations(spec, staged_df) if has_invalid_rows else ()),
        *_find_key_violations(
            table,
            staged_df,
            retained_folders,
            estimate_num_partitions(table.spark, row_count),
        ),
    ]
    if not violation_dfs or union_by_name(violation_dfs).isEmpty():
        return
    report_path = f"{table.path}/rejected/{uuid.uuid4().hex}"
    union_by_name(violation_dfs).write.parquet(report_path)
    raise LoadValidationError(spec, table.spark.read.parquet(report_path), report_path)


def _find_row_violations(spec: TableSpec, staged_df: DataFrame) -> Iterator[DataFrame]:
    row_key = _row_key_json(spec.key or spec.columns)
    if spec.required_columns:
        yield _label_violations(
            "missing value",
            checks.find_missing_values(staged_df, spec.required_columns, [row_key]),
        )
    if spec.enforced_limits:
        yield _label_violations(
            "text too long",
            checks.find_overlong_text(staged_df, spec.enforced_limits, [row_key]),
        )
    for name, allowed_values in spec.domains.items():
        invalid_df = checks.find_domain_violations(staged_df, name, allowed_values)
        yield _label_violations(
            "value not allowed",
            invalid_df.select(F.lit(name).alias("column_name"), row_key),
        )


def _find_key_violations(
    table: Table,
    staged_df: DataFrame,
    retained_folders: Sequence[str],
    tasks: int | None,
) -> Iterator[DataFrame]:
    spec = table.spec
    if spec.unique:
        keys_df = staged_df.select(*spec.key)
        if retained_folders:
            min_key, max_key = staged_df.agg(
                F.min(spec.key[0]), F.max(spec.key[0])
            ).first()
            existing_df = table.read_folders(retained_folders).filter(
                F.col(spec.key[0]).between(min_key, max_key)
            )
            keys_df = keys_df.union(existing_df.select(*spec.key))
        if tasks:
            # Existing keys may far outnumber new ones. Null keys do not count as duplicates and would cause skew.
            keys_df = repartition_by_key(
                keys_df.filter(~checks.any_null(spec.key)),
                spec.key,
                JoinPartitioner(keys_df).tasks,
            )
        duplicates_df = checks.find_key_violations(keys_df, spec.key).filter(
            F.col("problem") == "duplicate"
        )
        duplicate_keys_df = duplicates_df.select(
            F.lit(", ".join(spec.key)).alias("column_name"), _row_key_json(spec.key)
        )
        yield _label_violations("duplicate key", duplicate_keys_df)
    dimension_keys = {
        reference.column: table.neighbour(reference.dimension)
        .read()
        .select(reference.dimension.primary_key)
        for reference in spec.links
        if reference.column
    }
    if dimension_keys:
        orphan_keys_df = checks.find_orphan_keys(staged_df, dimension_keys, tasks)
        yield _label_violations(
            "unknown key",
            orphan_keys_df.select("column_name", _row_key_json(["missing_id"])),
        )


def _row_key_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns)).alias("row_key")


def _label_violations(rule: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(rule).alias("rule"), "column_name", "row_key")
