"""Load strategies for merging source rows into a table. Each returns the number of rows affected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starwright.functions.dates import timestamp_literal
from starwright.operators import merge
from starwright.operators.calendars import daily_calendar
from starwright.operators.ordering import add_row_numbers
from starwright.operators.spreading import repartition_by_key, estimate_num_partitions
from starwright.schema import LOAD_TIME
from starwright.sources.snapshot import Scratch, Snapshot
from starwright.warehouse import writes
from starwright.warehouse.table import Table

_STORED_IN = "_stored_in"


def upsert_dimension(table: Table, source: DataFrame, load_time: datetime) -> int:
    """Overwrite the attributes of existing members and insert new ones (SCD Type 1). Nothing is deleted.

    Existing members keep their surrogate key and load time. Every source row counts as affected, but the write
    is skipped if nothing changed.
    """
    key = table.spec.key
    if (
        table.folders
        and (source_count := _count_if_unchanged(table, source)) is not None
    ):
        return source_count
    if not table.spec.surrogate_key:
        return writes.replace(
            table,
            merge.upsert(
                table.read(), source, key, load_time_assignment(table, load_time)
            ),
        )
    if not table.folders:
        return insert_missing(table, source, load_time)
    return upsert_into_folders(table, table.folders, source, load_time)


def upsert_into_folders(
    table: Table, folders: Sequence[str], source: DataFrame, load_time: datetime
) -> int:
    """Upsert members with surrogate keys, rewriting only ``folders``, which must hold every match for ``source``."""
    target_df = table.read_folders(folders)
    with Scratch() as snapshot_scope:
        new_df = _build_new_members(
            table, target_df, source, load_time, snapshot_scope
        ).withColumn(merge.AFFECTED, F.lit(True))
        updated_df = merge.update_matched(target_df, source, table.spec.key)
        return writes.replace_folders(table, updated_df.unionByName(new_df), folders)


def insert_missing(table: Table, source: DataFrame, load_time: datetime) -> int:
    """Append members that are not yet in the table, without rewriting existing files."""
    with Scratch() as snapshot_scope:
        return writes.append(
            table,
            _build_new_members(table, table.read(), source, load_time, snapshot_scope),
        )


def extend_calendar(table: Table, dates_df: DataFrame) -> int:
    """Extend a daily calendar to cover the single-column ``dates_df``. Skip the write if it already does."""
    calendar_df = daily_calendar(
        table.read().select("date_value").union(dates_df),
        "date_value",
        table.spec.primary_key,
    )
    missing_df = merge.find_new_rows(table.read(), calendar_df, table.spec.key)
    return 0 if missing_df.isEmpty() else writes.append(table, missing_df)


def insert_values(
    table: Table, records: Sequence[Mapping[str, Any]], load_time: datetime
) -> int:
    """Insert a few literal rows, skipping keys that already exist. Omitted columns are null."""
    return insert_missing(
        table, table.spark.createDataFrame(records, table.spec.ddl), load_time
    )


def sync_changed(
    table: Table, source: DataFrame, load_time: datetime, *, null_safe: bool = False
) -> int:
    """Update only the members that changed, and set their load time."""
    synced_df = merge.update_changed(
        table.read(),
        source,
        table.spec.key,
        load_time_assignment(table, load_time),
        null_safe=null_safe,
    )
    return writes.replace(table, synced_df)


def update_rows(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Apply ``assignments`` to rows matching ``condition``. Only folders containing a match are rewritten."""
    folders = table.folders_holding(lambda df: df.filter(condition))
    updated_df = merge.update_where(table.read_folders(folders), condition, assignments)
    return writes.replace_folders(table, updated_df, folders) if folders else 0


def upsert_fact(
    table: Table,
    source: DataFrame,
    load_time: datetime,
    *,
    delete_missing: bool = False,
    tasks: int | None = None,
) -> int:
    """Update the measures of existing keys and insert new keys. ``source`` must have one row per key.

    Rows absent from the source are kept unless ``delete_missing`` is set. Every source row counts as affected, but
    only partitions with inserts, updates or deletes are rewritten. ``tasks`` sets the parallelism.
    """
    on_insert = load_time_assignment(table, load_time)
    if table.spec.partition and table.folders:
        return _upsert_changed_partitions(
            table, source, on_insert, delete_missing, tasks
        )
    merged_df = merge.upsert(
        table.read(), source, table.spec.key, on_insert, delete_missing=delete_missing
    )
    return writes.replace(table, merged_df, tasks=tasks)


def load_time_assignment(table: Table, load_time: datetime) -> dict[str, Column]:
    """Return the load time column assignment, or an empty dict if the table has no such column."""
    return (
        {LOAD_TIME.name: timestamp_literal(load_time)}
        if LOAD_TIME in table.spec.fields
        else {}
    )


def _count_if_unchanged(table: Table, source: DataFrame) -> int | None:
    """Return the source row count if the upsert would neither change the table nor fail validation, else None."""
    target_df = table.read()
    needs_write = F.col(merge.CHANGED) | writes.violates_row_constraints(table.spec)
    merged_df = merge.upsert_with_changes(target_df, source, table.spec.key)
    source_count, write_count, merged_count = merged_df.agg(
        F.count_if(merge.AFFECTED), F.count_if(needs_write), F.count("*")
    ).first()
    # Source duplicates of an existing row change no values, but do increase the row count.
    return None if write_count or merged_count != target_df.count() else source_count


def _upsert_changed_partitions(
    table: Table,
    source: DataFrame,
    on_insert: Mapping[str, Column],
    delete_missing: bool,
    tasks: int | None,
) -> int:
    """Evaluate the source once, materialize its diff against the table, and rewrite only the changed partitions."""
    spec, observation = table.spec, Observation()
    partition_expr = F.expr(spec.partition.sql)
    in_source = F.col(merge.AFFECTED)
    target_df = repartition_by_key(table.read(), spec.key, tasks).withColumn(
        _STORED_IN, partition_expr
    )
    merged_df = merge.upsert_with_changes(target_df, source, spec.key, on_insert)
    is_changed = F.col(merge.CHANGED) | (~in_source & F.lit(delete_missing))
    observed_df = merged_df.observe(
        observation,
        F.count_if(in_source).alias("affected"),
        F.collect_set(F.when(is_changed, F.col(_STORED_IN))).alias("left"),
        F.collect_set(F.when(is_changed, partition_expr)).alias("entered"),
        F.count_if(is_changed).alias("differences"),
    )
    with Snapshot(observed_df.filter(is_changed)) as changes_df:
        metrics = observation.get
        if metrics["differences"]:
            changed_partitions = {*metrics["left"], *metrics["entered"]}
            existing_df = table.read(changed_partitions)
            write_tasks = estimate_num_partitions(
                table.spark, existing_df.count() + metrics["differences"]
            )
            unchanged_df = merge.delete_by_key(
                existing_df, changes_df.dropna(subset=_STORED_IN), spec.key, write_tasks
            )
            updated_df = unchanged_df.union(
                changes_df.filter(in_source).select(*spec.columns)
            )
            writes.replace_partitions(
                table, updated_df, changed_partitions, tasks=write_tasks
            )
    return metrics["affected"]


def _build_new_members(
    table: Table,
    target_df: DataFrame,
    source: DataFrame,
    load_time: datetime,
    snapshot_scope: Scratch,
) -> DataFrame:
    """Return the new source rows, assigning surrogate keys in business key order so rebuilds are deterministic."""
    spec = table.spec
    new_df = merge.find_new_rows(target_df, source, spec.key)
    if spec.surrogate_key:
        new_df = add_row_numbers(
            new_df,
            spec.key,
            spec.surrogate_key,
            table.notes.get(writes.LAST_KEY, 0),
            snapshot_scope,
        )
    return new_df.withColumns(load_time_assignment(table, load_time))
