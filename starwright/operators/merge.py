"""Merge operators that compute a table's new state from a target and a source DataFrame.

Rows are joined on standard equality, so null keys never match. Columns missing from the source keep their
target values, while nulls in the source are treated as regular values. Operators that write rows add the
boolean column :data:`AFFECTED`, which loads use to count affected rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import text_differs
from starwright.operators.spreading import repartition_by_key

AFFECTED = "_affected"
CHANGED = "_changed"
_IN_SOURCE = "_in_source"
_IN_TARGET = "_in_target"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def find_new_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source.join(target.select(*key), list(key), "left_anti")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
    *,
    delete_missing: bool = False,
) -> DataFrame:
    """Update matched rows and insert unmatched ones; ``on_insert`` sets columns on inserted rows only.

    Target rows missing from the source are retained unless ``delete_missing`` is set.
    """
    joined_df = _join_target_and_source(
        target, source, key, "right" if delete_missing else "full"
    )
    return _apply_assignments(
        joined_df,
        target,
        _build_upsert_assignments(source, key, on_insert),
        F.col(_IN_SOURCE).isNotNull(),
    )


def upsert_with_changes(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like :func:`upsert`, but add a :data:`CHANGED` flag for rows that are new or differ in any column.

    The source is cast to the target's types first, so differences lost to rounding on write do not count as changes.
    """
    target_types = {
        name: sql_type for name, sql_type in target.dtypes if name in source.columns
    }
    source = source.select(
        *(
            F.col(f"`{name}`").cast(sql_type).alias(name)
            for name, sql_type in target_types.items()
        )
    )
    is_affected = F.col(_IN_SOURCE).isNotNull()
    is_changed = is_affected & (
        F.col(_IN_TARGET).isNull() | ~_all_columns_equal(source, key)
    )
    assignments = _build_upsert_assignments(source, key, on_insert)
    return _apply_assignments(
        _join_target_and_source(target, source, key, "full"),
        target,
        assignments,
        is_affected,
        is_changed.alias(CHANGED),
    )


def delete_by_key(
    target: DataFrame,
    deletes_df: DataFrame,
    key: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Delete a subset of the target's rows by key. Unlike in the other operators, key matching is null-safe.

    Spark picks its own partitioning for null-safe joins, so with ``tasks`` only keys containing a null use one.
    """
    if tasks:
        has_null_key = reduce(or_, map(F.isnull, key))
        remaining_df = find_new_rows(
            repartition_by_key(deletes_df, key, tasks),
            repartition_by_key(target.filter(~has_null_key), key, tasks),
            key,
        )
        return delete_by_key(
            target.filter(has_null_key), deletes_df.filter(has_null_key), key
        ).unionByName(remaining_df)
    join_conditions = [_target_col(name).eqNullSafe(_source_col(name)) for name in key]
    return target.alias("old").join(
        deletes_df.select(*key).alias("new"), join_conditions, "left_anti"
    )


def update_matched(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update every matched row, changed or not, without inserting new rows."""
    is_matched = F.col(_IN_SOURCE).isNotNull()
    return _apply_assignments(
        _join_target_and_source(target, source, key, "left"),
        target,
        _build_update_assignments(source, key, is_matched),
        is_matched,
    )


def update_changed(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    on_update: Mapping[str, Column] | None = None,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Update only the matched rows that changed, and set their ``on_update`` columns.

    String comparison ignores case and trailing spaces. A change to or from null is detected only
    if ``null_safe`` is set. If any column differs, all source values are copied to the row verbatim.
    """
    change_conditions = [
        _column_changed(name, sql_type, null_safe)
        for name, sql_type in source.dtypes
        if name not in key
    ]
    joined_df = _join_target_and_source(target, source, key, "left").withColumn(
        AFFECTED,
        F.col(_IN_SOURCE).isNotNull() & reduce(or_, change_conditions, F.lit(False)),
    )
    assignments = _build_update_assignments(source, key, F.col(AFFECTED))
    for name, value in (on_update or {}).items():
        assignments[name] = F.when(F.col(AFFECTED), value).otherwise(_target_col(name))
    return _apply_assignments(joined_df, target, assignments, F.col(AFFECTED))


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that match ``condition``. All expressions are evaluated against the pre-update values."""
    updated_columns = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return target.withColumns(
        {**updated_columns, AFFECTED: F.coalesce(condition, F.lit(False))}
    )


def preview_upsert(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Dry-run an upsert and return one row of inserted, changed, unchanged, target-only and affected row counts."""
    is_unchanged = _all_columns_equal(source, key)
    is_matched = F.col(_IN_SOURCE) & F.col(_IN_TARGET)
    return _join_target_and_source(target, source, key, "full").agg(
        F.count_if(F.col(_IN_TARGET).isNull()).alias("inserted"),
        F.count_if(is_matched & ~is_unchanged).alias("changed"),
        F.count_if(is_matched & is_unchanged).alias("unchanged"),
        F.count_if(F.col(_IN_SOURCE).isNull()).alias("target_only"),
        F.count(_IN_SOURCE).alias("rows_affected"),
    )


def overwritten_values(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per value an upsert would change: the key, ``column_name``, ``old_value`` and ``new_value``."""
    changes = [
        F.when(
            ~_target_col(name).eqNullSafe(_source_col(name)),
            F.struct(
                F.lit(name).alias("column_name"),
                _target_col(name).cast("string").alias("old_value"),
                _source_col(name).cast("string").alias("new_value"),
            ),
        )
        for name in source.columns
        if name not in key
    ]
    return (
        _join_target_and_source(target, source, key, "inner")
        .select(*key, F.inline(F.array(*changes)))
        .filter(F.col("column_name").isNotNull())
    )


def _target_col(name: str) -> Column:
    return F.col(f"old.`{name}`")


def _source_col(name: str) -> Column:
    return F.col(f"new.`{name}`")


def _all_columns_equal(source: DataFrame, key: Sequence[str]) -> Column:
    return reduce(
        and_,
        (
            _target_col(name).eqNullSafe(_source_col(name))
            for name in source.columns
            if name not in key
        ),
        F.lit(True),
    )


def _column_changed(name: str, sql_type: str, null_safe: bool) -> Column:
    old, new = _target_col(name), _source_col(name)
    if sql_type == "string":
        return text_differs(old, new, null_safe=null_safe)
    return ~old.eqNullSafe(new) if null_safe else F.coalesce(old != new, F.lit(False))


def _join_target_and_source(
    target: DataFrame, source: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join target and source, adding a flag per side that is true if that side has a row and null otherwise."""
    flagged_target = target.withColumn(_IN_TARGET, F.lit(True)).alias("old")
    flagged_source = source.withColumn(_IN_SOURCE, F.lit(True)).alias("new")
    return flagged_target.join(flagged_source, list(key), how)


def _build_update_assignments(
    source: DataFrame, key: Sequence[str], should_update: Column
) -> dict[str, Column]:
    non_key_columns = [name for name in source.columns if name not in key]
    return {
        name: F.when(should_update, _source_col(name)).otherwise(_target_col(name))
        for name in non_key_columns
    }


def _build_upsert_assignments(
    source: DataFrame, key: Sequence[str], on_insert: Mapping[str, Column] | None
) -> dict[str, Column]:
    insert_defaults = {
        name: F.when(F.col(_IN_TARGET), _target_col(name)).otherwise(value)
        for name, value in (on_insert or {}).items()
    }
    return _build_update_assignments(source, key, F.col(_IN_SOURCE)) | insert_defaults


def _apply_assignments(
    joined_df: DataFrame,
    target: DataFrame,
    assignments: Mapping[str, Column],
    is_affected: Column,
    *flags: Column,
) -> DataFrame:
    columns = [
        assignments[name].alias(name) if name in assignments else name
        for name in target.columns
    ]
    return joined_df.select(*columns, is_affected.alias(AFFECTED), *flags)
