"""Slowly changing dimension (SCD Type 2) history for tracked attributes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.merge import AFFECTED


def apply_scd2_extract(
    history_df: DataFrame, extract_df: DataFrame, key: Sequence[str], as_of: date
) -> DataFrame:
    """Merge a full extract of the key and tracked columns, taken on ``as_of``, into an SCD Type 2 history.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while it is open.
    An open version is closed if its key was deleted or its values changed, and new values open a new version.
    Zero-length versions, which would open and close on the same day, are dropped. Closed versions pass
    through without a shuffle.
    """
    tracked_cols = [name for name in extract_df.columns if name not in key]
    is_open = F.col("valid_to").isNull()
    current_df = history_df.filter(is_open).select(
        *key, "valid_from", F.struct(*tracked_cols).alias("old")
    )
    joined_df = current_df.join(
        extract_df.select(*key, F.struct(*tracked_cols).alias("new")), list(key), "full"
    )

    is_changed = ~F.col("old").eqNullSafe(F.col("new"))
    as_of_date = F.lit(as_of)
    null_date = F.lit(None).cast("date")
    old_version = F.struct(
        "valid_from",
        F.when(is_changed, as_of_date).alias("valid_to"),
        F.col("old").alias("values"),
    )
    new_version = F.struct(
        as_of_date.alias("valid_from"),
        null_date.alias("valid_to"),
        F.col("new").alias("values"),
    )
    versions_df = (
        joined_df.select(
            *key,
            is_changed.alias(AFFECTED),
            F.inline(F.array(old_version, F.when(is_changed, new_version))),
        )
        .filter(
            F.col("values").isNotNull()
            & ~F.col("valid_from").eqNullSafe(F.col("valid_to"))
        )
        .select(*key, "valid_from", "valid_to", "values.*", AFFECTED)
    )
    return (
        history_df.filter(~is_open)
        .withColumn(AFFECTED, F.lit(False))
        .unionByName(versions_df)
    )


def build_history_from_snapshots(
    snapshots_df: DataFrame, key: Sequence[str], ts_col: str, value_col: str
) -> DataFrame:
    """Build a gapless SCD Type 2 history of ``value_col`` from dated table snapshots.

    A value is valid from its snapshot date until a later snapshot changes it; a snapshot missing the key has no effect.
    A key's first value also covers the period before its first snapshot, in a version flagged as ``backdated``.
    """
    window = Window.partitionBy(*key).orderBy(ts_col)
    lagged_df = snapshots_df.select(
        *key, ts_col, value_col, F.lag(F.struct(value_col)).over(window).alias("before")
    )
    changes_df = lagged_df.filter(
        ~F.col("before").eqNullSafe(F.struct(value_col))
    ).withColumn("day", F.col(ts_col).cast("date"))

    def build_version(start: Column, end: str, backdated: bool) -> Column:
        return F.struct(
            start.alias("valid_from"),
            F.col(end).alias("valid_to"),
            F.lit(backdated).alias("backdated"),
        )

    backdated_version = F.when(
        F.col("before").isNull(),
        build_version(F.lit("0001-01-01").cast("date"), "day", True),
    )
    versions = F.array_compact(
        F.array(backdated_version, build_version(F.col("day"), "next_day", False))
    )
    return changes_df.withColumn("next_day", F.lead("day").over(window)).select(
        *key, F.inline(versions), value_col
    )


def join_as_of(
    df: DataFrame, history_df: DataFrame, key: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the version valid on its ``date_col``, with nulls if there is no match.

    This is an equi-join on the key; a key has at most one version per extract.
    """
    versions_df = history_df.withColumnsRenamed(
        {name: f"_version_{name}" for name in key}
    )
    key_conditions = [F.col(name) == F.col(f"_version_{name}") for name in key]
    is_valid = (F.col("valid_from") <= F.col(date_col)) & (
        F.col("valid_to").isNull() | (F.col(date_col) < F.col("valid_to"))
    )
    return df.join(versions_df, [*key_conditions, is_valid], "left").drop(
        *(f"_version_{name}" for name in key)
    )
