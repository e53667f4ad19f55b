"""Data quality checks. Violations are returned as DataFrames, so there is no limit on result size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import normalize_text
from starwright.operators.merge import union_by_name
from starwright.operators.spreading import repartition_by_key


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate matching rows with a null in any of the columns."""
    return reduce(or_, map(F.isnull, columns), F.lit(False))


def any_overlong(max_lengths: Mapping[str, int]) -> Column:
    """Return a predicate matching rows where any string exceeds its maximum length."""
    return reduce(
        or_,
        (F.length(name) > limit for name, limit in max_lengths.items()),
        F.lit(False),
    )


def any_outside_domain(domains: Mapping[str, Iterable[str]]) -> Column:
    """Return a predicate matching rows with any value outside its column's domain, ignoring case and trailing spaces."""
    conditions = (
        ~normalize_text(name).isin(
            [normalize_text(F.lit(value)) for value in domains[name]]
        )
        for name in domains
    )
    return reduce(or_, conditions, F.lit(False))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``total_rows`` and ``null_rows``, computed in a single scan."""
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in columns),
    )
    return counts_df.unpivot(
        "total_rows", list(columns), "column_name", "null_rows"
    ).select("column_name", "total_rows", "null_rows")


def find_missing_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per null value in ``columns``, with the affected column in ``column_name``."""
    null_cols = F.array(*(F.when(F.isnull(name), name) for name in columns))
    return df.filter(any_null(columns)).select(
        *id_cols, F.explode(F.array_compact(null_cols)).alias("column_name")
    )


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are ``missing`` (null in any key column) or ``duplicate``, with their ``row_count``."""
    violation_type = F.when(any_null(key), "missing").when(
        F.col("row_count") > 1, "duplicate"
    )
    counts_df = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return counts_df.withColumn("problem", violation_type).filter(
        F.col("problem").isNotNull()
    )


def find_orphan_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], tasks: int | None = None
) -> DataFrame:
    """Return non-null foreign keys with no parent row: ``column_name``, ``missing_id`` and ``row_count``.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid IDs. Each column is
    scanned separately and aggregated by ID before the join, so a hot key is looked up only once.
    ``tasks`` sets the number of partitions for each join.
    """

    def find_column_orphans(column: str) -> DataFrame:
        by_id = df.filter(F.isnotnull(column)).groupBy(
            F.col(column).alias("missing_id")
        )
        counts_df = by_id.agg(F.count("*").alias("row_count"))
        parent_df = parents[column].toDF("missing_id")
        return _find_unmatched_rows(counts_df, parent_df, tasks).select(
            F.lit(column).alias("column_name"), "*"
        )

    return union_by_name(map(find_column_orphans, parents))


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: Iterable[str]
) -> DataFrame:
    """Return rows whose value is not in ``allowed_values``, ignoring case and trailing spaces. Nulls are valid."""
    return df.filter(any_outside_domain({column: allowed_values}))


def find_overlong_text(
    df: DataFrame, max_lengths: Mapping[str, int], id_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per string that exceeds its limit: ``column_name``, ``actual_length`` and ``max_length``."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(name).alias("actual_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    return (
        df.filter(any_overlong(max_lengths))
        .select(*id_cols, F.inline(F.array(*length_structs)))
        .filter(F.col("actual_length") > F.col("max_length"))
    )


def find_out_of_range_values(
    df: DataFrame, types: Mapping[str, str], id_cols: Sequence[Column | str]
) -> DataFrame:
    """Return one row per value that fails to cast to its target type: ``column_name``, ``value`` and ``target_type``."""
    cast_failures = [
        F.when(
            F.col(name).isNotNull() & F.col(name).try_cast(sql_type).isNull(),
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).cast("string").alias("value"),
                F.lit(sql_type).alias("target_type"),
            ),
        )
        for name, sql_type in types.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*cast_failures))).filter(
        F.col("column_name").isNotNull()
    )


def _find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, tasks: int | None
) -> DataFrame:
    key = reference_df.columns
    if not tasks:
        return df.join(reference_df, key, "left_anti")
    # Spark would push an anti-join below the repartition that sizes it, but does not push down an outer join.
    flagged_df = repartition_by_key(
        reference_df.withColumn("_known", F.lit(True)), key, tasks
    )
    return (
        repartition_by_key(df, key, tasks)
        .join(flagged_df, key, "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )
