"""Checks that validate the source tables against :mod:`starwright.quality.rules`."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.text import normalize_text
from starwright.operators import checks
from starwright.operators.merge import union_by_name
from starwright.quality import rules
from starwright.schema import TableSpec
from starwright.session import run_concurrently
from starwright.sources.extracts import Sources
from starwright.sources.tables import INSPECTORS


def run_check_per_table(
    specs: Iterable[TableSpec], check_fn: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Run ``check_fn`` on each table and union the results, adding a ``table_name`` column."""
    return union_by_name(
        check_fn(spec).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in specs
    )


def null_counts(sources: Sources) -> DataFrame:
    """Count nulls in each column required by the fact tables. ``passed`` is true if the column has none."""

    def count_nulls(spec: TableSpec) -> DataFrame:
        return checks.null_counts(sources.table(spec), rules.REQUIRED_COLUMNS[spec])

    return run_check_per_table(rules.REQUIRED_COLUMNS, count_nulls).withColumn(
        "passed", F.col("null_rows") == 0
    )


def key_problems(sources: Sources) -> DataFrame:
    """Find null and duplicate values in the candidate business keys within each extract."""

    def check_candidate_key(spec: TableSpec) -> DataFrame:
        normalized_key = normalize_text(
            F.col(rules.CANDIDATE_KEYS[spec]).cast("string")
        )
        keys = sources.all_extracts(spec).select(
            "extract_no", normalized_key.alias("key_value")
        )
        return checks.find_key_violations(keys, ["extract_no", "key_value"])

    return run_check_per_table(rules.CANDIDATE_KEYS, check_candidate_key)


def orphaned_ids(sources: Sources) -> DataFrame:
    """Find foreign keys in the transaction tables with no matching parent row."""

    def get_parent_ids(parent: TableSpec | str) -> DataFrame:
        return (
            sources.code_list(parent).select(f"{parent}_id")
            if isinstance(parent, str)
            else sources.ids(parent)
        )

    def check_foreign_keys(spec: TableSpec) -> DataFrame:
        parents = {
            column: get_parent_ids(parent)
            for column, parent in rules.FOREIGN_KEYS[spec].items()
        }
        return checks.find_orphan_keys(sources.table(spec), parents)

    return run_check_per_table(rules.FOREIGN_KEYS, check_foreign_keys)


def find_invalid_specialties(sources: Sources) -> DataFrame:
    """Find inspectors in any extract whose specialty is not an allowed value."""
    return checks.find_domain_violations(
        sources.all_extracts(INSPECTORS), "specialty", rules.SPECIALTIES
    )


def find_length_violations(sources: Sources) -> DataFrame:
    """Find strings in any extract that exceed the maximum length of their target warehouse column."""

    def check_lengths(spec: TableSpec) -> DataFrame:
        id_columns = [F.col(spec.id_column).alias("row_id"), "extract_no"]
        return checks.find_overlong_text(
            sources.all_extracts(spec), rules.TEXT_LIMITS[spec], id_columns
        )

    return (
        run_check_per_table(rules.TEXT_LIMITS, check_lengths)
        .select(
            "table_name",
            "column_name",
            "row_id",
            "extract_no",
            "actual_length",
            "max_length",
        )
        .distinct()
    )


def find_out_of_range_numbers(sources: Sources) -> DataFrame:
    """Find transaction IDs and amounts that would overflow 32-bit ID columns or money columns."""

    def check_ranges(spec: TableSpec) -> DataFrame:
        id_columns = [F.col(spec.id_column).alias("row_id")]
        return checks.find_out_of_range_values(
            sources.table(spec), rules.NARROW_TYPES[spec], id_columns
        )

    return run_check_per_table(rules.NARROW_TYPES, check_ranges)


def write_check_results(sources: Sources, output_dir: str) -> dict[str, int]:
    """Run the checks relevant to a refresh and return the violation count for each.

    Results are written as Parquet under ``output_dir``, which should be a new directory.
    """
    violations = {
        "columns_with_nulls": null_counts(sources).filter(~F.col("passed")),
        "key_problems": key_problems(sources),
        "orphaned_ids": orphaned_ids(sources),
        "unlisted_specialties": find_invalid_specialties(sources),
        "overlong_texts": find_length_violations(sources),
    }

    def write_and_count(check_name: str) -> int:
        violations[check_name].write.parquet(f"{output_dir}/{check_name}")
        return sources.spark.read.parquet(f"{output_dir}/{check_name}").count()

    return dict(
        zip(
            violations,
            run_concurrently(sources.spark, write_and_count, violations),
            strict=True,
        )
    )
