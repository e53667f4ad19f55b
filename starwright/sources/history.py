"""The previous and current source extracts used by the built-in queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from starwright.sources.extracts import Sources

PREVIOUS_EXTRACT_TIME = datetime(2025, 6, 1)
CURRENT_EXTRACT_TIME = datetime(2026, 1, 1)


def previous_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Return extract 1 with the transactions recorded before its extraction time."""
    return Sources(
        spark, source_dir, extract_no=1, recorded_before=PREVIOUS_EXTRACT_TIME
    )


def current_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Return extract 2 with all transactions."""
    return Sources(spark, source_dir, extract_no=2)


def source_history(
    spark: SparkSession, source_dir: str
) -> list[tuple[Sources, datetime]]:
    """Return both extracts with their load times, oldest first."""
    return [
        (previous_sources(spark, source_dir), PREVIOUS_EXTRACT_TIME),
        (current_sources(spark, source_dir), CURRENT_EXTRACT_TIME),
    ]
