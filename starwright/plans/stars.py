"""Registry of the five star schemas and the operations common to them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.merge import find_new_rows, union_by_name
from starwright.plans import inspections, retail, retail_basic, sales, shipments
from starwright.plans.runs import StarSchema, refresh
from starwright.sources.extracts import Sources
from starwright.warehouse.links import with_source_ids
from starwright.warehouse.namespace import Warehouse

ALL_STARS = (
    sales.STAR,
    shipments.STAR,
    retail_basic.STAR,
    retail.STAR,
    inspections.STAR,
)


def read_fact(
    spark: SparkSession, root: str, star: StarSchema, attributes: Sequence[str] = ()
) -> DataFrame:
    """Read a star's fact table with source IDs in place of surrogate keys, plus any dimension ``attributes``."""
    return with_source_ids(
        Warehouse(spark, root, star.namespace).table(star.fact.table),
        attributes=attributes,
    )


def compute_control_totals(
    spark: SparkSession, root: str, stars: Sequence[StarSchema] = ALL_STARS
) -> DataFrame:
    """Return one row per star with its fact table row count and the sum of its control measure."""
    return union_by_name(
        Warehouse(spark, root, star.namespace)
        .read(star.fact.table)
        .agg(
            F.lit(star.name).alias("star"),
            F.count("*").alias("fact_rows"),
            F.coalesce(F.sum(star.control_measure), F.lit(0))
            .cast("decimal(38,4)")
            .alias("control_total"),
        )
        for star in stars
    )


def pruning(star: StarSchema) -> StarSchema:
    """Return a copy of ``star`` whose fact load also deletes rows that the source no longer produces.

    A regular refresh retains these stale rows indefinitely, so a customer who moves is counted in two territories.
    The upsert and the delete are committed in a single step.
    """
    return replace(star, fact=replace(star.fact, delete_missing=True))


def refresh_and_prune(
    star: StarSchema, sources: Sources, root: str, load_time: datetime
) -> DataFrame:
    """Refresh a star with :func:`pruning` and return the deleted rows, keyed by source IDs."""
    warehouse = Warehouse(sources.spark, root, star.namespace)
    before_df = warehouse.table(star.fact.table, create=True).read()
    refresh([pruning(star)], sources, root, load_time)
    fact = warehouse.table(star.fact.table)
    return with_source_ids(fact, find_new_rows(fact.read(), before_df, fact.spec.key))
