"""Loads into tables with constraints: a batch with invalid rows is rejected in full, then retried without them."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import truncate_to_date, timestamp_literal
from starwright.plans.runs import LoadRun
from starwright.quality.rules import SPECIALTIES
from starwright.schema import ID, MONEY, Field, TableSpec, required, text
from starwright.session import run_concurrently
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import INSPECTORS, ORDER_HEADERS, TERRITORIES
from starwright.warehouse import writes
from starwright.warehouse.loads import upsert_dimension
from starwright.warehouse.namespace import Namespace
from starwright.warehouse.table import Table

GUARDED_TERRITORIES = TableSpec(
    "territories",
    fields=(
        required("territory_id", ID),
        text("territory_name", 50),
        text("country_region_code", 3),
        text("territory_group", 50),
        Field("sales_ytd", MONEY),
        Field("cost_ytd", MONEY),
    ),
    key=("territory_id",),
    unique=True,
    enforce_text_limits=True,
)
ORDER_DAYS = TableSpec(
    "order_days", (required("order_day", "date"),), key=("order_day",), unique=True
)
GUARDED_INSPECTORS = TableSpec(
    "inspectors",
    fields=(required("inspector_id", ID), text("specialty", allowed=SPECIALTIES)),
    key=("inspector_id",),
    unique=True,
)
NAMESPACE = Namespace("guarded", (GUARDED_TERRITORIES, ORDER_DAYS, GUARDED_INSPECTORS))


class BatchResult(NamedTuple):
    """Result of a batch write.

    ``rows_after_try`` is the table's row count after the first attempt, and ``stored_rows`` is its final row count.
    """

    offered_rows: int
    bad_rows: int
    accepted: bool
    rows_after_try: int
    stored_rows: int


def write_with_valid_rows_fallback(
    run: LoadRun,
    spec: TableSpec,
    df: DataFrame,
    write_fn: Callable[[Table, DataFrame], int],
) -> BatchResult:
    """Write ``df``, retrying without the reported invalid rows if validation fails. Each attempt is logged."""
    with Snapshot(df) as batch_df:
        input_count = batch_df.count()
        try:
            run.change(spec, lambda table: write_fn(table, batch_df))
        except writes.LoadValidationError as error:
            count_after_rejection = run.warehouse.read(spec).count()
            valid_df = error.without_offenders(batch_df)
            run.change(spec, lambda table: write_fn(table, valid_df))
            return BatchResult(
                input_count,
                input_count - valid_df.count(),
                False,
                count_after_rejection,
                run.warehouse.read(spec).count(),
            )
    stored_count = run.warehouse.read(spec).count()
    return BatchResult(input_count, 0, True, stored_count, stored_count)


def load_guarded_tables(
    run: LoadRun, recorded_since: datetime | None
) -> dict[str, BatchResult]:
    """Upsert the run's territories and inspectors, and append the dates of orders recorded since ``recorded_since``."""

    def upsert(table: Table, df: DataFrame) -> int:
        return upsert_dimension(table, df, run.load_time)

    headers = run.sources.table(ORDER_HEADERS)
    if recorded_since:
        headers = headers.filter(
            F.col("recorded_at") >= timestamp_literal(recorded_since)
        )
    batches = (
        (GUARDED_TERRITORIES, run.sources.table(TERRITORIES), upsert),
        (
            ORDER_DAYS,
            headers.select(truncate_to_date("order_date").alias("order_day"))
            .dropna()
            .distinct(),
            writes.append,
        ),
        (GUARDED_INSPECTORS, run.sources.table(INSPECTORS), upsert),
    )
    results = run_concurrently(
        run.sources.spark,
        lambda batch: write_with_valid_rows_fallback(run, *batch),
        batches,
    )
    return {
        spec.name: result for (spec, _, _), result in zip(batches, results, strict=True)
    }
