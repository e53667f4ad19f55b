"""Streaming updates to the monthly inspections report from proceedings that often arrive late.

Distinct counts are not additive across batches, so citations are stored as they arrive and each
batch recomputes only the affected groups from those detail rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starwright.operators.groups import skew_safe_semi_join, build_range_filter
from starwright.operators.merge import upsert
from starwright.plans.inspections import MEASURES
from starwright.reports.inspections import (
    MONTHLY_GRAIN,
    build_monthly_citations,
    build_monthly_report,
)
from starwright.schema import ID, Field, Partition, TableSpec, required
from starwright.sources.extracts import Sources
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import PROCEEDING_VIOLATIONS
from starwright.streaming.batches import (
    batch_metadata,
    start_foreach_batch,
    is_batch_committed,
    commit_batch,
)
from starwright.warehouse import writes
from starwright.warehouse.namespace import Warehouse

_GRAIN = (
    required("polluter_id", ID),
    required("inspector_id", ID),
    required("year", "int"),
    required("month", "int"),
)
_BY_MONTH = Partition("month_key", "year * 100 + month")

SEEN_CITATIONS = TableSpec(
    "Stream_SeenCitations",
    fields=(
        *_GRAIN,
        required("proceeding_id", ID),
        Field("report_id", ID),
        required("violation_id", ID),
        Field("amount", "decimal(10,2)"),
    ),
    partition=_BY_MONTH,
)

LIVE_MONTHLY_REPORT = TableSpec(
    "Report_Monthly_Live", (*_GRAIN, *MEASURES), MONTHLY_GRAIN, partition=_BY_MONTH
)


def start_monthly_report(
    proceedings: DataFrame,
    warehouse: Warehouse,
    sources: Sources,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :data:`LIVE_MONTHLY_REPORT` from a stream of proceedings."""
    report = warehouse.table(LIVE_MONTHLY_REPORT, create=True)
    return start_foreach_batch(
        proceedings, report, partial(add_proceedings_batch, warehouse, sources), every
    )


def add_proceedings_batch(
    warehouse: Warehouse, sources: Sources, proceedings: DataFrame, batch_no: int
) -> None:
    """Store a batch's citations, then recompute the affected report groups."""
    citations, report = (
        warehouse.table(spec, create=True)
        for spec in (SEEN_CITATIONS, LIVE_MONTHLY_REPORT)
    )
    if is_batch_committed(report, batch_no):
        return
    sources = sources.narrowed(
        PROCEEDING_VIOLATIONS, build_range_filter(proceedings, "proceeding_id")
    )
    with Snapshot(
        SEEN_CITATIONS.conform(build_monthly_citations(sources, proceedings))
    ) as new_citations:
        commit_batch(citations, new_citations, batch_no)
        months = citations.partitions_of(new_citations)
        affected_citations = skew_safe_semi_join(
            citations.read(months), new_citations, MONTHLY_GRAIN
        )
        merged_df = upsert(
            report.read(months), build_monthly_report(affected_citations), MONTHLY_GRAIN
        )
        writes.replace_partitions(report, merged_df, months, batch_metadata(batch_no))
