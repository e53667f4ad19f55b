"""Incremental fact loads that match a full refresh with deletes but recompute only the affected days or quarters.

A period is affected by new transactions, including late-arriving ones, and by rows that reference a member whose master
data has changed, such as a customer who has moved. The watermark of each source table and the master data version are
committed together with the fact rows. An interrupted update can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import (
    date_key,
    date_from_key,
    timestamp_literal,
    year_and_quarter,
)
from starwright.functions.numbers import is_one_of
from starwright.operators.groups import (
    covering_ranges,
    skew_safe_semi_join,
    build_range_filter,
)
from starwright.operators.merge import AFFECTED, find_new_rows, union_by_name, upsert
from starwright.operators.spreading import estimate_num_partitions
from starwright.plans.runs import LoadRun, StarSchema, Timeline
from starwright.schema import ID, TableSpec, required
from starwright.sources.arrivals import read_since_watermark
from starwright.sources.extracts import Sources
from starwright.sources.snapshot import Scratch, materialize
from starwright.warehouse import writes
from starwright.warehouse.links import with_dimension_keys
from starwright.warehouse.loads import (
    extend_calendar,
    insert_missing,
    load_time_assignment,
)
from starwright.warehouse.namespace import Warehouse
from starwright.warehouse.table import Table

WATERMARKS = "marks"
EDITION = "edition"

_LOOKUP_FIELDS = (
    required("lookup_no", "int"),
    required("id", ID),
    required("digest", "bigint"),
)


def update(
    star: StarSchema,
    sources: Sources,
    root: str,
    load_time: datetime,
    *,
    enforce_text_limits: bool = False,
) -> list[int]:
    """Overwrite the fact table's affected periods and return them as yyyyMMdd (daily) or yyyyQ (quarterly).

    The first call is a full load. Later calls reload the dimensions only if the master tables have changed, extend the
    calendar from the affected days, and rewrite only the partitions of affected quarters. If nothing has changed, no
    table is written.
    """
    sources.verify(star.reads)
    warehouse = Warehouse(
        sources.spark, root, star.namespace, enforce_text_limits=enforce_text_limits
    ).create()
    timeline = star.timeline
    fact_metadata = warehouse.table(star.fact.table).notes
    lookup_state = warehouse.table(
        TableSpec(f"{star.fact.table.name}_Lookups", _LOOKUP_FIELDS), create=True
    )
    master_version = sources.edition(star.reads)
    master_data_changed = master_version != fact_metadata.get(EDITION)
    # Change detection needs the lookup hashes the stored fact was built with; without them, fall back to a full load.
    needs_full_load = WATERMARKS not in fact_metadata or (
        master_data_changed
        and lookup_state.notes.get(EDITION) != fact_metadata[EDITION]
    )
    watermarks = {} if needs_full_load else fact_metadata[WATERMARKS]
    transaction_specs = filter(None, (timeline.table, timeline.detail))
    batches = {
        spec: read_since_watermark(sources.table(spec), watermarks.get(spec.name))
        for spec in transaction_specs
    }
    for spec, batch in batches.items():
        sources = sources.narrowed(spec, batch.is_read)
    commit_metadata = {
        WATERMARKS: {spec.name: batch.mark for spec, batch in batches.items()},
        EDITION: master_version,
    }

    run = LoadRun(warehouse, sources, load_time)
    if needs_full_load:
        run.load_together(star.dimensions)
        periods = _collect_periods(
            _get_distinct_days(sources.table(timeline.table), timeline)
        )
        run.change(
            star.fact.table,
            lambda fact: _overwrite_fact(star, run, fact, commit_metadata),
        )
    elif master_data_changed or any(batch.any for batch in batches.values()):
        with Scratch() as scope:
            source_changes = [(spec, batch.rows) for spec, batch in batches.items()]
            if master_data_changed:
                run.load_together(
                    load for load in star.dimensions if load.table != timeline.calendar
                )
                source_changes += _find_rows_with_changed_lookups(
                    star, sources, lookup_state, scope
                )
            affected_df = union_by_name(
                _resolve_timeline_rows(spec, df, sources, timeline)
                for spec, df in source_changes
            )
            days_df = materialize(_get_distinct_days(affected_df, timeline), scope)
            periods = _collect_periods(days_df)
            run.change(
                timeline.calendar,
                lambda calendar: _insert_missing_periods(
                    calendar, days_df, timeline, load_time
                ),
            )
            run.change(
                star.fact.table,
                lambda fact: _overwrite_periods(
                    star, run, fact, days_df, periods, commit_metadata
                ),
            )
    else:
        periods = []
        run.change(star.fact.table, lambda _fact: 0)
    if lookup_state.notes.get(EDITION) != master_version:
        writes.replace(
            lookup_state,
            _compute_lookup_hashes(star, sources, lookup_state),
            {EDITION: master_version},
        )
    return periods


def _compute_lookup_hashes(
    star: StarSchema, sources: Sources, lookup_state: Table
) -> DataFrame:
    """Compute a row hash for each id in each of the star schema's lookups."""
    hash_dfs = [lookup_state.spec.empty(sources.spark)]
    for lookup_no, lookup in enumerate(star.lookups):
        row_hash = F.xxhash64(F.to_json(F.struct("*")))
        hash_dfs.append(
            lookup.rows(sources)
            .select(F.lit(lookup_no), lookup.column, row_hash)
            .toDF(*lookup_state.spec.columns)
        )
    return union_by_name(hash_dfs)


def _find_rows_with_changed_lookups(
    star: StarSchema, sources: Sources, lookup_state: Table, scope: Scratch
) -> Iterator[tuple[TableSpec, DataFrame]]:
    """For each lookup with inserted, deleted or updated members, yield its table spec and the rows referencing them."""
    combined_hashes_df = lookup_state.read().union(
        _compute_lookup_hashes(star, sources, lookup_state)
    )
    changed_df = materialize(
        combined_hashes_df.groupBy(*combined_hashes_df.columns)
        .count()
        .filter(F.col("count") == 1),
        scope,
    )
    for (lookup_no,) in changed_df.select("lookup_no").distinct().collect():
        lookup = star.lookups[lookup_no]
        changed_ids_df = changed_df.filter(F.col("lookup_no") == lookup_no).select(
            F.col("id").alias(lookup.column)
        )
        yield lookup.table, skew_safe_semi_join(
            sources.table(lookup.table), changed_ids_df, [lookup.column]
        )


def _resolve_timeline_rows(
    spec: TableSpec, df: DataFrame, sources: Sources, timeline: Timeline
) -> DataFrame:
    """Return the parent rows of ``df`` in the timeline table, or ``df`` itself if ``spec`` is that table."""
    if spec == timeline.table:
        return df
    parent_id = timeline.table.id_column
    return skew_safe_semi_join(
        sources.table(timeline.table).filter(build_range_filter(df, parent_id)),
        df,
        [parent_id],
    )


def _collect_periods(days_df: DataFrame) -> list[int]:
    return sorted({day.period for day in days_df.collect()})


def _get_distinct_days(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the distinct non-null dates with their periods. The row count is bounded by the size of the calendar."""
    calendar_keys = [
        date_key(timeline.column).alias("date_key"),
        *year_and_quarter(timeline.column),
    ]
    dated_df = df.filter(F.isnotnull(timeline.column))
    return dated_df.select(
        F.expr(timeline.period).alias("period"), *calendar_keys
    ).distinct()


def _insert_missing_periods(
    calendar: Table, days_df: DataFrame, timeline: Timeline, load_time: datetime
) -> int:
    if not timeline.quarterly:
        return extend_calendar(calendar, days_df.select(date_from_key("date_key")))
    new_quarters_df = find_new_rows(
        calendar.read(),
        days_df.select(*calendar.spec.key).distinct(),
        calendar.spec.key,
    )
    return (
        0
        if new_quarters_df.isEmpty()
        else insert_missing(calendar, new_quarters_df, load_time)
    )


def _overwrite_fact(
    star: StarSchema, run: LoadRun, fact: Table, commit_metadata: writes.CommitMetadata
) -> int:
    source_df = star.fact.rows(run.sources, fact)
    merged_df = upsert(
        fact.read(),
        source_df,
        fact.spec.key,
        load_time_assignment(fact, run.load_time),
        delete_missing=True,
    )
    return writes.replace(
        fact,
        merged_df,
        commit_metadata,
        tasks=estimate_num_partitions(fact.spark, star.fact.size(run.sources)),
    )


def _overwrite_periods(
    star: StarSchema,
    run: LoadRun,
    fact: Table,
    days_df: DataFrame,
    periods: Sequence[int],
    commit_metadata: writes.CommitMetadata,
) -> int:
    """Recompute ``periods`` from all their source rows, deleting stale groups and leaving other days unchanged."""
    if not periods:
        fact.publish(fact.folders, commit_metadata)
        return 0
    timeline = star.timeline
    partitions = fact.partitions_of(
        with_dimension_keys(fact, days_df, only=[timeline.calendar])
    )
    (date_key_col,) = (
        ref.column for ref in fact.spec.links if ref.dimension == timeline.calendar
    )
    is_affected = (
        F.lit(True) if timeline.quarterly else is_one_of(date_key_col, periods)
    )
    sources = _filter_sources_by_period(periods, run.sources, timeline)
    existing_df = fact.read(partitions)
    source_df = star.fact.rows(sources, fact)
    merged_df = upsert(
        existing_df.filter(is_affected),
        source_df,
        fact.spec.key,
        load_time_assignment(fact, run.load_time),
        delete_missing=True,
    )
    unaffected_df = existing_df.filter(~is_affected).withColumn(AFFECTED, F.lit(False))
    tasks = estimate_num_partitions(
        fact.spark, max(existing_df.count(), star.fact.size(sources))
    )
    return writes.replace_partitions(
        fact,
        merged_df.unionByName(unaffected_df),
        partitions,
        commit_metadata,
        tasks=tasks,
    )


def _filter_sources_by_period(
    periods: Sequence[int], sources: Sources, timeline: Timeline
) -> Sources:
    """Filter out source rows that cannot fall in ``periods``, using time and id ranges for Parquet predicate pushdown."""
    range_filters = (
        F.col(timeline.column).between(
            timestamp_literal(datetime.combine(date.fromordinal(first_day), time.min)),
            timestamp_literal(datetime.combine(date.fromordinal(last_day), time.max)),
        )
        for first_day, last_day in covering_ranges(map(timeline.days_of, periods))
    )
    sources = sources.narrowed(
        timeline.table, reduce(or_, range_filters) & is_one_of(timeline.period, periods)
    )
    if not timeline.detail:
        return sources
    return sources.narrowed(
        timeline.detail,
        build_range_filter(sources.table(timeline.table), timeline.table.id_column),
    )
