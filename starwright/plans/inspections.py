"""Inspections star schema: reports, proceedings, violations and fines by polluter, inspector and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import date_key
from starwright.functions.numbers import rounded_mean, truncated_mean
from starwright.operators.calendars import daily_calendar
from starwright.plans.runs import FactLoad, DimensionLoad, Lookup, StarSchema, Timeline
from starwright.schema import (
    ID,
    LOAD_TIME,
    TIMESTAMP,
    WHOLE_AMOUNT,
    Field,
    DimensionReference,
    TableSpec,
    partition_by_quarter,
    calendar,
    dimension,
    required,
    text,
)
from starwright.sources.extracts import Sources
from starwright.sources.tables import (
    EMPLOYEES,
    INSPECTORATE,
    INSPECTORS,
    POLLUTERS,
    PROCEEDING_VIOLATIONS,
    PROCEEDINGS,
    VIOLATIONS,
)
from starwright.warehouse.links import with_dimension_keys
from starwright.warehouse.namespace import Namespace
from starwright.warehouse.table import Table

GRAIN = ("polluter_id", "inspector_id", "date_key")

DIM_POLLUTER = dimension(
    "Dim_Polluter",
    surrogate_key="skey_polluter",
    key=("id",),
    fields=(
        required("id", ID),
        text("utn", 50),
        text("name", 50),
        text("address", 128),
        Field("registration_date", TIMESTAMP),
        LOAD_TIME,
    ),
)

DIM_INSPECTOR = dimension(
    "Dim_Inspector",
    surrogate_key="skey_inspector",
    key=("id",),
    fields=(
        required("id", ID),
        *(text(name, 128) for name in ("full_name", "ssn", "address", "specialty")),
        LOAD_TIME,
    ),
)

DIM_DATE = calendar("Dim_Date", "skey_date", ("year", "quarter", "month"))

MEASURES = (
    Field("num_reports", "bigint"),
    Field("num_proceedings", "bigint"),
    Field("num_distinct_violations", "bigint"),
    Field("total_sum_violations", WHOLE_AMOUNT),
    Field("avg_violations_per_proceeding", WHOLE_AMOUNT),
    Field("avg_sum_per_proceeding", WHOLE_AMOUNT),
)

FACT_REPORT = TableSpec(
    "Fact_Report",
    fields=(
        required("skey_polluter", ID),
        required("skey_inspector", ID),
        required("skey_date", "int"),
        *MEASURES,
        LOAD_TIME,
    ),
    key=("skey_polluter", "skey_inspector", "skey_date"),
    links=(
        DimensionReference("skey_polluter", DIM_POLLUTER, ("polluter_id",)),
        DimensionReference("skey_inspector", DIM_INSPECTOR, ("inspector_id",)),
        DimensionReference("skey_date", DIM_DATE, ("date_key",), drop_unknown=False),
    ),
    partition=partition_by_quarter("skey_date"),
)

NAMESPACE = Namespace(
    "inspections", (DIM_POLLUTER, DIM_INSPECTOR, DIM_DATE, FACT_REPORT)
)


def polluter_rows(sources: Sources) -> DataFrame:
    """Return the polluter dimension rows. ``utn`` is the tax number, which is not necessarily unique."""
    return sources.table(POLLUTERS).withColumnsRenamed(
        {"polluter_id": "id", "tax_number": "utn", "polluter_name": "name"}
    )


def employed_inspectors(sources: Sources) -> DataFrame:
    """Join inspectors to their employee records, dropping inspectors without one."""
    employees_df = sources.table(EMPLOYEES).withColumnRenamed(
        "employee_id", "inspector_id"
    )
    return sources.table(INSPECTORS).join(employees_df, "inspector_id")


def inspector_rows(sources: Sources) -> DataFrame:
    """Return the inspector dimension rows from :func:`employed_inspectors`. ``ssn`` is the national id."""
    return employed_inspectors(sources).withColumnsRenamed(
        {"inspector_id": "id", "national_id": "ssn"}
    )


def proceeding_days(sources: Sources) -> DataFrame:
    """Return one calendar row per day from the first proceeding to the last."""
    return daily_calendar(sources.table(PROCEEDINGS), "held_at")


def get_fined_violations(sources: Sources) -> DataFrame:
    """Return one row per citation that has a match in the violations table, with its fine ``amount``."""
    return sources.table(PROCEEDING_VIOLATIONS).join(
        sources.table(VIOLATIONS), "violation_id"
    )


def build_citations(sources: Sources, proceedings_df: DataFrame) -> DataFrame:
    """Join :func:`get_fined_violations` to dated proceedings, adding the report, polluter, inspector and ``date_key``."""
    dated_df = proceedings_df.filter(F.col("held_at").isNotNull()).select(
        "proceeding_id",
        "report_id",
        "polluter_id",
        "inspector_id",
        date_key("held_at").alias("date_key"),
    )
    return get_fined_violations(sources).join(dated_df, "proceeding_id")


def aggregate_citations(citations_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`build_citations` into the six :data:`MEASURES` at the given grain.

    Both averages are weighted by citation count, so a proceeding with n citations has weight n.

    Grouping sets pre-aggregate each group by report, by violation and by proceeding in one pass. Counting
    the subtotal rows gives the distinct counts, and the per-proceeding subtotals provide the inputs for the
    averages. No task has to hold all the citations of a group or proceeding.
    """
    distinct_count_columns = ("report_id", "violation_id", "proceeding_id")
    subtotals_df = citations_df.groupingSets(
        [[*grain, name] for name in distinct_count_columns],
        *grain,
        *distinct_count_columns,
    ).agg(F.count("*").alias("citations"), F.sum("amount").alias("fine"))
    is_proceeding_subtotal = F.col("proceeding_id").isNotNull()
    citation_count = F.when(
        is_proceeding_subtotal, F.col("citations").cast(WHOLE_AMOUNT)
    )
    fine = F.when(is_proceeding_subtotal, F.col("fine"))
    mean_citation_count = truncated_mean(
        F.sum(citation_count * citation_count), F.sum(citation_count)
    )
    mean_fine = rounded_mean(
        F.sum(citation_count * fine), F.sum(F.when(fine.isNotNull(), citation_count))
    )
    return subtotals_df.groupBy(*grain).agg(
        F.count("report_id").alias("num_reports"),
        F.count("proceeding_id").alias("num_proceedings"),
        F.count("violation_id").alias("num_distinct_violations"),
        F.sum(fine).cast(WHOLE_AMOUNT).alias("total_sum_violations"),
        mean_citation_count.cast(WHOLE_AMOUNT).alias("avg_violations_per_proceeding"),
        mean_fine.cast(WHOLE_AMOUNT).alias("avg_sum_per_proceeding"),
    )


def fact_rows(sources: Sources, fact: Table) -> DataFrame:
    """Return the daily measures for known polluters and inspectors, excluding proceedings without citations."""
    return with_dimension_keys(
        fact,
        aggregate_citations(
            build_citations(sources, sources.table(PROCEEDINGS)), GRAIN
        ),
    )


POLLUTER_LOAD = DimensionLoad(DIM_POLLUTER, polluter_rows)
INSPECTOR_LOAD = DimensionLoad(DIM_INSPECTOR, inspector_rows)
DATE_LOAD = DimensionLoad(DIM_DATE, proceeding_days)
FACT_LOAD = FactLoad(FACT_REPORT, fact_rows)

STAR = StarSchema(
    "inspections",
    NAMESPACE,
    reads=INSPECTORATE,
    dimensions=(POLLUTER_LOAD, INSPECTOR_LOAD, DATE_LOAD),
    fact=FACT_LOAD,
    timeline=Timeline(PROCEEDINGS, "held_at", DIM_DATE),
    control_measure="total_sum_violations",
    lookups=(
        Lookup(PROCEEDINGS, "polluter_id", lambda sources: sources.ids(POLLUTERS)),
        Lookup(
            PROCEEDINGS,
            "inspector_id",
            lambda sources: employed_inspectors(sources).select("inspector_id"),
        ),
        Lookup(
            PROCEEDING_VIOLATIONS,
            "violation_id",
            lambda sources: sources.table(VIOLATIONS),
        ),
    ),
)
