"""Reports on inspections, violations and fines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import (
    date_key,
    date_from_key,
    truncate_to_date,
    timestamp_literal,
)
from starwright.functions.numbers import safe_divide
from starwright.operators.baskets import frequent_itemsets
from starwright.operators.groups import skew_safe_semi_join
from starwright.plans.inspections import (
    aggregate_citations,
    build_citations,
    employed_inspectors,
    get_fined_violations,
)
from starwright.sources.extracts import Sources
from starwright.sources.tables import (
    POLLUTERS,
    PROCEEDING_VIOLATIONS,
    PROCEEDINGS,
    VIOLATIONS,
)

MONTHLY_GRAIN = ("polluter_id", "inspector_id", "year", "month")


def filter_valid_proceedings(sources: Sources, proceedings: DataFrame) -> DataFrame:
    """Return the ``proceedings`` that reference a known polluter and an employed inspector."""
    with_known_polluter = proceedings.join(
        sources.ids(POLLUTERS), "polluter_id", "left_semi"
    )
    return skew_safe_semi_join(
        with_known_polluter, employed_inspectors(sources), ["inspector_id"]
    )


def build_monthly_citations(sources: Sources, proceedings: DataFrame) -> DataFrame:
    """Build the citations for the valid ``proceedings`` and add year and month columns."""
    citation_date = date_from_key("date_key")
    citations = build_citations(sources, filter_valid_proceedings(sources, proceedings))
    return citations.withColumns(
        {"year": F.year(citation_date), "month": F.month(citation_date)}
    )


def aggregate_proceeding_fines(sources: Sources) -> DataFrame:
    """Return the violation count (``cited``) and total ``fine`` per proceeding, omitting those with no violations."""
    by_proceeding = get_fined_violations(sources).groupBy("proceeding_id")
    return by_proceeding.agg(F.count("*").alias("cited"), F.sum("amount").alias("fine"))


def build_monthly_report(citations: DataFrame) -> DataFrame:
    """Compute the six fact measures by month. Distinct counts and averages cannot be rolled up from the daily grain."""
    return aggregate_citations(citations, MONTHLY_GRAIN)


def compute_restated_fines(old: Sources, new: Sources) -> DataFrame:
    """Compare each polluter's monthly fines between two source snapshots and break down the difference by cause.

    ``recorded_change`` covers proceedings missing from the old snapshot, ``tariff_change`` covers citations valid in
    both whose amount changed, and ``listing_change`` covers added or removed violations, polluters and inspectors.
    Null fines are treated as 0. The citations are read once and evaluated against both snapshots.
    """
    snapshots = {"old": old, "new": new}
    proceedings = new.table(PROCEEDINGS).dropna(subset="held_at")
    citations = new.table(PROCEEDING_VIOLATIONS)

    def join_snapshots(
        key: str, get_df: Callable[[Sources], DataFrame], value: Column
    ) -> DataFrame:
        """Return each id with its ``value`` in the old and new snapshots, or null where the id is absent."""
        old_df, new_df = (
            get_df(src).select(key, value.alias(f"{name}_{key}"))
            for name, src in snapshots.items()
        )
        return old_df.join(new_df, key, "full").hint("rebalance")

    def get_fine(snapshot: str) -> Column:
        """Return a citation's fine in the given snapshot, or null if the citation is not valid there."""
        is_valid = (
            F.col(f"{snapshot}_recorded")
            & F.col(f"{snapshot}_polluter_id")
            & F.col(f"{snapshot}_inspector_id")
        )
        return F.when(is_valid, F.col(f"{snapshot}_violation_id"))

    def sum_amount(amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias(name)

    was_recorded = F.col("recorded_at") < timestamp_literal(
        old.recorded_before or datetime.max
    )
    flagged_proceedings = (
        proceedings.withColumns(
            {"old_recorded": was_recorded, "new_recorded": F.lit(True)}
        )
        .join(
            join_snapshots("polluter_id", lambda src: src.ids(POLLUTERS), F.lit(True)),
            "polluter_id",
        )
        .join(
            join_snapshots("inspector_id", employed_inspectors, F.lit(True)),
            "inspector_id",
        )
    )
    tariffs = join_snapshots(
        "violation_id",
        lambda src: src.table(VIOLATIONS),
        F.coalesce("amount", F.lit(0)),
    )
    change = F.coalesce(get_fine("new"), F.lit(0)) - F.coalesce(
        get_fine("old"), F.lit(0)
    )
    in_both = get_fine("old").isNotNull() & get_fine("new").isNotNull()
    return (
        citations.join(tariffs, "violation_id")
        .join(flagged_proceedings, "proceeding_id")
        .filter(get_fine("old").isNotNull() | get_fine("new").isNotNull())
        .groupBy(
            "polluter_id",
            F.year("held_at").alias("year"),
            F.month("held_at").alias("month"),
        )
        .agg(
            sum_amount(get_fine("old"), "old_total"),
            sum_amount(F.when(~F.col("old_recorded"), change), "recorded_change"),
            sum_amount(F.when(in_both, change), "tariff_change"),
            sum_amount(
                F.when(F.col("old_recorded") & ~in_both, change), "listing_change"
            ),
            sum_amount(get_fine("new"), "new_total"),
        )
    )


def compute_proceeding_means(proceedings: DataFrame, fines: DataFrame) -> DataFrame:
    """Average :func:`aggregate_proceeding_fines` by day, weighting proceedings equally (unlike the fact table)."""
    return (
        proceedings.filter(F.col("held_at").isNotNull())
        .join(fines, "proceeding_id")
        .groupBy("polluter_id", "inspector_id", date_key("held_at").alias("date_key"))
        .agg(
            F.count("*").alias("num_proceedings"),
            F.avg("cited").alias("mean_violations"),
            safe_divide(F.sum("fine"), F.count("fine")).alias("mean_fine"),
        )
    )


def compute_inspector_workload(
    proceedings: DataFrame, fines: DataFrame, inspectors: DataFrame
) -> DataFrame:
    """Compute each inspector's yearly workload, fines and hit rate, including proceedings with no violations."""
    yearly = (
        proceedings.filter(F.col("held_at").isNotNull())
        .join(fines, "proceeding_id", "left")
        .groupBy("inspector_id", F.year("held_at").alias("year"))
        .agg(
            F.count("*").alias("num_proceedings"),
            F.count_distinct("polluter_id").alias("num_polluters"),
            F.count_if(F.col("cited").isNull()).alias("clean_proceedings"),
            F.coalesce(F.sum("fine"), F.lit(0))
            .cast("decimal(38,2)")
            .alias("total_fines"),
            safe_divide(F.count("cited"), F.count("*")).alias("hit_rate"),
        )
    )
    enriched = yearly.join(
        inspectors.select("inspector_id", "full_name", "specialty"), "inspector_id"
    )
    return enriched.select(
        "inspector_id", "year", "full_name", "specialty", *yearly.columns[2:]
    )


def find_repeat_offences(
    proceedings: DataFrame, citations: DataFrame, within_days: int = 365
) -> DataFrame:
    """Find the dates on which a polluter was cited again for the same violation within ``within_days`` days.

    Citations are first deduplicated by date, so each window partition has at most one row per calendar day.
    """
    offences = (
        citations.distinct()
        .join(proceedings, "proceeding_id")
        .select(
            "polluter_id",
            "violation_id",
            truncate_to_date("held_at").alias("offence_day"),
        )
        .dropna()
        .distinct()
    )
    window = Window.partitionBy("polluter_id", "violation_id").orderBy(
        F.unix_date("offence_day")
    )
    return offences.withColumns(
        {
            "previous_day": F.lag("offence_day").over(window),
            "earlier_days": F.count("*").over(window.rangeBetween(-within_days, -1)),
        }
    ).filter(F.col("earlier_days") > 0)


def find_frequent_violation_sets(
    citations: DataFrame,
    min_proceedings: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all sets of violations cited together that meet both support thresholds, as comma-separated ids."""
    basket_items = (
        citations.dropna()
        .selectExpr("proceeding_id AS basket", "violation_id AS item")
        .distinct()
    )
    return frequent_itemsets(basket_items, min_proceedings, min_support).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("violation_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("num_proceedings"),
    )
