"""Sales reconciliation: classify every order line as loaded into the fact table or rejected with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import month_key
from starwright.operators.merge import union_by_name
from starwright.operators.spreading import JoinPartitioner
from starwright.schema import Field, Partition, TableSpec, text
from starwright.sources.extracts import Sources
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import ORDER_HEADERS, ORDER_LINES, PRODUCTS, TERRITORIES
from starwright.warehouse import writes
from starwright.warehouse.table import Table

LOADED = "loaded"
_MEASURES = ("line_count", "total_quantity", "total_amount")

QUARANTINED_LINES = TableSpec(
    "Quarantine_OrderLines",
    fields=(
        *(Field(field.name, field.type) for field in ORDER_LINES.fields),
        text("outcome", required=True),
    ),
    partition=Partition("outcome"),
)


def classify_order_lines(sources: Sources) -> DataFrame:
    """Label each order line with its first rejection reason, or ``loaded`` if it has none.

    Orders and products are validated separately first, so the lines only go through two joins.
    """
    orders = _add_parent_exists_flag(
        sources.table(ORDER_HEADERS),
        sources.ids(TERRITORIES),
        "territory_id",
        "has_territory",
    ).select(
        "order_id",
        F.when(F.col("order_date").isNull(), "no_order_date")
        .when(F.col("has_territory").isNull(), "no_territory")
        .otherwise(LOADED)
        .alias("order_outcome"),
    )
    subcategories = sources.code_list("subcategory", "parent_id").withColumnRenamed(
        "parent_id", "category_id"
    )
    hierarchy = _add_parent_exists_flag(
        subcategories, sources.code_list("category"), "category_id", "has_category"
    )
    products = _add_parent_exists_flag(
        sources.table(PRODUCTS), hierarchy, "subcategory_id", "has_subcategory"
    ).select(
        "product_id",
        F.when(F.col("has_subcategory").isNull(), "no_subcategory")
        .when(F.col("has_category").isNull(), "no_category")
        .otherwise(LOADED)
        .alias("product_outcome"),
    )
    order_outcome = F.coalesce("order_outcome", F.lit("no_header"))
    product_outcome = F.coalesce("product_outcome", F.lit("no_product"))
    outcome = F.when(order_outcome == LOADED, product_outcome).otherwise(order_outcome)
    lines = sources.table(ORDER_LINES)
    partitioner = JoinPartitioner(lines)
    joined_df = partitioner.look_up(
        partitioner.join(lines, orders, ["order_id"], "left"),
        products,
        ["product_id"],
        "left",
    )
    return joined_df.select(*ORDER_LINES.columns, outcome.alias("outcome"))


def reconcile_sales(sources: Sources, quarantine_path: str) -> DataFrame:
    """Write rejected lines to ``quarantine_path`` and aggregate all lines by outcome and recorded month.

    Loaded totals are computed by subtracting the rejected lines from all lines, which avoids repeating the joins.
    """
    quarantine = Table(sources.spark, quarantine_path, QUARANTINED_LINES, create=True)
    with Snapshot(
        classify_order_lines(sources).filter(F.col("outcome") != LOADED)
    ) as rejected_lines:
        writes.replace(
            quarantine, rejected_lines, tasks=JoinPartitioner(rejected_lines).tasks
        )

    rejected_measures = _select_reconciliation_measures(quarantine.read())
    source_measures = _select_reconciliation_measures(
        sources.table(ORDER_LINES).withColumn("outcome", F.lit(LOADED))
    )
    reversals = rejected_measures.withColumns(
        {"outcome": F.lit(LOADED), **{name: -F.col(name) for name in _MEASURES}}
    )
    return (
        union_by_name([source_measures, reversals, rejected_measures])
        .groupBy("outcome", "recorded_month")
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        .filter(F.col("line_count") > 0)
    )


def _select_reconciliation_measures(lines: DataFrame) -> DataFrame:
    """Select each line's outcome, recorded month and measures for aggregation."""
    return lines.select(
        "outcome",
        month_key("recorded_at").alias("recorded_month"),
        F.lit(1).alias("line_count"),
        F.col("quantity").cast("bigint").alias("total_quantity"),
        F.col("line_total").alias("total_amount"),
    )


def _add_parent_exists_flag(
    child_df: DataFrame, parent_df: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true if the row's parent exists and null otherwise."""
    return child_df.join(
        parent_df.withColumn(flag_column, F.lit(True)), join_key, "left"
    )
