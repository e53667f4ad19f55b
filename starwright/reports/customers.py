"""Customer reports: cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.components import connected_components
from starwright.operators.groups import with_group_totals
from starwright.sources.snapshot import Scratch


def compute_cohort_retention(headers: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Compute customer retention by first-order quarter and number of quarters elapsed.

    Orders are first deduplicated to one row per customer and quarter, so the number of quarters bounds the
    size of every window partition.
    """
    quarter_index = F.year("order_date") * 4 + F.quarter("order_date") - 1
    cohort_activity = (
        headers.filter(F.col("order_date").isNotNull())
        .select("customer_id", quarter_index.alias("period"))
        .distinct()
        .join(customer_ids, "customer_id", "left_semi")
        .withColumn("cohort", F.min("period").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", (F.col("period") - F.col("cohort")).alias("quarters_later"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        F.expr("cohort div 4").cast("int").alias("cohort_year"),
        (F.pmod("cohort", F.lit(4)) + 1).alias("cohort_quarter"),
        "quarters_later",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def resolve_customer_identities(
    customers: DataFrame, snapshot_scope: Scratch | None = None
) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared email or phone number.

    ``group_id`` is the group's smallest customer ID. Each account is linked only to the smallest ID with
    the same contact value, so a value shared by n accounts produces n edges rather than n squared.
    """
    cleaned = customers.select(
        "customer_id",
        F.lower(F.trim("email")).alias("email"),
        F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
    )
    contacts = cleaned.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).filter(F.col("contact") != "")
    edges = with_group_totals(
        contacts, ["kind", "contact"], ["customer_id"], first_id=(F.min, "customer_id")
    )
    parents = connected_components(
        edges.select("customer_id", "first_id"), snapshot_scope
    )
    customer_parents = parents.withColumnRenamed("node", "customer_id")
    members = customers.join(customer_parents, "customer_id", "left").select(
        "customer_id", F.coalesce("parent", "customer_id").alias("group_id")
    )
    members_with_size = with_group_totals(
        members, ["group_id"], ["customer_id"], group_size=(F.sum, F.lit(1))
    )
    return members_with_size.select("customer_id", "group_id", "group_size")
