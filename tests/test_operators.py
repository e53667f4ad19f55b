from __future__ import annotations

import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from starwright.operators import checks
from starwright.operators.baskets import frequent_pairs, frequent_itemsets
from starwright.operators.calendars import daily_calendar
from starwright.operators.components import connected_components
from starwright.operators.groups import top_per_group, with_group_totals
from starwright.operators.ordering import add_row_numbers, add_running_total
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return create_df(spark, "basket bigint, item bigint", *rows)


@pytest.mark.parametrize("input_partitions", [1, 5])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, input_partitions
):
    ids = [None, -(2**62), 2**62, *random.Random(1).sample(range(10**6), 500)]
    df = create_df(spark, "id bigint", *zip(ids)).repartition(input_partitions)
    numbered_df = add_row_numbers(df, ["id"], "key", after=2**40)
    assert collect_sorted(numbered_df) == [
        (value, 2**40 + row_number)
        for row_number, (value,) in enumerate(sort_rows(zip(ids)), start=1)
    ]


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        collect_sorted(add_row_numbers(create_df(spark, "id bigint"), ["id"], "key"))
        == []
    )


def test_running_total_preserves_decimal_precision(spark):
    amounts = [10**30 + offset for offset in range(200)]
    df = create_df(spark, "amount decimal(38,4)", *zip(amounts))
    totals_df = add_running_total(df, [F.desc("amount")], "amount", "before", "overall")
    expected = zip(reversed(amounts), accumulate(reversed(amounts), initial=0))
    assert collect_sorted(totals_df) == sorted(
        (amount, preceding_total, sum(amounts)) for amount, preceding_total in expected
    )


def test_calendar_covers_full_date_range_including_leap_day(spark):
    orders_df = create_df(
        spark, "at timestamp_ntz", ("2024-03-01 01:00",), (None,), ("2024-02-28 23:00",)
    )
    assert collect_sorted(daily_calendar(orders_df, "at")) == [
        (20240228, date(2024, 2, 28), 2024, 1, 2),
        (20240229, date(2024, 2, 29), 2024, 1, 2),
        (20240301, date(2024, 3, 1), 2024, 1, 3),
    ]
    assert collect_sorted(daily_calendar(orders_df.filter(F.isnull("at")), "at")) == []


def test_group_totals_are_added_to_every_row_with_non_null_key(spark):
    hot_key_rows = [(1, value) for value in range(100)]
    df = create_df(
        spark, "key int, value int", *hot_key_rows, (2, None), (2, 5), (2, 5), (None, 1)
    )
    totals_df = with_group_totals(
        df, ["key"], ["value"], total=(F.sum, "value"), least=(F.min, "value")
    )
    assert collect_sorted(totals_df) == [
        *((*row, 4950, 0) for row in hot_key_rows),
        (2, None, 10, 5),
        (2, 5, 10, 5),
        (2, 5, 10, 5),
    ]


def test_top_per_group_keeps_all_rows_of_groups_below_limit(spark):
    df = create_df(spark, "key int, value int", (1, 1), (1, 3), (1, 2), (2, -1))
    assert collect_sorted(top_per_group(df, ["key"], [F.desc("value")], 2, "rank")) == [
        (1, 2, 2),
        (1, 3, 1),
        (2, -1, 1),
    ]


def test_connected_components_match_naive_label_propagation(spark):
    rng = random.Random(2)
    shuffled_chain = list(pairwise(rng.sample(range(1000, 1100), 100)))
    ordered_chain = list(pairwise(range(2000, 2060)))
    hub_edges = [(3500, spoke) for spoke in range(3000, 3200)]
    edges = (
        [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
        + shuffled_chain
        + ordered_chain
        + hub_edges
    )
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    components_df = connected_components(
        create_df(
            spark, "a bigint, b bigint", *edges, *edges[:5], (9000, 9000), (9001, None)
        )
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


@pytest.mark.parametrize("min_baskets", [1, 3, 70])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    rng = random.Random(3)
    baskets = [range(60)] * 2 + [rng.sample(range(60), 30) for _ in range(4)]
    baskets += [rng.sample(range(6), rng.randint(1, 5)) for _ in range(250)]
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )

    pairs_df = frequent_pairs(
        make_baskets_df(spark, baskets), min_baskets, tile_items=7
    )
    expected_pairs = sorted(
        pair for pair, count in pair_counts.items() if count >= min_baskets
    )
    expected = [
        (a, b, pair_counts[a, b], item_counts[a], item_counts[b], len(baskets))
        for a, b in expected_pairs
    ]
    assert expected
    assert (
        collect_sorted(
            pairs_df,
            "item_a",
            "item_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            "all_baskets",
        )
        == expected
    )


def test_avoids_pair_explosion_for_single_large_basket(spark):
    items_df = spark.range(300_000).select(F.col("id").alias("item"))
    large_basket_df = items_df.withColumn("basket", F.lit(-1))
    two_item_baskets_df = items_df.withColumn("basket", F.expr("item div 2"))
    assert (
        frequent_pairs(large_basket_df.unionByName(two_item_baskets_df), 2).count()
        == 150_000
    )


def test_avoids_pair_explosion_for_many_large_baskets_of_frequent_items(spark):
    items_df = spark.range(200_000).select(F.col("id").alias("item"))
    large_baskets_df = items_df.withColumn("basket", -1 - F.expr("item div 20000"))
    two_item_baskets_df = items_df.withColumn(
        "basket", F.explode(F.expr("sequence(item div 2 * 4, item div 2 * 4 + 3)"))
    )
    counts_df = (
        frequent_pairs(large_baskets_df.unionByName(two_item_baskets_df), 5)
        .groupBy("pair_baskets")
        .count()
    )
    assert collect_sorted(counts_df) == [(5, 100_000)]


@pytest.mark.parametrize(
    ("min_baskets", "min_share", "needed"),
    [(5, Fraction(1, 1000), 5), (2, Fraction(7, 100), 7), (500, Fraction(0), 500)],
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, min_baskets, min_share, needed
):
    rng = random.Random(4)
    baskets = [sorted(rng.sample(range(8), rng.randint(1, 6))) for _ in range(90)] + [
        [100 + n] for n in range(10)
    ]
    itemset_counts = Counter(
        itemset
        for items in baskets
        for size in range(1, 7)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= needed
    )
    assert (
        collect_sorted(
            frequent_itemsets(make_baskets_df(spark, baskets), min_baskets, min_share)
        )
        == expected
    )


def test_null_checks(spark):
    df = create_df(
        spark, "id int, a int, b string", (1, None, None), (2, 1, ""), (3, None, "x")
    )
    assert collect_sorted(checks.null_counts(df, ["id", "a"])) == [
        ("a", 3, 2),
        ("id", 3, 0),
    ]
    assert collect_sorted(checks.null_counts(df.limit(0), ["a"])) == [("a", 0, 0)]
    assert collect_sorted(checks.find_missing_values(df, ["a", "b"], ["id"])) == [
        (1, "a"),
        (1, "b"),
        (3, "a"),
    ]


def test_key_checks(spark):
    df = create_df(spark, "a bigint, b int", (1, 1), (1, 1), (2, 1), (2, None))
    assert collect_sorted(checks.find_key_violations(df, ["a", "b"])) == [
        (1, 1, 2, "duplicate"),
        (2, None, 1, "missing"),
    ]
    parent_dfs = {
        "a": create_df(spark, "id bigint", (2,), (2,), (None,)),
        "b": create_df(spark, "id int", (1,)),
    }
    assert collect_sorted(checks.find_orphan_keys(df, parent_dfs)) == [("a", 1, 2)]


def test_domain_check_ignores_case_and_trailing_spaces(spark):
    df = create_df(
        spark, "value string", ("AIR  ",), (" air",), ("air\t",), ("",), (None,)
    )
    assert collect_sorted(checks.find_domain_violations(df, "value", ["Air"])) == [
        ("",),
        (" air",),
        ("air\t",),
    ]


def test_length_check_counts_code_points_and_range_check_detects_overflow(spark):
    df = create_df(
        spark,
        "id int, name string, n bigint",
        (1, "🚪🚪", 2**31 - 1),
        (2, "ab ", 2**31),
        (3, None, None),
    )
    assert collect_sorted(checks.find_overlong_text(df, {"name": 2}, ["id"])) == [
        (2, "name", 3, 2)
    ]
    assert collect_sorted(
        checks.find_out_of_range_values(df, {"n": "int"}, ["id"])
    ) == [(2, "n", "2147483648", "int")]
