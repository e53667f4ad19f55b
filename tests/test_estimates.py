"""Compare approximate aggregations with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from starwright.reports import queries
from starwright.reports.estimates import (
    QUANTILES,
    find_hot_keys,
    estimate_order_value_quantiles,
)
from starwright.sources.tables import ORDER_HEADERS
from tests.building import create_df, header, make_order_line, records_to_df
from tests.comparing import collect_sorted, sql_rows


@pytest.fixture(params=["large_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, folder):
    exact_rows = sql_rows(
        folder,
        """SELECT territory_id, period, count(DISTINCT customer_id)
           FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
                 FROM order_headers)
           WHERE customer_id IS NOT NULL AND territory_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = collect_sorted(queries.approx_distinct_buyers(spark, folder))
    for (*group, estimate), (*expected_group, exact_count) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_quantile_rank_error_is_within_half_a_percent(spark, large_folder):
    exact_rows = sql_rows(
        large_folder,
        """SELECT territory_id, year(order_date), list(value ORDER BY value)
           FROM order_headers
           JOIN (SELECT order_id, sum(line_total) AS value FROM order_lines GROUP BY ALL) USING (order_id)
           WHERE territory_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = collect_sorted(
        queries.approx_order_value_quantiles(spark, large_folder)
    )
    for (territory_id, year, order_count, *estimates), (*group, values) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert [territory_id, year, order_count] == [*group, len(values)]
        assert (
            estimates == sorted(estimates)
            and values[0] <= estimates[0]
            and estimates[-1] <= values[-1]
        )
        for estimate, probability in zip(estimates, QUANTILES.values(), strict=True):
            assert bisect_right(values, estimate) >= (probability - 0.005) * order_count
            assert bisect_left(values, estimate) <= (probability + 0.005) * order_count


def test_order_values_include_duplicate_lines_and_returns_but_not_incomplete_orders(
    spark, sources_of
):
    headers = [
        header(1),
        header(2),
        header(3),
        header(4),
        header(5, territory_id=None),
        header(6, order_date=None),
    ]
    amounts = [
        (1, "2.000001"),
        (1, "2.000001"),
        (2, "-3"),
        (3, "9"),
        (5, "99"),
        (6, "99"),
        (404, "99"),
    ]
    sources = sources_of(
        order_headers=headers,
        order_lines=[
            make_order_line(order_id, line_total=total) for order_id, total in amounts
        ],
    )
    quantiles_df = queries.approx_order_value_quantiles(spark, sources.folder)
    assert collect_sorted(quantiles_df) == [(1, 2024, 3, Decimal("4.000002"), 9, 9)]


def test_single_order_quantiles_preserve_decimal_precision(spark):
    value = Decimal("123456789012345.678901")
    order_values_df = create_df(
        spark, "order_id bigint, order_value decimal(38,6)", (1, value)
    )
    quantiles_df = estimate_order_value_quantiles(
        records_to_df(spark, ORDER_HEADERS, header(1)), order_values_df
    )
    assert collect_sorted(quantiles_df) == [(1, 2024, 1, value, value, value)]


def test_finds_hot_keys_in_transaction_tables(spark, folder):
    approx_counts = {
        (column, key): row_count
        for column, key, row_count in collect_sorted(
            queries.approx_hot_keys(spark, folder)
        )
    }
    for spec, column in queries.JOIN_KEYS:
        counts_sql = f"SELECT {column}, count(*) FROM {spec.name} WHERE {column} IS NOT NULL GROUP BY ALL"
        exact_counts = sql_rows(folder, counts_sql)
        total = sum(count for _, count in exact_counts)
        for key, count in exact_counts:
            if (estimate := approx_counts.pop((column, key), None)) is None:
                assert count < 0.01 * total
            else:
                assert count >= 0.005 * total and abs(estimate - count) <= 0.005 * total
    assert not approx_counts


def test_finds_hot_key_at_exactly_one_percent_among_unique_keys(spark):
    keys_df = spark.range(200_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS key"
    )
    [(_, key, estimate)] = collect_sorted(find_hot_keys(keys_df, "key"))
    assert key == -1 and abs(estimate - 2000) <= 1000


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            ["1", "100000000000.000001", "200000000000"],
            ["100000000000.000001", "200000000000", "200000000000"],
        ),
        (
            [f"-7{'0' * 15}.{step:06d}" for step in range(101)],
            [f"-7{'0' * 15}.{step:06d}" for step in (50, 10, 1)],
        ),
    ],
)
def test_quantiles_distinguish_values_beyond_double_precision(spark, values, expected):
    headers_df = records_to_df(spark, ORDER_HEADERS, *map(header, range(len(values))))
    order_values_df = create_df(
        spark, "order_id bigint, order_value decimal(38,6)", *enumerate(values)
    )
    assert collect_sorted(
        estimate_order_value_quantiles(headers_df, order_values_df), *QUANTILES
    ) == [tuple(map(Decimal, expected))]
