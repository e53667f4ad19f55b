from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from starwright.functions import dates, numbers, text
from starwright.schema import MONEY, WHOLE_AMOUNT, Field, TableSpec
from tests.building import create_df


def values(df, column) -> list:
    return [value for (value,) in df.select(column).collect()]


def test_date_keys_ignore_time_of_day_and_round_trip(spark):
    timestamps_df = create_df(
        spark,
        "at timestamp_ntz",
        ("2024-02-29 23:59:59.999999",),
        ("1999-12-31",),
        (None,),
    )
    keyed_df = timestamps_df.withColumn("key", dates.date_key("at"))
    assert values(keyed_df, "key") == [20240229, 19991231, None]
    assert values(keyed_df, dates.date_from_key("key")) == [
        date(2024, 2, 29),
        date(1999, 12, 31),
        None,
    ]


def test_days_between_counts_calendar_days(spark):
    before_midnight = "2024-01-01 23:59"
    midnight = "2024-01-02"
    intervals_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        (before_midnight, midnight),
        (midnight, before_midnight),
    )
    assert values(intervals_df, dates.days_between("a", "b")) == [1, -1]


def test_timestamp_literal_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2024, 9, 8, 0, 30, 0, 7)
    tz_aware_timestamp = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert values(spark.range(1), dates.timestamp_literal(dst_gap_timestamp)) == [
        dst_gap_timestamp
    ]
    assert values(spark.range(1), dates.timestamp_literal(tz_aware_timestamp)) == [
        datetime(2024, 1, 1, 10)
    ]


def test_warehouse_quarter_matches_in_python_and_sql(spark):
    dates.register_quarter_function(spark)
    months_df = create_df(
        spark,
        "moment timestamp_ntz",
        *((datetime(2024, month, 1),) for month in range(1, 13)),
        (None,),
    )
    expected = [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 4]
    assert values(months_df, dates.warehouse_quarter("moment")) == expected
    assert values(months_df, F.expr("warehouse_quarter(moment)")) == expected


def test_text_differs_ignores_case_and_trailing_spaces_but_not_accents(spark):
    cases = [
        ("Šmith", "šMITH  ", False, False),
        ("Smith", " Smith", True, True),
        ("Smith", "Šmith", True, True),
        ("Smith", "Smith\t", True, True),
        ("", None, False, True),
        (None, "Smith", False, True),
        (None, None, False, False),
    ]
    pairs_df = create_df(
        spark, "old string, new string, plain boolean, null_safe boolean", *cases
    )
    assert values(pairs_df, text.text_differs(pairs_df.old, pairs_df.new)) == values(
        pairs_df, "plain"
    )
    assert values(
        pairs_df, text.text_differs(pairs_df.old, pairs_df.new, null_safe=True)
    ) == values(pairs_df, "null_safe")


def test_contains_text_treats_wildcards_as_literals(spark):
    names_df = create_df(
        spark, "name string", ("OtHELLO",), ("Héllo",), ("H_llo",), (None,)
    )
    assert values(names_df, text.contains_text("name", "Hello")) == [
        True,
        False,
        False,
        None,
    ]
    assert values(names_df, text.contains_text("name", "h_l")) == [
        False,
        False,
        True,
        None,
    ]


def test_full_name_preserves_whitespace_and_propagates_nulls(spark):
    names_df = create_df(
        spark, "a string, b string", (" Ana", "Roe "), ("", "Roe"), (None, "Roe")
    )
    assert values(names_df, text.full_name("a", "b")) == [" Ana Roe ", " Roe", None]


def test_rounded_and_truncated_means_are_exact(spark):
    cases = [
        ("21.00", 2, 11, 10),
        ("-21.00", 2, -11, -10),
        ("10499999.99", 1_000_000, 10, 10),
        ("17", 5, 3, 3),
        (None, 0, None, None),
    ]
    totals_df = create_df(
        spark, "total decimal(20,2), n bigint, nearest bigint, truncated bigint", *cases
    )
    assert values(
        totals_df, numbers.rounded_mean(totals_df.total, totals_df.n)
    ) == values(totals_df, "nearest")
    assert values(
        totals_df, numbers.truncated_mean(totals_df.total, totals_df.n)
    ) == values(totals_df, "truncated")


def test_net_revenue_is_exact_at_input_type_limits(spark):
    lines_df = create_df(
        spark,
        "quantity int, list_price decimal(10,2), discount decimal(4,2)",
        (2**31 - 1, "99999999.99", "99.99"),
        (1, "5", None),
    )
    assert values(lines_df, numbers.net_revenue()) == [
        (2**31 - 1) * Decimal("99999999.99") * Decimal("-98.99"),
        None,
    ]


def test_safe_divide_returns_null_for_zero_denominator(spark):
    pairs_df = create_df(spark, "a int, b int", (1, 4), (1, 0))
    assert values(pairs_df, numbers.safe_divide(pairs_df.a, pairs_df.b)) == [0.25, None]


def test_is_one_of_accepts_empty_list(spark):
    assert values(spark.range(3), numbers.is_one_of("id", [2, -1])) == [
        False,
        False,
        True,
    ]
    assert values(spark.range(1), numbers.is_one_of("id", [])) == [False]


def test_conform_truncates_to_integers_and_rounds_decimals_half_away_from_zero(spark):
    spec = TableSpec(
        "T",
        (
            Field("a", "bigint"),
            Field("b", WHOLE_AMOUNT),
            Field("c", MONEY),
            Field("d", "string"),
        ),
    )
    df = create_df(
        spark,
        "d int, c decimal(38,6), b decimal(9,2), a decimal(9,2)",
        (2024, "-0.00005", "-2.5", "-2.99"),
    )
    assert tuple(spec.conform(df).first()) == (
        -2,
        Decimal(-3),
        Decimal("-0.0001"),
        "2024",
    )
