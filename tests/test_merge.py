from __future__ import annotations

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.operators import merge
from starwright.operators.history import apply_scd2_extract, join_as_of
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted

TARGET_SCHEMA = "id int, colour string, loaded int"
SOURCE_SCHEMA = "id int, colour string"
HISTORY_SCHEMA = "id int, valid_from date, valid_to date, price int"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

tables = st.dictionaries(
    st.integers(0, 6), st.sampled_from(["red", "blue", None]), max_size=6
)


@settings(max_examples=12, deadline=None, database=None)
@given(stored=tables, source=tables, delete_missing=st.booleans())
def test_upsert_matches_dictionary_update(spark, stored, source, delete_missing):
    merged_df = merge.upsert(
        create_df(spark, TARGET_SCHEMA, *((*row, 0) for row in stored.items())),
        create_df(spark, SOURCE_SCHEMA, *source.items()),
        ["id"],
        {"loaded": F.lit(1)},
        delete_missing=delete_missing,
    )
    expected_colours = source if delete_missing else stored | source
    expected_rows = [
        (key, colour, int(key not in stored), key in source)
        for key, colour in expected_colours.items()
    ]
    assert collect_sorted(merged_df) == sort_rows(expected_rows)


def test_null_keys_never_match(spark):
    df = create_df(spark, SOURCE_SCHEMA, (None, "red"))
    assert collect_sorted(merge.upsert(df, df, ["id"])) == [
        (None, "red", False),
        (None, "red", True),
    ]
    assert collect_sorted(merge.find_new_rows(df, df, ["id"])) == [(None, "red")]


def test_update_matched_flags_unchanged_matches_and_does_not_insert(spark):
    target_df = create_df(
        spark, TARGET_SCHEMA, (1, "red", 0), (2, "blue", 0), (3, "grey", 0)
    )
    source_df = create_df(spark, SOURCE_SCHEMA, (1, None), (2, "blue"), (4, "green"))
    assert collect_sorted(merge.update_matched(target_df, source_df, ["id"])) == [
        (1, None, 0, True),
        (2, "blue", 0, True),
        (3, "grey", 0, False),
    ]


def test_update_changed_ignores_null_only_changes_unless_null_safe(spark):
    schema = "id int, phone string, city string, visits int"
    target_df = create_df(
        spark,
        schema,
        (1, None, "A", 1),
        (2, None, "A", 1),
        (3, "1", "Town", 1),
        (4, "1", "A", 1),
        (5, "1", "A", 1),
    )
    source_df = create_df(
        spark,
        schema,
        (1, "1", "A", 1),
        (2, "1", "B", 1),
        (3, "1", "TOWN ", 1),
        (4, None, "a", 2),
        (6, "1", "A", 1),
    )

    def run_update(null_safe: bool) -> list[tuple]:
        loaded_df = target_df.withColumn("loaded", F.lit(0))
        return collect_sorted(
            merge.update_changed(
                loaded_df, source_df, ["id"], {"loaded": F.lit(1)}, null_safe=null_safe
            )
        )

    common_rows = [
        (2, "1", "B", 1, 1, True),
        (3, "1", "Town", 1, 0, False),
        (4, None, "a", 2, 1, True),
        (5, "1", "A", 1, 0, False),
    ]
    assert run_update(null_safe=False) == [(1, None, "A", 1, 0, False), *common_rows]
    assert run_update(null_safe=True) == [(1, "1", "A", 1, 1, True), *common_rows]


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = create_df(spark, "a int, b int", (1, 2), (3, 4), (None, 5))
    swapped_df = merge.update_where(
        df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted(swapped_df) == [(None, 5, False), (2, 1, True), (3, 4, False)]


def test_upsert_preview_and_audit_use_exact_comparison(spark):
    target_df = create_df(
        spark, SOURCE_SCHEMA, (1, "red"), (2, None), (3, ""), (4, "gone")
    )
    source_df = create_df(
        spark, SOURCE_SCHEMA, (1, "RED"), (2, None), (3, None), (5, "new")
    )
    assert merge.preview_upsert(target_df, source_df, ["id"]).first().asDict() == {
        "inserted": 1,
        "changed": 2,
        "unchanged": 1,
        "target_only": 1,
        "rows_affected": 4,
    }
    overwritten_df = merge.overwritten_values(target_df, source_df, ["id"])
    assert collect_sorted(overwritten_df) == [
        (1, "colour", "red", "RED"),
        (3, "colour", "", None),
    ]


def test_scd2_closes_versions_reinserts_keys_and_is_idempotent(spark):
    history_df = create_df(spark, HISTORY_SCHEMA)
    extracts = [
        (JANUARY, [(1, 10), (2, 20), (3, None)]),
        (FEBRUARY, [(1, 11), (3, None)]),
        (MARCH, [(1, 11), (2, 20), (3, None)]),
        (MARCH, [(1, 11), (2, 20), (3, None)]),
    ]
    for as_of, prices in extracts:
        updated_df = apply_scd2_extract(
            history_df, create_df(spark, "id int, price int", *prices), ["id"], as_of
        )
        history_df = create_df(
            spark, HISTORY_SCHEMA, *collect_sorted(updated_df.drop(merge.AFFECTED))
        )
    assert collect_sorted(history_df) == [
        (1, JANUARY, FEBRUARY, 10),
        (1, FEBRUARY, None, 11),
        (2, JANUARY, FEBRUARY, 20),
        (2, MARCH, None, 20),
        (3, JANUARY, None, None),
    ]
    sales_df = create_df(
        spark,
        "id int, sold date",
        (1, JANUARY),
        (1, FEBRUARY),
        (2, FEBRUARY),
        (4, MARCH),
    )
    joined_df = join_as_of(sales_df, history_df, ["id"], "sold")
    assert collect_sorted(joined_df, "id", "price") == [
        (1, 10),
        (1, 11),
        (2, None),
        (4, None),
    ]


def test_scd2_same_day_correction_replaces_current_version(spark):
    history_df = create_df(spark, HISTORY_SCHEMA, (1, MARCH, None, 10))
    corrected_df = apply_scd2_extract(
        history_df, create_df(spark, "id int, price int", (1, 12)), ["id"], MARCH
    )
    assert collect_sorted(corrected_df) == [(1, MARCH, None, 12, True)]
