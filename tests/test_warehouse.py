"""Tests for warehouse tables, pre-publish validation, and the run log."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwright.folders import TemporaryFolder
from starwright.functions.dates import utc_now
from starwright.schema import (
    ID,
    LOAD_TIME,
    Field,
    DimensionReference,
    Partition,
    TableSpec,
    calendar,
    dimension,
    required,
    text,
)
from starwright.session import run_concurrently
from starwright.sources.snapshot import Scratch, materialize
from starwright.warehouse import loads, writes
from starwright.warehouse.links import with_dimension_keys, with_source_ids
from starwright.warehouse.namespace import Namespace, Warehouse
from starwright.warehouse.table import Table
from starwright.warehouse.writes import LoadValidationError
from tests.building import FIRST_LOAD, SECOND_LOAD, create_df
from tests.comparing import collect_sorted

PAINTS = dimension(
    "Paints", "skey", ("id",), (required("id", ID), text("colour", 5), LOAD_TIME)
)
USAGE = TableSpec(
    "Usage",
    (
        required("skey_paint", ID),
        required("year", "int"),
        required("litres", "int"),
        LOAD_TIME,
    ),
    key=("skey_paint", "year"),
    links=(DimensionReference("skey_paint", PAINTS, ("paint_id",)),),
    partition=Partition("year"),
)
STOCK = TableSpec(
    "Stock",
    (required("year", "int"), Field("tins", "int")),
    partition=Partition("year"),
)
WORKSHOP = Namespace("workshop", (PAINTS, USAGE, STOCK))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path), WORKSHOP).create()


def make_paints_df(spark, *rows):
    return create_df(spark, "id bigint, colour string", *rows)


def make_usage_df(fact: Table, *rows):
    return with_dimension_keys(
        fact, create_df(fact.spark, "paint_id bigint, year int, litres bigint", *rows)
    )


def test_new_tables_are_empty_with_declared_schema(warehouse):
    assert collect_sorted(warehouse.row_counts()) == [
        ("Paints", 0),
        ("Stock", 0),
        ("Usage", 0),
    ]
    assert warehouse.read(PAINTS).dtypes == [
        (field.name, field.type) for field in PAINTS.fields
    ]
    assert collect_sorted(warehouse.log.read()) == []


def test_open_fails_on_missing_table_or_schema_mismatch(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{warehouse.location}-misspelt", PAINTS)
    with pytest.raises(ValueError, match="declared as"):
        warehouse.table(replace(PAINTS, fields=(*PAINTS.fields, text("finish"))))


def test_table_spec_rejects_unknown_key_column():
    with pytest.raises(ValueError, match="shade"):
        replace(PAINTS, key=("shade",))


def test_upsert_preserves_keys_load_times_and_rows_missing_from_source(
    spark, warehouse
):
    loads.upsert_dimension(
        warehouse.table(PAINTS),
        make_paints_df(spark, (30, "grey"), (10, "red"), (20, "blue")),
        FIRST_LOAD,
    )
    source_df = make_paints_df(spark, (5, "green"), (10, None), (20, "blue"))
    for _ in range(2):
        assert (
            loads.upsert_dimension(
                warehouse.create().table(PAINTS), source_df, SECOND_LOAD
            )
            == 3
        )
        assert collect_sorted(warehouse.read(PAINTS)) == [
            (1, 10, None, FIRST_LOAD),
            (2, 20, "blue", FIRST_LOAD),
            (3, 30, "grey", FIRST_LOAD),
            (4, 5, "green", SECOND_LOAD),
        ]


def test_insert_only_load_does_not_rewrite_existing_files(spark, warehouse):
    table = warehouse.table(PAINTS)
    loads.insert_missing(table, make_paints_df(spark, (10, "red")), FIRST_LOAD)
    initial_files = set(table.read().inputFiles())
    assert (
        loads.insert_missing(
            table, make_paints_df(spark, (10, "pink"), (5, "green")), SECOND_LOAD
        )
        == 1
    )
    version = table.version
    assert (
        loads.insert_missing(table, make_paints_df(spark, (5, "lime")), SECOND_LOAD)
        == 0
        and table.version == version
    )
    assert loads.insert_values(table, [{"id": -1}], SECOND_LOAD) == 1
    assert initial_files < set(table.read().inputFiles())
    assert collect_sorted(table.read(), "skey", "id", "colour") == [
        (1, 10, "red"),
        (2, 5, "green"),
        (3, -1, None),
    ]


def test_surrogate_keys_of_deleted_rows_are_not_reused(spark, warehouse):
    table = warehouse.table(PAINTS)
    loads.insert_missing(
        table, make_paints_df(spark, (10, "red"), (20, "blue")), FIRST_LOAD
    )
    writes.replace(table, table.read().filter(F.col("id") == 10))
    loads.insert_missing(table, make_paints_df(spark, (30, "grey")), SECOND_LOAD)
    assert collect_sorted(table.read(), "skey", "id") == [(1, 10), (3, 30)]


@pytest.mark.parametrize(
    ("source", "finding"),
    [
        ([(10, "red"), (10, "pink")], ("duplicate key", "id", '{"id":10}')),
        ([(10, "red"), (10, "red")], ("duplicate key", "id", '{"id":10}')),
        ([(11, "red"), (11, "red")], ("duplicate key", "id", '{"id":11}')),
        ([(None, "red")], ("missing value", "id", "{}")),
        ([(11, "ochre"), (12, "yellow")], ("text too long", "colour", '{"id":12}')),
    ],
)
def test_single_invalid_row_fails_entire_load(spark, tmp_path, source, finding):
    warehouse = Warehouse(
        spark, str(tmp_path), WORKSHOP, enforce_text_limits=True
    ).create()
    loads.upsert_dimension(
        warehouse.table(PAINTS), make_paints_df(spark, (10, "red")), FIRST_LOAD
    )
    with pytest.raises(LoadValidationError, match=finding[0]) as exc_info:
        loads.upsert_dimension(
            warehouse.table(PAINTS),
            make_paints_df(spark, (20, "blue"), *source),
            SECOND_LOAD,
        )
    assert collect_sorted(exc_info.value.violations) == [finding]
    assert collect_sorted(warehouse.read(PAINTS)) == [(1, 10, "red", FIRST_LOAD)]

    loads.upsert_dimension(
        warehouse.table(PAINTS), make_paints_df(spark, (20, "blue")), SECOND_LOAD
    )
    assert collect_sorted(warehouse.read(PAINTS), "skey", "id") == [(1, 10), (2, 20)]


def test_before_publish_hook_receives_staged_rows_and_can_abort_write(spark, warehouse):
    def validate_non_negative_stock(staged_df) -> None:
        if not staged_df.filter(F.col("tins") < 0).isEmpty():
            raise ValueError("negative stock")

    stock = warehouse.table(replace(STOCK, before_publish=validate_non_negative_stock))
    writes.replace(stock, create_df(spark, STOCK.ddl, (2024, 1)))
    with pytest.raises(ValueError, match="negative stock"):
        writes.replace(stock, create_df(spark, STOCK.ddl, (2024, -1)))
    assert collect_sorted(warehouse.read(STOCK)) == [(2024, 1)]


def test_long_text_is_stored_untruncated_by_default(spark, warehouse):
    loads.upsert_dimension(
        warehouse.table(PAINTS), make_paints_df(spark, (1, "ultramarine")), FIRST_LOAD
    )
    assert collect_sorted(warehouse.read(PAINTS), "colour") == [("ultramarine",)]


def test_fact_stores_surrogate_keys_and_replaces_measures(spark, warehouse):
    loads.upsert_dimension(
        warehouse.table(PAINTS), make_paints_df(spark, (10, "red")), FIRST_LOAD
    )
    fact = warehouse.table(USAGE)
    assert (
        loads.upsert_fact(
            fact,
            make_usage_df(fact, (10, 2023, 1), (10, 2024, 2), (99, 2024, 3)),
            FIRST_LOAD,
        )
        == 2
    )
    assert (
        loads.upsert_fact(
            fact, make_usage_df(fact, (10, 2024, 5), (10, 2025, 6)), SECOND_LOAD
        )
        == 2
    )
    assert collect_sorted(fact.read()) == [
        (1, 2023, 1, FIRST_LOAD),
        (1, 2024, 5, FIRST_LOAD),
        (1, 2025, 6, SECOND_LOAD),
    ]
    assert (
        collect_sorted(
            with_source_ids(fact, attributes=["colour"]), "paint_id", "colour"
        )
        == [(10, "red")] * 3
    )


def test_unchanged_dimension_is_validated_but_not_rewritten(spark, warehouse):
    table = warehouse.table(PAINTS)
    rows = [(10, "ultramarine"), (20, None)]
    loads.upsert_dimension(table, make_paints_df(spark, *rows, (30, "red")), FIRST_LOAD)
    initial_files = set(Path(table.path).rglob("*"))
    assert loads.upsert_dimension(table, make_paints_df(spark, *rows), SECOND_LOAD) == 2
    assert set(Path(table.path).rglob("*")) == initial_files
    with pytest.raises(LoadValidationError, match="duplicate key"):
        loads.upsert_dimension(
            table, make_paints_df(spark, *rows, rows[0]), SECOND_LOAD
        )
    strict_table = table.neighbour(replace(PAINTS, enforce_text_limits=True))
    with pytest.raises(LoadValidationError, match="text too long"):
        loads.upsert_dimension(strict_table, make_paints_df(spark, *rows), SECOND_LOAD)


def test_fact_upsert_rewrites_only_changed_partitions(spark, root):
    fact = Table(spark, root, replace(USAGE, links=()), create=True)

    def upsert(*rows, **options) -> int:
        source_df = create_df(
            spark, "skey_paint bigint, year int, litres double", *rows
        )
        return loads.upsert_fact(
            fact, source_df, SECOND_LOAD if fact.folders else FIRST_LOAD, **options
        )

    upsert((1, 2022, 1.0), (1, 2023, 2.0), (1, 2024, 3.0), (2, 2024, 4.0))
    initial_files = set(Path(fact.path).rglob("*"))
    unaffected_folders = fact.folders_of([2022])
    assert upsert((1, 2022, 1.0), (1, 2023, 2.4)) == 2
    assert loads.upsert_fact(fact, fact.spec.empty(spark), SECOND_LOAD) == 0
    assert set(Path(fact.path).rglob("*")) == initial_files

    assert (
        upsert(
            (1, 2022, 1.0),
            (1, 2024, 9.0),
            (2, 2024, 4.0),
            (1, 2025, 5.0),
            delete_missing=True,
        )
        == 4
    )
    assert (
        fact.folders_of([2022]) == unaffected_folders and fact.folders_of([2023]) == []
    )
    expected = [
        (1, 2022, 1, FIRST_LOAD),
        (1, 2024, 9, FIRST_LOAD),
        (1, 2025, 5, SECOND_LOAD),
        (2, 2024, 4, FIRST_LOAD),
    ]
    with pytest.raises(LoadValidationError, match="missing value"):
        upsert((1, 2022, None))
    assert collect_sorted(fact.neighbour(fact.spec).read()) == expected


def test_fact_upsert_removes_moved_row_from_old_partition(spark, root):
    stock = Table(spark, root, replace(STOCK, key=("tins",)), create=True)
    writes.replace(
        stock, create_df(spark, STOCK.ddl, (2023, 1), (2023, 2), (2022, None))
    )
    assert (
        loads.upsert_fact(
            stock,
            create_df(spark, STOCK.ddl, (2024, 1), (2023, 2)),
            FIRST_LOAD,
            delete_missing=True,
        )
        == 2
    )
    assert collect_sorted(stock.read()) == [(2023, 2), (2024, 1)]


def test_fact_with_unknown_foreign_key_is_rejected(spark, warehouse):
    with pytest.raises(LoadValidationError) as exc_info:
        writes.replace(
            warehouse.table(USAGE), create_df(spark, USAGE.ddl, (7, 2024, 1, None))
        )
    assert collect_sorted(exc_info.value.violations) == [
        ("unknown key", "skey_paint", '{"missing_id":7}')
    ]
    assert collect_sorted(warehouse.read(USAGE)) == []


def test_numeric_overflow_aborts_write(spark, warehouse):
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        writes.replace(
            warehouse.table(STOCK),
            create_df(spark, "year int, tins bigint", (2024, 2**31)),
        )
    assert collect_sorted(warehouse.read(STOCK)) == []


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    stock = warehouse.table(STOCK)
    writes.replace(
        stock, create_df(spark, STOCK.ddl, (24, 0), (2023, 1), (2024, 2), (2025, 3))
    )
    unaffected_files = stock.read([24, 2023]).inputFiles()
    writes.replace_partitions(
        stock, create_df(spark, STOCK.ddl, (2024, 9)), [2024, 2025]
    )
    assert collect_sorted(stock.read()) == [(24, 0), (2023, 1), (2024, 9)]
    assert sorted(stock.read([24, 2023]).inputFiles()) == sorted(unaffected_files)


def test_readers_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table(PAINTS)
    loads.upsert_dimension(
        table, make_paints_df(spark, (10, "red"), (20, "blue")), FIRST_LOAD
    )
    snapshot_df = warehouse.read(PAINTS)
    assert loads.update_rows(table, F.col("id") == 10, {"colour": F.lit("pink")}) == 1
    assert collect_sorted(snapshot_df, "colour") == [("blue",), ("red",)]
    assert collect_sorted(warehouse.read(PAINTS), "colour") == [("blue",), ("pink",)]


def test_stale_writer_cannot_publish(spark, warehouse):
    first_writer = warehouse.table(STOCK)
    second_writer = warehouse.table(STOCK)
    writes.append(first_writer, create_df(spark, STOCK.ddl, (2024, 1)))
    with pytest.raises(FileExistsError):
        writes.append(second_writer, create_df(spark, STOCK.ddl, (2024, 2)))
    assert collect_sorted(warehouse.read(STOCK)) == [(2024, 1)]


def test_unused_folders_are_listed_but_not_deleted(spark, warehouse):
    stock = warehouse.table(STOCK)
    df = create_df(spark, STOCK.ddl, (2024, 1))
    writes.replace(stock, df)
    superseded_folder = Path(stock.path, stock.folders[0]).parent
    writes.replace(stock, df)
    stock.stage(df)
    old_versions = [
        f"{stock.path}/versions/000000000{version}.json" for version in (1, 2)
    ]
    assert stock.unused_paths() == [str(superseded_folder), *old_versions]
    assert superseded_folder.is_dir()


def test_log_shows_running_completed_and_failed_loads(warehouse):
    log, test_started_at = warehouse.log, utc_now()

    def successful_load() -> int:
        assert collect_sorted(log.read(), "status", "end_time") == [("Running", None)]
        return 7

    def failing_load() -> int:
        raise OSError("disk full")

    assert log.record(log.start_run(), "Paints", successful_load) == 7
    with pytest.raises(OSError):
        log.record(log.start_run(), "Paints", failing_load)

    assert collect_sorted(
        log.read(), "run_no", "table_name", "status", "rows_affected", "error"
    ) == [
        (1, "Paints", "Completed", 7, None),
        (2, "Paints", "Failed", None, "OSError: disk full"),
    ]
    for start, end, modified in collect_sorted(
        log.read(), "start_time", "end_time", "last_modified"
    ):
        assert test_started_at <= start <= end == modified <= utc_now()


@pytest.mark.parametrize("days", [(3, 3), (4, 2)], ids=["repeated", "stored"])
def test_append_to_date_dimension_rejects_duplicate_or_existing_key(spark, root, days):
    table = Table(spark, root, calendar("Days", "skey", ()), create=True)

    def make_january_df(*days_of_month: int):
        return create_df(
            spark,
            table.spec.ddl,
            *((20240100 + day, f"2024-01-0{day}") for day in days_of_month),
        )

    writes.append(table, make_january_df(1, 2))
    with pytest.raises(
        LoadValidationError, match="1 x duplicate key in skey"
    ) as exc_info:
        writes.append(table, make_january_df(*days, 5))
    assert table.neighbour(table.spec).read().count() == 2
    assert (
        writes.append(
            table, exc_info.value.without_offenders(make_january_df(*days, 5))
        )
        == len({*days, 5}) - 1
    )


def test_disallowed_value_fails_load(spark, root):
    spec = replace(
        PAINTS, fields=(*PAINTS.fields[:2], text("colour", allowed=("red", "blue")))
    )
    table = Table(spark, root, spec, create=True)
    assert (
        loads.upsert_dimension(
            table, make_paints_df(spark, (1, "RED  "), (2, None)), FIRST_LOAD
        )
        == 2
    )
    with pytest.raises(LoadValidationError) as exc_info:
        loads.upsert_dimension(
            table, make_paints_df(spark, (1, "blue"), (3, " red")), SECOND_LOAD
        )
    assert collect_sorted(exc_info.value.violations) == [
        ("value not allowed", "colour", '{"id":3}')
    ]
    assert collect_sorted(table.neighbour(spec).read(), "id", "colour") == [
        (1, "RED  "),
        (2, None),
    ]


def test_update_rewrites_only_folders_with_matching_rows(spark, tmp_path):
    stock = Table(spark, str(tmp_path / "odd name%20"), STOCK, create=True)
    writes.replace(stock, create_df(spark, STOCK.ddl, (2023, 1), (2024, 2), (2024, 3)))
    unaffected_folders = stock.folders_of([2023])
    assert loads.update_rows(stock, F.col("tins") == 2, {"tins": F.lit(20)}) == 1
    version = stock.version
    assert loads.update_rows(stock, F.col("tins") == 2, {"tins": F.lit(20)}) == 0
    assert (stock.version, stock.folders_of([2023])) == (version, unaffected_folders)
    assert collect_sorted(stock.read()) == [(2023, 1), (2024, 3), (2024, 20)]


def test_opening_table_avoids_py4j_call_per_old_version(spark, warehouse, monkeypatch):
    versions_dir = Path(warehouse.table(STOCK).path) / "versions"
    first_manifest = (versions_dir / "0000000001.json").read_text()
    for version in range(2, 1001):
        (versions_dir / f"{version:010d}.json").write_text(
            first_manifest.replace('"version": 1', f'"version": {version}')
        )
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: calls.append(args[0]) or original_send(*args, **kwargs),
    )
    assert warehouse.table(STOCK).version == 1000
    assert 0 < sum(not call.startswith(MEMORY_COMMAND_NAME) for call in calls) < 100


def test_concurrent_runs_get_unique_run_numbers(spark, warehouse):
    run_numbers = run_concurrently(
        spark, lambda _: warehouse.log.start_run(), range(24)
    )
    assert sorted(run_numbers) == list(range(1, 25))
    warehouse.log.record(24, "Stock", lambda: 0)
    assert collect_sorted(warehouse.log.read(), "run_no", "status") == [
        (24, "Completed")
    ]


def test_log_rejects_invalid_status(warehouse):
    with pytest.raises(ValueError, match="not 'Complete'"):
        warehouse.log.add(1, {"load_id": "x", "start_time": "2025-01-01"}, "Complete")


def test_snapshot_scope_cleans_up_and_temporary_folder_rejects_outside_paths(
    spark, tmp_path
):
    with Scratch() as scope:
        (path,) = (
            Path(urlparse(file).path)
            for file in materialize(spark.range(1, numPartitions=1), scope).inputFiles()
        )
        assert path.exists()
    assert not path.parent.exists()
    temp_folder = TemporaryFolder(spark, "test")
    for outside_path in (str(tmp_path), f"{temp_folder.path}/.."):
        with pytest.raises(ValueError, match="does not lie in"):
            temp_folder.remove_part(outside_path)
