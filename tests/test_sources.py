"""Tests for snapshot, text file and database sources."""

from __future__ import annotations

import json
import tempfile
import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from starwright.cli import main
from starwright.schema import ID, TIMESTAMP, Field, TableSpec, text
from starwright.session import get_shared_dir
from starwright.sources.extracts import read_table
from starwright.sources.files import CsvLanding, read_json
from starwright.sources.snapshot import Snapshot
from starwright.sources.tables import INSPECTORS, ORDER_LINES
from tests.building import FIRST_LOAD
from tests.comparing import collect_sorted

NOTES = TableSpec(
    "notes", (Field("note_id", ID), text("body"), Field("written_at", TIMESTAMP))
)
HEADER = ",".join(ORDER_LINES.columns)


def test_snapshot_is_isolated_from_source_changes_and_deleted_on_release(
    spark, tmp_path
):
    source_file = tmp_path / "notes.json"
    source_file.write_text(
        '{"note_id": 1, "body": " 007\\n\\"é\\""}\n{"note_id": 2, "body": ""}\n{"note_id": 3}\n',
        "utf-8",
    )
    snapshot = Snapshot(
        read_json(spark, str(tmp_path), NOTES).drop("written_at"), FIRST_LOAD
    )
    source_file.write_text('{"note_id": 4}\n')
    for _ in range(2):
        assert collect_sorted(snapshot.read()) == [
            (1, ' 007\n"é"', FIRST_LOAD),
            (2, "", FIRST_LOAD),
            (3, None, FIRST_LOAD),
        ]

    snapshot_dir = Path(urlparse(snapshot.read().inputFiles()[0]).path).parent
    assert snapshot_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    snapshot.release()
    snapshot.release()
    assert not snapshot_dir.exists() and source_file.exists()


def test_malformed_json_fails_the_read(spark, tmp_path):
    (tmp_path / "notes.json").write_text('{"note_id": "one"}\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json(spark, str(tmp_path), NOTES).collect()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_reuses_one_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_dir(session) == get_shared_dir(session) == str(*tmp_path.iterdir())
    )


def test_invalid_csv_records_are_quarantined_with_raw_text(spark, tmp_path, root):
    # These invalid records are synthetic test data.
    invalid_records = {
        "1,2,n/a,3.50,,7,2024-03-01 10:00:00": "quantity does not fit int",
        "1,2,1.5,3.50,,7,2024-03-01 10:00:00": "quantity does not fit int",
        "1,2,3000000000,3.50,,7,2024-03-01 10:00:00": "quantity does not fit int",
        "1,,2,3.50,,7,2024-03-01 10:00:00": "product_id is empty",
        "1,2,2,3.505,,7,2024-03-01 10:00:00": "list_price does not fit decimal(10,2)",
        "1,2,2,3.50,100,7,2024-03-01 10:00:00": "discount does not fit decimal(4,2)",
        "1,2,2,3.50,,7,2024-02-30 10:00:00": "recorded_at does not fit timestamp_ntz",
        "1,2,2,3.50,,7": "wrong number of fields",
        "1,2,2,3.50,,7,2024-03-01 10:00:00,8": "wrong number of fields",
    }
    valid_record = '5000000001,"2",-2,3.500,,-7.000001,2024-09-08T00:30:00.000001'
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "monday.csv").write_text(
        "\n".join([HEADER, valid_record, *invalid_records, valid_record, ""])
    )
    landing = CsvLanding(spark, root, ORDER_LINES)
    landing.land(str(input_dir))
    landing.land(str(input_dir))
    (input_dir / "tuesday.csv").write_text("\r\n".join([HEADER, valid_record]))
    landing.land(str(input_dir))

    expected = (
        5000000001,
        2,
        -2,
        Decimal("3.5"),
        None,
        Decimal("-7.000001"),
        datetime(2024, 9, 8, 0, 30, 0, 1),
    )
    assert collect_sorted(landing.accepted()) == [expected] * 3
    assert collect_sorted(landing.rejected(), "raw_text", "problem") == sorted(
        invalid_records.items()
    )
    assert {
        Path(file).name for (file,) in collect_sorted(landing.rejected(), "source_file")
    } == {"monday.csv"}
