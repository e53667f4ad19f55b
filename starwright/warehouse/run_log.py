"""Run log for warehouse loads.

Each load writes one small record when it starts and another when it ends. The log is append-only, so
concurrent loads cannot conflict, and a killed load stays visible as Running.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.folders import Folder
from starwright.functions.dates import utc_now
from starwright.schema import TIMESTAMP, Field, TableSpec, required, text

RUNNING = "Running"
COMPLETED = "Completed"
FAILED = "Failed"
STATUS = text("status", required=True, allowed=(RUNNING, COMPLETED, FAILED))

ETL_STATUS = TableSpec(
    "ETL_Status",
    (
        required("run_no", "int"),
        text("load_id", required=True),
        text("table_name", required=True),
        STATUS,
        Field("rows_affected", "bigint"),
        required("start_time", TIMESTAMP),
        Field("end_time", TIMESTAMP),
        required("last_modified", TIMESTAMP),
        text("error"),
    ),
    key=("load_id",),
)


class RunLog:
    """The load history of one warehouse, grouped into numbered runs. All times are UTC."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{location}/{ETL_STATUS.name}")

    def create(self) -> None:
        self._folder.create()

    def exists(self) -> bool:
        return self._folder.exists()

    def start_run(self) -> int:
        """Reserve the next run number. Concurrent runs get distinct numbers."""
        run_no = 1 + max(
            (int(name.partition("=")[2]) for name in self._folder.names()), default=0
        )
        while not self._folder.claim(f"run_no={run_no}"):
            run_no += 1
        return run_no

    def record(
        self, run_no: int, table_name: str, load_fn: Callable[[], int | None]
    ) -> int | None:
        """Run ``load_fn``, logging its start and final status, and return its affected row count."""
        log_status = partial(
            self.add,
            run_no,
            {
                "load_id": uuid.uuid4().hex,
                "table_name": table_name,
                "start_time": _utc_now_iso(),
            },
        )
        log_status(RUNNING)
        try:
            rows_affected = load_fn()
        except Exception as error:
            log_status(
                FAILED,
                end_time=_utc_now_iso(),
                error=f"{type(error).__name__}: {error}",
            )
            raise
        log_status(COMPLETED, end_time=_utc_now_iso(), rows_affected=rows_affected)
        return rows_affected

    def add(
        self, run_no: int, entry: Mapping[str, str], status: str, **result_fields: Any
    ) -> None:
        """Append a status record for the load described by ``entry``. Raise ``ValueError`` for an unknown status."""
        if status not in STATUS.allowed:
            raise ValueError(
                f"A load's status is one of {', '.join(STATUS.allowed)}, not {status!r}."
            )
        record = {
            **entry,
            **result_fields,
            "status": status,
            "last_modified": result_fields.get("end_time", entry["start_time"]),
        }
        folder = Folder(self._spark, f"{self._folder.path}/run_no={run_no}")
        folder.add_text(f"{entry['load_id']}-{status}.json", json.dumps(record))

    def read(self) -> DataFrame:
        """Return the latest status record for each load."""
        records_df = self._spark.read.schema(ETL_STATUS.ddl).json(self._folder.path)
        latest = F.max_by(F.struct(*ETL_STATUS.columns), F.col("status") != RUNNING)
        return (
            records_df.groupBy("load_id").agg(latest.alias("latest")).select("latest.*")
        )


def _utc_now_iso() -> str:
    return utc_now().isoformat(timespec="microseconds")
