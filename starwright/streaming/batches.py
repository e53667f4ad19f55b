"""Exactly-once micro-batch writes to warehouse tables.

On restart, Spark replays the interrupted batch with the same batch number and rows. Each table
commits its latest batch number together with the data, so already committed batches can be skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwright.schema import TableSpec
from starwright.warehouse import writes
from starwright.warehouse.table import Table

LAST_BATCH = "last_batch"
COMPACTION_SPANS = (16, 256, 4096)


def read_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(spec.ddl)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its number.

    The query processes the available data and stops, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    The checkpoint is stored in the directory of ``table``, so a restarted query resumes where it left off.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
        .start()
    )


def is_batch_committed(table: Table, batch_no: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    return table.notes.get(LAST_BATCH, -1) >= batch_no


def batch_metadata(batch_no: int) -> writes.CommitMetadata:
    """Return the commit metadata that records the batch number."""
    return {LAST_BATCH: batch_no}


def commit_batch(
    table: Table,
    rows: DataFrame,
    batch_no: int,
    replacing: Collection[str] = (),
    notes: writes.CommitMetadata | None = None,
) -> None:
    """Idempotently commit a batch to a state table, superseding the folders in ``replacing``."""
    if not is_batch_committed(table, batch_no):
        to_compact = [
            folder for folder in folders_to_compact(table) if folder not in replacing
        ]
        merged_df = table.read_folders(to_compact).unionByName(table.spec.conform(rows))
        writes.replace_folders(
            table,
            merged_df,
            [*replacing, *to_compact],
            {**batch_metadata(batch_no), **(notes or {})},
        )


def folders_to_compact(table: Table) -> list[str]:
    """Return the recent folders to compact in the next write, so that small files do not accumulate.

    Every 16th write compacts the previous 15, every 256th the previous 255, and so on through
    :data:`COMPACTION_SPANS`. Each row is rewritten only a few times, and old rows are never compacted again.
    """
    next_version = table.version + 1
    return table.folders_since(
        next_version
        + 1
        - max(span for span in (1, *COMPACTION_SPANS) if next_version % span == 0)
    )
