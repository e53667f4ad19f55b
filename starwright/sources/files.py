"""CSV and JSON file ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from starwright.schema import Field, Partition, TableSpec, text
from starwright.streaming.batches import (
    batch_metadata,
    start_foreach_batch,
    is_batch_committed,
)
from starwright.warehouse import writes
from starwright.warehouse.table import Table

ACCEPTED = "accepted"
REJECTED = "rejected"


def read_json(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Read JSON Lines files with the declared schema. A malformed record fails the read."""
    return spark.read.schema(spec.ddl).json(source_dir, mode="FAILFAST")


class CsvLanding:
    """A typed landing table for CSV files, stored under ``location``, that quarantines invalid records.

    Files must have a header, the declared columns in order, and one record per line. Accepted and rejected
    records are partitions of the same table, so each file is parsed once and ingested atomically.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self._spark = spark
        self._location = location
        self._spec = spec
        nullable_fields = (Field(field.name, field.type) for field in spec.fields)
        audit_fields = map(text, ("source_file", "raw_text", "problem", "verdict"))
        self._stored_spec = TableSpec(
            spec.name,
            (*nullable_fields, *audit_fields),
            partition=Partition("verdict", gather=False),
        )

    def land(self, source_dir: str) -> None:
        """Ingest the files in ``source_dir`` that have not been processed yet."""
        lines_df = self._spark.readStream.text(source_dir).select(
            F.col("value").alias("raw_text"),
            F.col("_metadata.file_path").alias("source_file"),
        )
        start_foreach_batch(
            lines_df, self._table(), self._land_batch
        ).awaitTermination()

    def accepted(self) -> DataFrame:
        """Return the valid records with the declared columns and types."""
        return self._table().read([ACCEPTED]).select(*self._spec.columns)

    def rejected(self) -> DataFrame:
        """Return the ``source_file``, ``raw_text`` and first error (``problem``) of each quarantined record."""
        return (
            self._table().read([REJECTED]).select("source_file", "raw_text", "problem")
        )

    def _table(self) -> Table:
        return Table(self._spark, self._location, self._stored_spec, create=True)

    def _land_batch(self, lines_df: DataFrame, batch_no: int) -> None:
        table = self._table()
        if not is_batch_committed(table, batch_no):
            writes.append(
                table,
                _parse_and_validate_records(lines_df, self._spec),
                batch_metadata(batch_no),
            )


def _parse_and_validate_records(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse CSV lines into string columns, then validate and cast them.

    Spark's typed CSV reader silently drops excess decimal places, and does not keep the raw text of a record
    whose only error is an empty field.
    """
    string_schema = ", ".join(
        f"`{name}` string" for name in (*spec.columns, "_malformed")
    )
    options = {"columnNameOfCorruptRecord": "_malformed", "escape": '"'}
    # Wrap the parse in a generator so Catalyst does not repeat it for every field reference.
    parsed_fields = F.inline(F.array(F.from_csv("raw_text", string_schema, options)))
    parsed_df = lines_df.filter(F.col("raw_text") != "").select("*", parsed_fields)
    is_header = F.array(*spec.columns).eqNullSafe(F.lit(spec.columns))
    error = F.coalesce(
        F.when(F.col("_malformed").isNotNull(), "wrong number of fields"),
        *map(_field_error, spec.fields),
    )
    is_invalid = F.col("problem").isNotNull()
    return (
        parsed_df.filter(~is_header)
        .withColumn("problem", error)
        .select(
            *(
                F.when(~is_invalid, F.col(field.name).try_cast(field.type)).alias(
                    field.name
                )
                for field in spec.fields
            ),
            *(
                F.when(is_invalid, F.col(name)).alias(name)
                for name in ("source_file", "raw_text", "problem")
            ),
            F.when(is_invalid, REJECTED).otherwise(ACCEPTED).alias("verdict"),
        )
    )


def _field_error(field: Field) -> Column:
    """Return a column with the field's validation error, or null if the value is valid."""
    raw_value = F.col(field.name)
    is_invalid = raw_value.try_cast(field.type).isNull()
    data_type = DataType.fromDDL(field.type)
    if isinstance(data_type, DecimalType):
        is_invalid |= raw_value.rlike(rf"\.\d{{{data_type.scale}}}0*[1-9]\d*$")
    empty_error = f"{field.name} is empty" if field.required else None
    return F.when(raw_value.isNull(), F.lit(empty_error)).when(
        is_invalid, f"{field.name} does not fit {field.type}"
    )
