"""Table specifications: columns, keys, dimension references and partitioning."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ID = "bigint"
MONEY = "decimal(19,4)"
WHOLE_AMOUNT = "decimal(18,0)"
EXACT_AMOUNT = "decimal(38,6)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type.

    ``max_length`` counts Unicode code points. If ``allowed`` is set, any other non-null value fails the load.
    The comparison ignores case and trailing spaces.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()


def required(name: str, sql_type: str) -> Field:
    """Declare a non-nullable column."""
    return Field(name, sql_type, required=True)


def text(
    name: str,
    max_length: int | None = None,
    *,
    required: bool = False,
    allowed: tuple[str, ...] = (),
) -> Field:
    """Declare a string column."""
    return Field(name, "string", required, max_length, allowed)


LOAD_TIME = Field("etl_load_time", TIMESTAMP)


@dataclass(frozen=True)
class Partition:
    """Partitioning by a non-null SQL ``expression``, which defaults to the column ``name``.

    With ``gather``, rows are shuffled by partition value before writing to produce fewer, larger files.
    The shuffle is not worthwhile when nearly all rows belong to one partition.
    """

    name: str
    expression: str | None = None
    gather: bool = True

    @property
    def sql(self) -> str:
        return self.expression or self.name


def partition_by_quarter(date_key: str) -> Partition:
    """Partition by the quarter (yyyyQ) of a yyyyMMdd date key."""
    return Partition(
        "quarter_key",
        f"{date_key} div 10000 * 10 + (mod({date_key} div 100, 100) + 2) div 3",
    )


def partition_by_hash(column: str, num_partitions: int) -> Partition:
    """Hash ``column`` into a fixed number of partitions."""
    return Partition("slot", f"pmod(xxhash64({column}), {num_partitions})")


@dataclass(frozen=True)
class DimensionReference:
    """A foreign key from a fact table to a dimension.

    Attributes:
        column: The fact column that stores the dimension's primary key, or None if the fact stores
            the ``source_columns`` directly.
        dimension: The referenced dimension table.
        source_columns: The source columns that hold the dimension's business key.
        drop_unknown: Whether to drop rows with no match in the dimension. Otherwise they fail the load.
    """

    column: str | None
    dimension: TableSpec
    source_columns: tuple[str, ...]
    drop_unknown: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys, partitioning and constraints.

    Attributes:
        key: The merge key columns: a dimension's business key or a fact's grain.
            Merges sort fastest when the highest-cardinality column comes first.
        surrogate_key: A dimension's surrogate key column, numbered from 1.
        links: A fact table's dimension references.
        unique: Whether duplicate non-null keys fail the load, including duplicates of existing keys.
            Tables populated by grouping on their key skip this check.
        enforce_text_limits: Whether a string longer than its ``max_length`` fails the load.
        before_publish: Hook called with the loaded rows after they are written and validated. Raising an
            exception aborts the commit.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    links: tuple[DimensionReference, ...] = ()
    partition: Partition | None = None
    unique: bool = False
    enforce_text_limits: bool = False
    before_publish: Callable[[DataFrame], None] | None = None

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.key,
            self.surrogate_key,
            *(link.column for link in self.links),
        } - {None}
        if undeclared := referenced_columns - set(self.columns):
            raise ValueError(
                f"{self.name} uses undeclared columns: {', '.join(sorted(undeclared))}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        """The name of the first column, which is the ID column in source tables."""
        return self.fields[0].name

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def enforced_limits(self) -> dict[str, int]:
        limited_fields = (
            [field for field in self.fields if field.max_length]
            if self.enforce_text_limits
            else []
        )
        return {field.name: field.max_length for field in limited_fields}

    @property
    def domains(self) -> dict[str, tuple[str, ...]]:
        return {field.name: field.allowed for field in self.fields if field.allowed}

    @property
    def primary_key(self) -> str:
        """The column that fact tables use to reference this table."""
        return self.surrogate_key or self.key[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. Catalyst knows it is empty and eliminates joins against it."""
        null_exprs = [
            f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in self.fields
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the declared columns by name and cast them, passing ``extra_columns`` through unchanged.

        Decimal casts round to the nearest value, with ties away from zero. Integer casts truncate toward zero.
        """
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
            for field in self.fields
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)


def dimension(
    name: str, surrogate_key: str, key: tuple[str, ...], fields: tuple[Field, ...]
) -> TableSpec:
    """Declare a dimension with a ``surrogate_key`` and a unique business ``key``."""
    return TableSpec(
        name, (required(surrogate_key, ID), *fields), key, surrogate_key, unique=True
    )


def calendar(name: str, key: str, parts: tuple[str, ...]) -> TableSpec:
    """Declare a date dimension keyed by yyyyMMdd. ``parts`` can include year, quarter and month."""
    fields = (
        required(key, "int"),
        required("date_value", "date"),
        *(required(part, "int") for part in parts),
    )
    return TableSpec(name, fields, (key,), unique=True)
