"""Helpers for building small source datasets from literal rows. All people, places and numbers are fictional."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.schema import Field, TableSpec
from starwright.sources.extracts import Sources, table_path
from starwright.sources.tables import ALL_TABLES

FIRST_LOAD = datetime(2025, 6, 1)
SECOND_LOAD = datetime(2026, 1, 1)

Record = dict[str, Any]

_DEFAULTS: Record = {
    "recorded_at": "2025-01-01",
    "quantity": 1,
    "list_price": "1",
    "line_total": "1",
    "standard_cost": "1",
    "product_name": "Product",
    "product_number": "P-1",
    "entry_name": "Entry",
}


def create_df(spark: SparkSession, ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from literal rows. Decimals, dates and timestamps may be given as strings."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(_to_arrow(schema, rows), schema)


def records_to_df(spark: SparkSession, spec: TableSpec, *records: Record) -> DataFrame:
    return create_df(spark, spec.ddl, *_fill_defaults(spec, records))


def write_table(path: Path | str, spec: TableSpec, records: list[Record]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow(StructType.fromDDL(spec.ddl), _fill_defaults(spec, records)), path
    )


def write_sources(folder: Path, **tables: list[Record]) -> str:
    """Write all source tables, leaving omitted ones empty. Master rows without ``extract_no`` go in both extracts."""
    assert tables.keys() <= {spec.name for spec in ALL_TABLES}
    for spec in ALL_TABLES:
        write_table(table_path(str(folder), spec), spec, tables.get(spec.name, []))
    return str(folder)


def deliver(sources: Sources, spec: TableSpec, *records) -> None:
    """Append ``records`` to a source table as a new Parquet file."""
    path = Path(table_path(sources.folder, spec))
    if path.is_file():
        original_file = path.rename(path.with_suffix(".first"))
        path.mkdir()
        original_file.rename(path / "0.parquet")
    write_table(path / f"{len(list(path.iterdir()))}.parquet", spec, list(records))


def make_shop_tables(**tables: list[Record]) -> dict[str, list[Record]]:
    """Build shop source tables with one complete order line. ``tables`` overrides the defaults by name."""
    return {
        "lookups": [
            *(
                {"list_name": name, "lookup_id": 1}
                for name in ("category", "model", "brand", "ship_method")
            ),
            {"list_name": "subcategory", "lookup_id": 1, "parent_id": 1},
        ],
        "territories": [{"territory_id": 1}, {"territory_id": 2}],
        "store_customers": [{"customer_id": 1, "territory_id": 1}],
        "products": [product(1)],
        "order_headers": [header(1)],
        "order_lines": [make_order_line(1)],
        **tables,
    }


def make_inspectorate_tables(**tables: list[Record]) -> dict[str, list[Record]]:
    """Build inspectorate source tables with one proceeding and citation. ``tables`` overrides the defaults by name."""
    return {
        "polluters": [{"polluter_id": 1}],
        "employees": [{"employee_id": 1}],
        "inspectors": [{"inspector_id": 1}],
        "violations": [{"violation_id": 1, "amount": "100"}],
        "proceedings": [make_proceeding(1)],
        "proceeding_violations": make_citations(1, 1),
        **tables,
    }


def product(product_id: int, **values: Any) -> Record:
    return {
        "product_id": product_id,
        "subcategory_id": 1,
        "model_id": 1,
        "brand_id": 1,
        "category_id": 1,
        **values,
    }


def header(order_id: int, **values: Any) -> Record:
    foreign_keys = {"customer_id": 1, "territory_id": 1, "ship_method_id": 1}
    return {
        "order_id": order_id,
        **foreign_keys,
        "order_date": "2024-03-01",
        "ship_date": "2024-03-04",
        **values,
    }


def make_order_line(order_id: int, product_id: int = 1, **values: Any) -> Record:
    return {"order_id": order_id, "product_id": product_id, "discount": "0", **values}


def make_proceeding(proceeding_id: int, **values: Any) -> Record:
    return {
        "proceeding_id": proceeding_id,
        "polluter_id": 1,
        "inspector_id": 1,
        "held_at": "2024-03-01",
        **values,
    }


def make_citations(proceeding_id: int, *violation_ids: int | None) -> list[Record]:
    return [
        {"proceeding_id": proceeding_id, "violation_id": violation_id}
        for violation_id in violation_ids
    ]


def _fill_defaults(spec: TableSpec, records) -> list[tuple]:
    def get_or_default(record: Record, field: Field) -> Any:
        return record.get(field.name, _DEFAULTS.get(field.name))

    rows = []
    for record in records:
        assert record.keys() <= set(spec.columns), record
        in_both_extracts = "extract_no" in spec.columns and "extract_no" not in record
        for version in (
            [{**record, "extract_no": extract_no} for extract_no in (1, 2)]
            if in_both_extracts
            else [record]
        ):
            rows.append(tuple(get_or_default(version, field) for field in spec.fields))
    return rows


def _to_arrow(schema: StructType, rows) -> pa.Table:
    def coerce_value(value: Any, arrow_type: pa.DataType) -> Any:
        if value is not None and pa.types.is_decimal(arrow_type):
            return Decimal(value)
        if isinstance(value, str) and pa.types.is_temporal(arrow_type):
            return datetime.fromisoformat(value)
        return value

    arrow_schema = to_arrow_schema(schema)
    columns = [
        pa.array([coerce_value(row[index], dtype) for row in rows], dtype)
        for index, dtype in enumerate(arrow_schema.types)
    ]
    return pa.table(columns, schema=arrow_schema)
