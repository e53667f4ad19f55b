"""Generate source tables from a small pool of edge cases to combine nulls, ties, duplicates and boundary values.

All data is synthetic.
"""

from __future__ import annotations

import random

from starwright.schema import Field, TableSpec
from starwright.sources import tables
from tests.building import Record

IDS = [-7, 0, 1, 2, 3, 2**40, 2**63 - 1]
UNKNOWN_ID = 404
TEXT_VARIANTS = [
    "Hello",
    "oTHELLO  ",
    " hello",
    "Héllo",
    "AIR ",
    "air\t",
    "Жаба",
    "ЖАБА",
    "007",
    "0-07",
]
TEXTS = ["", " ", *TEXT_VARIANTS, 'a"\n,\\', "🚪" * 51]
TIMES = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01",
    "2024-02-29 12:00",
    "2024-05-31",
    "2024-09-08 00:30",
    "2025-05-31 23:59:59.999999",
    "2025-06-01",
    "2025-06-28 08:00",
    "2026-01-02",
]
VALUES_BY_TYPE = {
    "int": [-3, 0, 1, 1, 2, 2**31 - 1, -(2**31)],
    "decimal(4,2)": ["0", "0.05", "0.5", "1", "5", "-0.25"],
    "decimal(8,2)": ["0", "999999.99"],
    "decimal(10,2)": ["0", "0.01", "0.50", "10.49", "10.51", "-2.50", "99999.99"],
    "decimal(19,4)": ["0", "0.0001", "12.5"],
    "decimal(38,6)": [
        "0",
        "0.000025",
        "0.000050",
        "-0.000050",
        "7",
        "-7",
        "123456789012.345678",
    ],
    "string": TEXTS,
    "timestamp_ntz": TIMES,
}
CODE_LISTS = ("category", "subcategory", "model", "brand", "ship_method")


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    rng = random.Random(seed)

    def sample_value(field: Field):
        if not field.required and rng.random() < 0.08:
            return None
        if field.type == "bigint":
            return rng.choices([*IDS, UNKNOWN_ID], weights=[2, 2, 12, 2, 2, 2, 2, 1])[0]
        return rng.choice(VALUES_BY_TYPE[field.type])

    def make_record(spec: TableSpec, **overrides) -> Record:
        return {
            **{field.name: sample_value(field) for field in spec.fields},
            **overrides,
        }

    def make_master_records(spec: TableSpec, **overrides) -> list[Record]:
        rows = []
        for member_id in IDS:
            key_values = {spec.columns[0]: member_id, **overrides}
            first_version, changed_field = make_record(
                spec, **key_values, extract_no=1
            ), rng.choice(spec.fields)
            second_version = {
                **first_version,
                changed_field.name: sample_value(changed_field),
                **key_values,
                "extract_no": 2,
            }
            rows += [
                version
                for version in (first_version, second_version)
                if member_id == 1 or rng.random() < 0.85
            ]
        return rows

    def add_duplicates(rows: list[Record]) -> list[Record]:
        return rows + rng.sample(rows, len(rows) // 5)

    shop_master_specs = (tables.PRODUCTS, tables.TERRITORIES)
    master_specs = (
        *shop_master_specs,
        tables.VIOLATIONS,
        tables.POLLUTERS,
        tables.EMPLOYEES,
        tables.INSPECTORS,
    )
    return {
        **{spec.name: make_master_records(spec) for spec in master_specs},
        "store_customers": add_duplicates(make_master_records(tables.STORE_CUSTOMERS)),
        "lookups": [
            row
            for name in CODE_LISTS
            for row in make_master_records(tables.LOOKUPS, list_name=name)
        ],
        "order_headers": [
            make_record(tables.ORDER_HEADERS, order_id=order_id)
            for order_id in range(150)
        ],
        "order_lines": add_duplicates(
            [
                make_record(tables.ORDER_LINES, order_id=rng.randrange(10, 160))
                for _ in range(600)
            ]
        ),
        "proceedings": [
            make_record(tables.PROCEEDINGS, proceeding_id=proceeding_id)
            for proceeding_id in range(150)
        ],
        "proceeding_violations": [
            make_record(
                tables.PROCEEDING_VIOLATIONS, proceeding_id=rng.randrange(10, 160)
            )
            for _ in range(400)
        ],
        "price_lists": [
            make_record(tables.PRICE_LISTS, product_id=product_id, taken_at=timestamp)
            for product_id in IDS[1:]
            for timestamp in rng.sample(TIMES, 4)
        ],
    }
