"""Data quality rules for the source tables."""

from __future__ import annotations

from starwright.schema import MONEY
from starwright.sources.tables import (
    CUSTOMER_DETAILS,
    EMPLOYEES,
    INSPECTORS,
    ORDER_HEADERS,
    ORDER_LINES,
    POLLUTERS,
    PROCEEDING_VIOLATIONS,
    PROCEEDINGS,
    PRODUCTS,
    STORE_CUSTOMERS,
    TERRITORIES,
    VIOLATIONS,
)

# A null in any of these columns excludes the row from a fact table or one of its measures.
REQUIRED_COLUMNS = {
    ORDER_HEADERS: ("customer_id", "territory_id", "ship_method_id", "order_date"),
    ORDER_LINES: ("product_id", "quantity", "discount", "line_total"),
    PROCEEDINGS: ("polluter_id", "inspector_id", "held_at"),
    PROCEEDING_VIOLATIONS: ("violation_id",),
}

# Columns that should uniquely identify a row within an extract.
CANDIDATE_KEYS = {
    STORE_CUSTOMERS: "customer_id",
    PRODUCTS: "product_number",
    POLLUTERS: "tax_number",
    EMPLOYEES: "national_id",
}

# The parent that each foreign key references: a table spec or the name of a code list.
FOREIGN_KEYS = {
    ORDER_LINES: {"order_id": ORDER_HEADERS, "product_id": PRODUCTS},
    ORDER_HEADERS: {
        "customer_id": STORE_CUSTOMERS,
        "territory_id": TERRITORIES,
        "ship_method_id": "ship_method",
    },
    PROCEEDINGS: {"polluter_id": POLLUTERS, "inspector_id": INSPECTORS},
    PROCEEDING_VIOLATIONS: {"proceeding_id": PROCEEDINGS, "violation_id": VIOLATIONS},
}

SPECIALTIES = ("air", "water", "soil", "waste", "noise")

# Maximum length of each source string column, as declared by its target warehouse column.
TEXT_LIMITS = {
    PRODUCTS: {
        "product_name": 50,
        "product_number": 25,
        "color": 15,
        "product_size": 5,
    },
    TERRITORIES: {
        "territory_name": 50,
        "country_region_code": 3,
        "territory_group": 50,
    },
    STORE_CUSTOMERS: dict.fromkeys(CUSTOMER_DETAILS, 255),
    POLLUTERS: {"tax_number": 50, "polluter_name": 50, "address": 128},
    EMPLOYEES: {"full_name": 128, "national_id": 128, "address": 128},
    INSPECTORS: {"specialty": 128},
}

# Column types in a downstream database that stores IDs as 32-bit integers and amounts as money.
NARROW_TYPES = {
    ORDER_HEADERS: {"order_id": "int", "customer_id": "int"},
    ORDER_LINES: {"product_id": "int", "line_total": MONEY},
    PROCEEDINGS: {"proceeding_id": "int", "polluter_id": "int", "inspector_id": "int"},
}
