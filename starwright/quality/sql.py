"""What the checks should find, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from starwright.quality import rules
from starwright.schema import TableSpec
from starwright.sources.tables import CUSTOMER_DETAILS, EXTRACT_NO


def _ids(parent: TableSpec | str) -> str:
    if isinstance(parent, str):
        return f"SELECT lookup_id FROM lookups WHERE list_name = '{parent}' AND extract_no = 2"
    return f"SELECT {parent.id_column} FROM {parent.name} {'WHERE extract_no = 2' * (EXTRACT_NO in parent.fields)}"


NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
               count(*) - count({column}) AS null_rows, count(*) = count({column}) AS passed
        FROM {spec.name}"""
    for spec, columns in rules.REQUIRED_COLUMNS.items()
    for column in columns
)

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, extract_no, key_value, count(*) AS row_count,
               if(key_value IS NULL, 'missing', 'duplicate') AS problem
        FROM (SELECT extract_no, lower(rtrim({column}::VARCHAR, ' ')) AS key_value FROM {spec.name})
        GROUP BY extract_no, key_value HAVING key_value IS NULL OR count(*) > 1"""
    for spec, column in rules.CANDIDATE_KEYS.items()
)

ORPHANED_IDS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
        FROM {spec.name} WHERE {column} IS NOT NULL AND {column} NOT IN ({_ids(parent)}) GROUP BY {column}"""
    for spec, parents in rules.FOREIGN_KEYS.items()
    for column, parent in parents.items()
)

INVALID_SPECIALTIES = """
SELECT inspector_id, extract_no, specialty FROM inspectors
WHERE lower(rtrim(specialty, ' ')) NOT IN ('air', 'water', 'soil', 'waste', 'noise')"""

LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT DISTINCT '{spec.name}' AS table_name, '{column}' AS column_name, {spec.id_column} AS row_id, extract_no,
               length({column})::INTEGER AS actual_length, {limit} AS max_length
        FROM {spec.name} WHERE length({column}) > {limit}"""
    for spec, limits in rules.TEXT_LIMITS.items()
    for column, limit in limits.items()
)

OUT_OF_RANGE_NUMBERS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, {spec.id_column} AS row_id, '{column}' AS column_name,
               {column}::VARCHAR AS value, '{sql_type}' AS target_type
        FROM {spec.name} WHERE {column} IS NOT NULL AND TRY_CAST({column} AS {sql_type}) IS NULL"""
    for spec, types in rules.NARROW_TYPES.items()
    for column, sql_type in types.items()
)

UPSERT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (NOT in_target) AS inserted,
               count(*) FILTER (versions = 2) AS changed,
               count(*) FILTER (in_target AND in_source AND versions = 1) AS unchanged,
               count(*) FILTER (NOT in_source) AS target_only, count(*) FILTER (in_source) AS rows_affected
        FROM (
            SELECT bool_or(extract_no = 1) AS in_target, bool_or(extract_no = 2) AS in_source,
                   count(DISTINCT content) AS versions
            FROM (SELECT {key}, extract_no, struct_pack(*COLUMNS(* EXCLUDE (extract_no))) AS content FROM {table})
            WHERE extract_no IN (1, 2) GROUP BY {key}
        )"""
    for table, key in (
        ("store_customers", "customer_id"),
        ("products", "product_id"),
        ("territories", "territory_id"),
        ("polluters", "polluter_id"),
    )
)

CUSTOMER_CHANGES = " UNION ALL ".join(
    f"""SELECT DISTINCT customer_id, '{column}' AS column_name, a.{column} AS old_value, b.{column} AS new_value,
               CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
                    WHEN lower(rtrim(old_value, ' ')) = lower(rtrim(new_value, ' ')) THEN 'cosmetic'
                    ELSE 'changed' END AS change_kind
        FROM store_customers a JOIN store_customers b USING (customer_id)
        WHERE a.extract_no = 1 AND b.extract_no = 2 AND a.{column} IS DISTINCT FROM b.{column}"""
    for column in CUSTOMER_DETAILS
)

LINE_OUTCOMES = """
SELECT CASE WHEN h.order_id IS NULL THEN 'no_header' WHEN order_date IS NULL THEN 'no_order_date'
            WHEN t.territory_id IS NULL THEN 'no_territory' WHEN p.product_id IS NULL THEN 'no_product'
            WHEN s.lookup_id IS NULL THEN 'no_subcategory' WHEN c.lookup_id IS NULL THEN 'no_category'
            ELSE 'loaded' END AS outcome,
       strftime(l.recorded_at, '%Y%m')::INTEGER AS recorded_month, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity, sum(line_total) AS total_amount
FROM order_lines l
LEFT JOIN order_headers h ON h.order_id = l.order_id
LEFT JOIN territories t ON t.territory_id = h.territory_id AND t.extract_no = 2
LEFT JOIN products p ON p.product_id = l.product_id AND p.extract_no = 2
LEFT JOIN lookups s ON s.lookup_id = p.subcategory_id AND s.list_name = 'subcategory' AND s.extract_no = 2
LEFT JOIN lookups c ON c.lookup_id = s.parent_id AND c.list_name = 'category' AND c.extract_no = 2
GROUP BY ALL"""

GUARDED_BATCHES = """
WITH days AS (
    SELECT DISTINCT if(recorded_at < TIMESTAMP '2025-06-01', 1, 2) AS batch, CAST(order_date AS DATE) AS order_day
    FROM order_headers WHERE order_date IS NOT NULL
),
offered AS (
    SELECT 'territories' AS table_name, extract_no AS batch, CAST(territory_id AS VARCHAR) AS row_key,
           (length(country_region_code) > 3 OR length(territory_name) > 50 OR length(territory_group) > 50)
               IS TRUE AS bad
    FROM territories
    UNION ALL
    SELECT 'order_days', batch, CAST(order_day AS VARCHAR), batch > min(batch) OVER (PARTITION BY order_day) FROM days
    UNION ALL
    SELECT 'inspectors', extract_no, CAST(inspector_id AS VARCHAR),
           (lower(rtrim(specialty, ' ')) NOT IN ('air', 'water', 'soil', 'waste', 'noise')) IS TRUE
    FROM inspectors
)
SELECT table_name, b.batch, count(*) FILTER (o.batch = b.batch) AS offered_rows,
       count(*) FILTER (o.batch = b.batch AND bad) AS bad_rows, bad_rows = 0 AS accepted,
       if(accepted, count(DISTINCT row_key) FILTER (o.batch <= b.batch AND NOT bad),
          count(DISTINCT row_key) FILTER (o.batch < b.batch AND NOT bad)) AS rows_after_try,
       count(DISTINCT row_key) FILTER (o.batch <= b.batch AND NOT bad) AS stored_rows
FROM (VALUES ('territories'), ('order_days'), ('inspectors')) t(table_name)
CROSS JOIN (VALUES (1), (2)) b(batch) LEFT JOIN offered o USING (table_name)
GROUP BY table_name, b.batch"""
