"""What the recipes should return, stated independently in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from starwright.plans.sql import (
    CURRENT_RUN_CTE,
    DAILY_SHIPMENTS,
    NET_REVENUE,
    ORDER_CALENDAR,
    REFRESHED_SHIPMENTS,
    build_calendar_sql,
    build_date_key_sql,
    build_dimension_sql,
    build_customer_sync_sql,
    build_integer_mean_sql,
)

_CUSTOMERS = "SELECT DISTINCT * EXCLUDE (extract_no, territory_id) FROM store_customers WHERE extract_no = 2"
_FINES = "proceeding_violations JOIN (FROM violations WHERE extract_no = 2) USING (violation_id)"
_NET = "quantity::DECIMAL(20, 0) * list_price * (1 - discount)"

ALL_LINES = "SELECT * FROM order_lines"

ORDERS_BY_SHIP_DATE = """
SELECT row_number() OVER (ORDER BY ship_date NULLS FIRST, order_id) AS sort_position,
       order_id, customer_id, order_date, ship_date
FROM order_headers"""

RENAMED_POLLUTERS = """
SELECT polluter_id AS id, tax_number AS utn, polluter_name AS name, address, registration_date
FROM polluters WHERE extract_no = 2"""

EARLY_LINES = "SELECT l.* FROM order_lines l JOIN order_headers h USING (order_id) WHERE l.recorded_at < h.recorded_at"

TERRITORY_BUYERS = """
SELECT territory_id, count(*) AS buyers, max(spend) AS highest_spend
FROM (
    SELECT territory_id, customer_id, sum(line_total) AS spend
    FROM order_headers JOIN order_lines USING (order_id) WHERE customer_id IS NOT NULL GROUP BY ALL
) GROUP BY ALL"""

SAME_DAY_ORDERS = """
SELECT * FROM order_headers WHERE recorded_at::DATE = order_date::DATE AND ship_date::DATE = order_date::DATE"""

UNSHIPPED_ORDERS = (
    "SELECT * FROM order_headers WHERE order_date IS NOT NULL AND ship_date IS NULL"
)
NEVER_OPEN_ORDERS = (
    "SELECT * FROM order_headers WHERE ship_date::DATE <= order_date::DATE"
)

SYNCED_IGNORING_NULLS = build_customer_sync_sql("<>")
SYNCED_INCLUDING_NULLS = build_customer_sync_sql("IS DISTINCT FROM")

CHANGED_CUSTOMERS = f"""
SELECT * EXCLUDE (etl_load_time) FROM ({SYNCED_IGNORING_NULLS}) WHERE etl_load_time = TIMESTAMP '2026-01-01'"""

NAME_MATCHES = f"{_CUSTOMERS} AND last_name ILIKE '%hello%'"

QUALIFIED_INSPECTORS = """
SELECT inspector_id, specialty FROM inspectors
WHERE extract_no = 2 AND lower(rtrim(specialty, ' ')) IN ('air', 'water', 'soil', 'waste', 'noise')"""

LINE_TYPES = """
SELECT CASE WHEN quantity < 0 THEN 'return' WHEN quantity = 0 THEN 'empty' WHEN discount > 1 THEN 'impossible discount'
            WHEN discount > 0 THEN 'discounted' ELSE 'regular' END AS kind,
       count(*) AS lines, sum(line_total) AS amount
FROM order_lines GROUP BY ALL"""

LINES_WITH_HEADERS = """
SELECT order_id, customer_id, order_date, product_id, quantity, line_total
FROM order_lines JOIN order_headers USING (order_id)"""

CATEGORY_PATHS = f"""{CURRENT_RUN_CTE}
SELECT product_id, product_name, entry_name AS subcategory_name, category_name
FROM categorised JOIN lookups s ON s.lookup_id = subcategory_id AND list_name = 'subcategory' AND s.extract_no = 2"""

LABELLED_PRODUCTS = f"{CURRENT_RUN_CTE} SELECT * EXCLUDE (extract_no) FROM labelled"

NEW_CUSTOMERS = f"{_CUSTOMERS} AND customer_id NOT IN (SELECT customer_id FROM store_customers WHERE extract_no = 1)"

DAYS_WITHOUT_ORDERS = f"""
SELECT * FROM ({ORDER_CALENDAR}) WHERE NOT EXISTS (FROM order_headers WHERE order_date::DATE = date_value)"""

CUSTOMER_TERRITORIES = """
SELECT DISTINCT customer_id, extract_no, territory_id, territory_name
FROM store_customers JOIN territories USING (extract_no, territory_id)"""

KEYED_LINES = f"""{CURRENT_RUN_CTE}
SELECT order_id, skey_product, quantity, line_total
FROM order_lines
JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id) AS skey_product FROM categorised) USING (product_id)"""

ORDERS_WITH_CALENDAR = f"""
SELECT {build_date_key_sql("order_date")} AS skey_date, order_id, order_date::DATE AS date_value,
       year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
       month(order_date)::INTEGER AS month
FROM order_headers WHERE order_date IS NOT NULL"""

ORDERS_OF_CUSTOMERS = f"SELECT * FROM order_headers WHERE customer_id IN (SELECT customer_id FROM ({_CUSTOMERS}))"

CITED_VIOLATIONS = f"""
SELECT proceeding_id, polluter_id, {build_date_key_sql("held_at")} AS date_key, violation_id, amount
FROM {_FINES} JOIN proceedings USING (proceeding_id) WHERE held_at IS NOT NULL"""

EMPLOYED_INSPECTORS = f"{CURRENT_RUN_CTE} SELECT inspector_id, specialty, full_name, national_id, address FROM staff"

CITATIONS_WITH_TOTALS = f"""
SELECT proceeding_id, violation_id, amount, count(*) OVER proceeding AS cited, sum(amount) OVER proceeding AS fine
FROM {_FINES} WINDOW proceeding AS (PARTITION BY proceeding_id)"""

PRODUCT_TOTALS = """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity, round(sum(line_total), 4)::DECIMAL(19, 4) AS total_amount,
       sum(line_total) AS exact_amount
FROM order_lines GROUP BY ALL"""

PRODUCT_NET_REVENUES = (
    f"SELECT product_id, {NET_REVENUE} AS net_revenue FROM order_lines GROUP BY ALL"
)

CITATION_COUNTS = """
SELECT proceeding_id, count(*) AS citations, count(violation_id) AS named_violations
FROM proceeding_violations GROUP BY ALL"""

POLLUTER_COUNTS = """
SELECT polluter_id, count(DISTINCT report_id) AS num_reports, count(DISTINCT proceeding_id) AS num_proceedings,
       count(DISTINCT inspector_id) AS num_inspectors
FROM proceedings GROUP BY ALL"""

AVERAGE_PRICES = f"""
SELECT product_id, {build_integer_mean_sql("list_price")}::BIGINT AS average_price FROM order_lines GROUP BY product_id"""

AVERAGE_QUANTITIES = "SELECT product_id, trunc(avg(quantity))::BIGINT AS average_quantity FROM order_lines GROUP BY ALL"
ORDER_DATE_BOUNDS = "SELECT min(order_date)::DATE AS first_day, max(order_date)::DATE AS last_day FROM order_headers"
ARRIVAL_CALENDAR = build_calendar_sql(
    "skey_date", "order_lines", "recorded_at", ("year", "quarter", "month")
)

ORDER_QUARTERS = """
SELECT DISTINCT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter FROM order_headers"""

WAREHOUSE_QUARTERS = """
SELECT order_id, year(order_date)::INTEGER AS order_year,
       coalesce((month(order_date) + 2) // 3, 4)::INTEGER AS order_quarter,
       coalesce((month(ship_date) + 2) // 3, 4)::INTEGER AS ship_quarter
FROM order_headers"""

ORDER_DATE_KEYS = f"""
SELECT order_id, {build_date_key_sql("order_date")} AS skey_date, {build_date_key_sql("ship_date")} AS skey_ship_date FROM order_headers"""

ORDERS_BY_QUARTER = "SELECT quarter(order_date)::INTEGER AS quarter, count(*) AS orders FROM order_headers GROUP BY ALL"

ORDERS_BY_YEAR = """
SELECT year(order_date)::INTEGER AS order_year, year(recorded_at)::INTEGER AS recorded_year, count(*) AS orders
FROM order_headers GROUP BY ALL"""

PROCEEDINGS_BY_MONTH = "SELECT month(held_at)::INTEGER AS month, count(*) AS proceedings FROM proceedings GROUP BY ALL"

NEXT_DAY_SHIPMENTS = """
SELECT order_id, order_date::DATE + 1 AS next_day, ship_date::DATE <= next_day AS shipped_by_then FROM order_headers"""

FUTURE_DATED_ORDERS = """
SELECT count(*) AS orders, count(*) FILTER (epoch_us(recorded_at) > epoch_us(now())) AS from_future
FROM order_headers"""

FULL_NAMES = f"SELECT customer_id, first_name || ' ' || last_name AS full_name FROM ({_CUSTOMERS})"
IMPUTED_DISCOUNTS = "SELECT order_id, product_id, ifnull(discount, 0)::DECIMAL(4, 2) AS discount FROM order_lines"
BILLED_EXCESSES = f"SELECT order_id, product_id, line_total - {_NET} AS billed_excess FROM order_lines"
PROCEEDING_DAYS = "SELECT proceeding_id, held_at::DATE AS held_on FROM proceedings"

CONVERTED_LINES = f"""
SELECT order_id::VARCHAR AS order_id, product_id, round(list_price, 0)::DECIMAL(18, 0) AS list_price,
       trunc({_NET})::BIGINT AS net_revenue, round(line_total, 4)::DECIMAL(19, 4) AS line_total
FROM order_lines"""

STAGED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS stored_rows FROM {table}"
    for table in (
        "proceedings",
        "proceeding_violations",
        "violations",
        "polluters",
        "employees",
        "inspectors",
    )
)

PRODUCT_ARCHIVE = "SELECT * FROM products WHERE extract_no IN (1, 2)"

EMPLOYEES_WITH_UNKNOWN = """
SELECT row_number() OVER (ORDER BY employee_id = -1, employee_id) AS skey_employee, *,
       TIMESTAMP '2026-01-01' AS etl_load_time
FROM (SELECT * EXCLUDE (extract_no) FROM employees WHERE extract_no = 2 UNION ALL SELECT -1, 'Unknown', NULL, NULL)"""

UPSERTED_EMPLOYEES = build_dimension_sql(
    "skey_employee", "employee_id", "FROM employees"
)
FIRST_SEEN_EMPLOYEES = build_dimension_sql(
    "skey_employee", "employee_id", "FROM employees", winner="ASC"
)
EMPLOYEES_BY_LOAD_TIME = f"SELECT etl_load_time, count(*) AS members FROM ({UPSERTED_EMPLOYEES}) GROUP BY ALL"

EMPLOYEE_UPSERT_COUNTS = """
SELECT run AS extract_no, (SELECT count(*) FROM employees WHERE extract_no = run) AS rows_affected,
       (SELECT count(DISTINCT employee_id) FROM employees WHERE extract_no BETWEEN 1 AND run) AS stored_rows
FROM (VALUES (1), (2)) runs(run)"""

MERGED_SHIPMENTS = f"""
SELECT merged.*, latest.date_key IS NOT NULL AS in_source
FROM ({REFRESHED_SHIPMENTS}) merged
LEFT JOIN ({DAILY_SHIPMENTS}) latest USING (territory_id, ship_method_id, model_id, date_key)"""

CORRECTED_CUSTOMERS = """
SELECT * REPLACE (if(customer_id = 1 AND extract_no = 2, 'Hello', last_name) AS last_name) FROM store_customers"""

CUSTOMER_KEYS = """
SELECT customer_id, row_number() OVER (ORDER BY min(extract_no), customer_id) AS skey, min(extract_no) AS batch
FROM store_customers WHERE extract_no IN (1, 2) GROUP BY customer_id"""
