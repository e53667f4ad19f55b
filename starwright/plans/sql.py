"""Independent DuckDB SQL reference queries that the tests compare with the output of the load plans."""

from __future__ import annotations

# Each run reads its own extract. The first run only includes transactions recorded before its load time.
_SOURCE_CTES = """
headers AS (SELECT * FROM order_headers JOIN runs ON extract_no = 2 OR recorded_at < load_time),
lines AS (SELECT * FROM order_lines JOIN runs ON extract_no = 2 OR recorded_at < load_time),
hearings AS (SELECT * FROM proceedings JOIN runs ON extract_no = 2 OR recorded_at < load_time),
customers AS (SELECT DISTINCT * FROM store_customers SEMI JOIN runs USING (extract_no)),
catalogue AS (SELECT * FROM products SEMI JOIN runs USING (extract_no)),
categorised AS (
    SELECT p.*, c.lookup_id AS parent_category_id, c.entry_name AS category_name
    FROM catalogue p
    JOIN lookups s ON s.list_name = 'subcategory' AND s.extract_no = p.extract_no AND s.lookup_id = p.subcategory_id
    JOIN lookups c ON c.list_name = 'category' AND c.extract_no = p.extract_no AND c.lookup_id = s.parent_id
),
labelled AS (
    SELECT p.extract_no, product_id, b.lookup_id AS brand_id, c.lookup_id AS category_id, model_year, product_name,
           b.entry_name AS brand_name, c.entry_name AS category_name
    FROM catalogue p
    LEFT JOIN lookups b ON b.list_name = 'brand' AND b.extract_no = p.extract_no AND b.lookup_id = p.brand_id
    LEFT JOIN lookups c ON c.list_name = 'category' AND c.extract_no = p.extract_no AND c.lookup_id = p.category_id
),
branded AS (SELECT * FROM labelled WHERE brand_id IS NOT NULL AND category_id IS NOT NULL),
sites AS (SELECT * FROM polluters SEMI JOIN runs USING (extract_no)),
staff AS (
    SELECT i.extract_no, inspector_id, full_name, national_id, address, specialty
    FROM inspectors i JOIN employees e ON e.extract_no = i.extract_no AND employee_id = inspector_id
    WHERE i.extract_no IN (SELECT extract_no FROM runs)
)"""

BOTH_RUNS_CTE = f"""WITH runs(extract_no, load_time) AS (
    VALUES (1, TIMESTAMP '2025-06-01'), (2, TIMESTAMP '2026-01-01')
), {_SOURCE_CTES}"""

CURRENT_RUN_CTE = f"WITH runs(extract_no, load_time) AS (VALUES (2, TIMESTAMP '2026-01-01')), {_SOURCE_CTES}"


def _build_merge_sql(source_sql: str, key: str, winner: str = "DESC") -> str:
    """Build SQL that keeps the latest row per key (earliest if ``winner`` is ASC), with the key's first load time."""
    return f"""{BOTH_RUNS_CTE}
    SELECT * EXCLUDE (extract_no, load_time), min(load_time) OVER (PARTITION BY {key}) AS etl_load_time
    FROM ({source_sql}) JOIN runs USING (extract_no)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extract_no {winner}) = 1"""


def build_dimension_sql(
    surrogate_key: str, business_key: str, source_sql: str, winner: str = "DESC"
) -> str:
    """Build SQL for a dimension after both runs, assigning surrogate keys by run and then by business key."""
    merge_sql = _build_merge_sql(source_sql, business_key, winner)
    return f"SELECT row_number() OVER (ORDER BY etl_load_time, {business_key}) AS {surrogate_key}, * FROM ({merge_sql})"


def _build_initial_load_sql(source_sql: str) -> str:
    return f"{CURRENT_RUN_CTE} SELECT * EXCLUDE (extract_no) FROM ({source_sql})"


def build_date_key_sql(column: str) -> str:
    """Build a SQL expression that converts a date to a yyyyMMdd integer key."""
    return f"CAST(strftime({column}, '%Y%m%d') AS INTEGER)"


def days_of(table: str, column: str) -> str:
    """Build SQL that generates one ``date_value`` per day from the earliest to the latest date in ``column``."""
    return f"""SELECT CAST(unnest(generate_series(min(CAST({column} AS DATE)), max(CAST({column} AS DATE)),
        INTERVAL 1 DAY)) AS DATE) AS date_value FROM {table}"""


def build_calendar_sql(
    key: str, table: str, column: str, date_parts: tuple[str, ...] = ("quarter",)
) -> str:
    """Build SQL for a daily calendar covering the date range of ``column``."""
    fields = ", ".join(
        f"CAST({part}(date_value) AS INTEGER) AS {part}" for part in date_parts
    )
    return f"SELECT {build_date_key_sql('date_value')} AS {key}, date_value, {fields} FROM ({days_of(table, column)})"


def _build_quarters_sql(surrogate_key: str, quarter_expr: str) -> str:
    return f"""{BOTH_RUNS_CTE},
    seen AS (SELECT DISTINCT extract_no, {quarter_expr}::INTEGER AS quarter, year(order_date)::INTEGER AS year FROM headers),
    stored AS (FROM seen QUALIFY year IS NULL OR extract_no = min(extract_no) OVER (PARTITION BY year, quarter))
    SELECT row_number() OVER (ORDER BY extract_no, year NULLS FIRST, quarter) AS {surrogate_key}, quarter, year
    FROM stored"""


def _build_exists_as_of_sql(table: str, key: str, outer_table: str) -> str:
    return f"EXISTS (SELECT 1 FROM {table} d WHERE d.{key} = {outer_table}.{key} AND d.extract_no <= {outer_table}.extract_no)"


def build_integer_mean_sql(column: str) -> str:
    """Build SQL for the mean of a scale-2 decimal, computed in cents and rounded to a whole number."""
    cents = f"CAST(sum({column}) * 100 AS HUGEINT)"
    count = f"nullif(count({column}), 0)"
    return f"CAST(sign({cents}) * ((abs({cents}) + 50 * {count}) // (100 * {count})) AS DECIMAL(18, 0))"


_LINE_TOTALS = "sum(quantity)::BIGINT AS total_quantity, round(sum(line_total), 4)::DECIMAL(19, 4) AS total_amount"

_SALES_ROWS = f"""
SELECT extract_no, territory_id, product_id, {build_date_key_sql("order_date")} AS date_key, {_LINE_TOTALS}
FROM lines JOIN headers USING (extract_no, order_id)
SEMI JOIN territories USING (extract_no, territory_id)
SEMI JOIN catalogue USING (extract_no, product_id)
WHERE order_date IS NOT NULL AND {_build_exists_as_of_sql("categorised", "product_id", "lines")}
GROUP BY ALL"""

_SHIPMENT_ROWS = f"""
SELECT extract_no, c.territory_id, ship_method_id, model_id, {build_date_key_sql("ship_date")} AS date_key, {_LINE_TOTALS}
FROM lines JOIN headers USING (extract_no, order_id)
JOIN (FROM customers SEMI JOIN territories USING (extract_no, territory_id)) c USING (extract_no, customer_id)
JOIN catalogue USING (extract_no, product_id)
SEMI JOIN (SELECT extract_no, lookup_id AS model_id FROM lookups WHERE list_name = 'model') USING (extract_no, model_id)
SEMI JOIN (SELECT extract_no, lookup_id AS ship_method_id FROM lookups WHERE list_name = 'ship_method')
    USING (extract_no, ship_method_id)
WHERE ship_date IS NOT NULL
GROUP BY ALL"""


def build_retail_lines_sql(product_table: str) -> str:
    """Build SQL for the order lines included in a retail star, given the source table of its product dimension."""
    return f"""
    SELECT lines.*, customer_id, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter
    FROM lines JOIN headers USING (extract_no, order_id)
    WHERE order_date IS NOT NULL AND {_build_exists_as_of_sql(product_table, "product_id", "lines")}
      AND {_build_exists_as_of_sql("customers", "customer_id", "headers")}"""


NET_REVENUE = "sum(quantity::DECIMAL(20, 0) * list_price * (1 - discount))"
_RETAIL_GRAIN = "product_id, customer_id, year, quarter"

_QUANTITY_ROWS = f"""
SELECT extract_no, {_RETAIL_GRAIN}, sum(quantity)::BIGINT AS total_quantity
FROM ({build_retail_lines_sql("catalogue")}) GROUP BY ALL"""

_RETAIL_ROWS = f"""
SELECT extract_no, {_RETAIL_GRAIN}, count(DISTINCT order_id) AS total_orders,
       trunc({NET_REVENUE})::BIGINT AS total_sales_amount, 1::BIGINT AS num_customers, 1::BIGINT AS num_products_sold,
       {build_integer_mean_sql("list_price")} AS average_price
FROM ({build_retail_lines_sql("branded")}) GROUP BY extract_no, {_RETAIL_GRAIN}"""

CITATIONS = f"""
SELECT *, {build_date_key_sql("held_at")} AS date_key, year(held_at)::INTEGER AS year, month(held_at)::INTEGER AS month,
       count(*) OVER proceeding AS cited, sum(amount) OVER proceeding AS fine
FROM hearings JOIN proceeding_violations USING (proceeding_id) JOIN violations USING (extract_no, violation_id)
WHERE held_at IS NOT NULL AND {_build_exists_as_of_sql("sites", "polluter_id", "hearings")}
  AND {_build_exists_as_of_sql("staff", "inspector_id", "hearings")}
WINDOW proceeding AS (PARTITION BY extract_no, proceeding_id)"""


def build_citation_measures_sql(grain: str) -> str:
    """Build SQL that aggregates the six inspection measures to ``grain``."""
    return f"""
    SELECT {grain}, count(DISTINCT report_id) AS num_reports, count(DISTINCT proceeding_id) AS num_proceedings,
           count(DISTINCT violation_id) AS num_distinct_violations,
           round(sum(amount), 0)::DECIMAL(18, 0) AS total_sum_violations,
           (sum(cited) // count(*))::DECIMAL(18, 0) AS avg_violations_per_proceeding,
           {build_integer_mean_sql("fine")} AS avg_sum_per_proceeding
    FROM ({CITATIONS}) GROUP BY {grain}"""


_INSPECTION_GRAIN = "polluter_id, inspector_id, date_key"
_INSPECTION_ROWS = build_citation_measures_sql(f"extract_no, {_INSPECTION_GRAIN}")
_SHIPMENT_GRAIN = "territory_id, ship_method_id, model_id, date_key"

DAILY_SALES = _build_initial_load_sql(_SALES_ROWS)
DAILY_SHIPMENTS = _build_initial_load_sql(_SHIPMENT_ROWS)
QUARTERLY_QUANTITIES = _build_initial_load_sql(_QUANTITY_ROWS)
QUARTERLY_RETAIL = _build_initial_load_sql(_RETAIL_ROWS)
DAILY_INSPECTIONS = _build_initial_load_sql(_INSPECTION_ROWS)

REFRESHED_SALES = _build_merge_sql(_SALES_ROWS, "territory_id, product_id, date_key")
REFRESHED_SHIPMENTS = _build_merge_sql(_SHIPMENT_ROWS, _SHIPMENT_GRAIN)
REFRESHED_RETAIL = _build_merge_sql(_RETAIL_ROWS, _RETAIL_GRAIN)
REFRESHED_INSPECTIONS = f"SELECT * EXCLUDE (etl_load_time) FROM ({_build_merge_sql(_INSPECTION_ROWS, _INSPECTION_GRAIN)})"

ORDER_CALENDAR = build_calendar_sql("skey_date", "order_headers", "order_date")
SHIP_CALENDAR = build_calendar_sql("skey_ship_date", "order_headers", "ship_date")
PROCEEDING_CALENDAR = build_calendar_sql(
    "skey_date", "proceedings", "held_at", ("year", "quarter", "month")
)

_EARLY_ORDER_DAYS = days_of(
    "order_headers WHERE recorded_at < TIMESTAMP '2025-06-01'", "order_date"
)

SEEDED_CALENDAR = f"SELECT *, if(date_value IN ({_EARLY_ORDER_DAYS}), 1, 2) AS added_in FROM ({ORDER_CALENDAR})"

BASIC_QUARTERS = _build_quarters_sql("skey", "coalesce(quarter(order_date), 4)")
RETAIL_QUARTERS = _build_quarters_sql("skey_date", "quarter(order_date)")

SALES_PRODUCTS = build_dimension_sql(
    "skey_product",
    "product_id",
    """SELECT extract_no, product_id, product_name AS name, product_number, color, standard_cost, list_price,
              product_size AS size, weight, parent_category_id AS product_category_id, model_id AS product_model_id
       FROM categorised""",
)

SALES_TERRITORIES = build_dimension_sql(
    "skey_territory",
    "territory_id",
    """SELECT extract_no, territory_id, territory_name AS name, country_region_code, territory_group AS "group",
              sales_ytd AS sales, cost_ytd AS cost
       FROM territories""",
)

SHIP_METHODS = build_dimension_sql(
    "skey_ship_method",
    "ship_method_id",
    """SELECT extract_no, lookup_id AS ship_method_id, entry_name AS name, ship_base, ship_rate
       FROM lookups WHERE list_name = 'ship_method'""",
)

PRODUCT_MODELS = build_dimension_sql(
    "skey_product_model",
    "product_model_id",
    "SELECT extract_no, lookup_id AS product_model_id, entry_name AS name FROM lookups WHERE list_name = 'model'",
)

_CUSTOMER_ROWS = "SELECT * EXCLUDE (territory_id) FROM customers"

BASIC_CUSTOMERS = build_dimension_sql(
    "skey", "customer_id", _CUSTOMER_ROWS, winner="ASC"
)
BASIC_PRODUCTS = build_dimension_sql(
    "skey", "product_id", "SELECT * FROM labelled", winner="ASC"
)

RETAIL_PRODUCTS = build_dimension_sql(
    "skey_product",
    "product_id",
    """SELECT extract_no, product_id, brand_id, category_id, product_name, model_year::VARCHAR AS model_year,
              category_name, brand_name
       FROM branded""",
)

RETAIL_CUSTOMERS = build_dimension_sql(
    "skey_customer",
    "customer_id",
    "SELECT extract_no, customer_id, first_name || ' ' || last_name AS full_name, phone, email, city FROM customers",
)

_POLLUTER_ROWS = """
SELECT extract_no, polluter_id AS id, tax_number AS utn, polluter_name AS name, address, registration_date FROM sites"""

POLLUTERS = build_dimension_sql("skey_polluter", "id", _POLLUTER_ROWS)

POLLUTERS_WITHIN_LIMITS = _build_merge_sql(
    f"""{_POLLUTER_ROWS} WHERE extract_no NOT IN (
        SELECT extract_no FROM sites
        WHERE length(tax_number) > 50 OR length(polluter_name) > 50 OR length(address) > 128
    )""",
    "id",
)

INSPECTORS = build_dimension_sql(
    "skey_inspector",
    "id",
    "SELECT extract_no, inspector_id AS id, full_name, national_id AS ssn, address, specialty FROM staff",
)

_CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "phone",
    "email",
    "street",
    "city",
    "state_code",
    "zip_code",
)


def build_customer_sync_sql(inequality_op: str) -> str:
    """Build SQL for the customers of extract 1 after a sync that detects changes with ``inequality_op``."""
    change_condition = " OR ".join(
        f"lower(rtrim(a.{name}, ' ')) {inequality_op} lower(rtrim(b.{name}, ' '))"
        for name in _CUSTOMER_ATTRIBUTES
    )
    return f"""{BOTH_RUNS_CTE},
    winners AS (
        SELECT a.customer_id, if(b.customer_id IS NOT NULL AND ({change_condition}), 2, 1) AS extract_no
        FROM customers a LEFT JOIN customers b ON b.customer_id = a.customer_id AND b.extract_no = 2
        WHERE a.extract_no = 1
    )
    SELECT customer_id, {", ".join(_CUSTOMER_ATTRIBUTES)}, load_time AS etl_load_time
    FROM winners JOIN customers USING (customer_id, extract_no) JOIN runs USING (extract_no)"""


SYNCED_CUSTOMERS = f"SELECT row_number() OVER (ORDER BY customer_id) AS skey, * FROM ({build_customer_sync_sql('<>')})"

REFRESHED_QUANTITIES = f"""
SELECT {_RETAIL_GRAIN}, product_name, if(s.skey IS NULL, c.last_name, s.last_name) AS last_name, total_quantity,
       f.etl_load_time
FROM ({_build_merge_sql(_QUANTITY_ROWS, _RETAIL_GRAIN)}) f
JOIN ({BASIC_PRODUCTS}) USING (product_id)
JOIN ({BASIC_CUSTOMERS}) c USING (customer_id)
LEFT JOIN ({SYNCED_CUSTOMERS}) s USING (customer_id)"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{star}' AS star, count(*) AS fact_rows, coalesce(sum({measure}), 0)::DECIMAL(38, 4) AS control_total
        FROM ({fact_sql})"""
    for star, measure, fact_sql in (
        ("sales", "total_amount", DAILY_SALES),
        ("shipments", "total_amount", DAILY_SHIPMENTS),
        ("retail_basic", "total_quantity", QUARTERLY_QUANTITIES),
        ("retail", "total_sales_amount", QUARTERLY_RETAIL),
        ("inspections", "total_sum_violations", DAILY_INSPECTIONS),
    )
)

RESTART_OUTCOMES = f"""{CURRENT_RUN_CTE},
sizes(table_name, size) AS (
    SELECT 'Dim_Products', count(*) FROM categorised
    UNION ALL SELECT 'Dim_SalesTerritory', count(*) FROM territories WHERE extract_no = 2
    UNION ALL SELECT 'Dim_Date', count(*) FROM ({ORDER_CALENDAR})
    UNION ALL SELECT 'Fact_Sales', count(*) FROM ({DAILY_SALES})
)
SELECT attempt, table_name, attempt = 2 OR table_name <> 'Fact_Sales' AS completed,
       if(completed, size, NULL) AS rows_affected, if(completed, size, 0) AS stored_rows
FROM (SELECT *, unnest([1, 2]) AS attempt FROM sizes)"""

SHIPMENT_LOAD_COUNTS = f"""{BOTH_RUNS_CTE},
sizes(extract_no, table_name, size) AS (
    SELECT extract_no, 'Dim_SalesTerritory', count(*) FROM territories GROUP BY 1
    UNION ALL SELECT extract_no, 'Dim_ProductModel', count(*) FROM lookups WHERE list_name = 'model' GROUP BY 1
    UNION ALL SELECT extract_no, 'Dim_ShipMethod', count(*) FROM lookups WHERE list_name = 'ship_method' GROUP BY 1
    UNION ALL SELECT extract_no, 'Dim_ShipDate', max(ship_date::DATE) - min(ship_date::DATE) + 1 FROM headers GROUP BY 1
    UNION ALL SELECT extract_no, 'Fact_Shipments', count(*) FROM ({_SHIPMENT_ROWS}) GROUP BY 1
),
loads(extract_no, table_name) AS (
    SELECT extract_no,
           unnest(['Dim_SalesTerritory', 'Dim_ProductModel', 'Dim_ShipMethod', 'Dim_ShipDate', 'Fact_Shipments'])
    FROM runs
)
SELECT extract_no AS run_no, table_name, 'Completed' AS status,
       if(table_name = 'Dim_ShipDate', size, coalesce(size, 0)) AS rows_affected
FROM loads LEFT JOIN sizes USING (extract_no, table_name)"""

SALES_WITH_STALE_DIMENSIONS = f"""{BOTH_RUNS_CTE}
SELECT * EXCLUDE (extract_no) FROM ({_SALES_ROWS})
WHERE extract_no = 2
  AND territory_id IN (SELECT territory_id FROM territories WHERE extract_no = 1)
  AND product_id IN (SELECT product_id FROM categorised WHERE extract_no = 1)
  AND date_key IN (SELECT {build_date_key_sql("date_value")} FROM ({_EARLY_ORDER_DAYS}))"""

SALES_WITH_REBUILT_DAYS = f"""
SELECT *, date_key IN (
    SELECT {build_date_key_sql("order_date")} FROM order_headers
    WHERE order_date IS NOT NULL AND (
        recorded_at >= TIMESTAMP '2025-06-01'
        OR order_id IN (SELECT order_id FROM order_lines WHERE recorded_at >= TIMESTAMP '2025-06-01')
    )
) AS rebuilt
FROM ({DAILY_SALES})"""

STALE_SHIPMENTS = f"""{BOTH_RUNS_CTE}
SELECT * EXCLUDE (extract_no) FROM ({_SHIPMENT_ROWS})
QUALIFY max(extract_no) OVER (PARTITION BY {_SHIPMENT_GRAIN}) = 1"""

DATED_SALES = f"""
SELECT *, year(date_value)::INTEGER AS year, quarter(date_value)::INTEGER AS quarter
FROM (SELECT *, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS date_value FROM ({DAILY_SALES}))"""

WIDE_SALES = f"""{CURRENT_RUN_CTE}
SELECT territory_id, product_id, date_key, total_quantity, total_amount, year, quarter,
       territory_name, territory_group, product_name, color, category_name
FROM ({DATED_SALES}) JOIN categorised USING (product_id) JOIN territories USING (extract_no, territory_id)"""

LISTED_AND_PLACEHOLDER_PRODUCTS = f"""{BOTH_RUNS_CTE},
seen AS (
    SELECT product_id, min(extract_no) AS added_in
    FROM (SELECT extract_no, product_id FROM catalogue UNION ALL SELECT extract_no, product_id FROM lines)
    GROUP BY ALL
),
listed AS (
    SELECT product_id, min(extract_no) AS listed_in, arg_max(product_name, extract_no) AS product_name
    FROM catalogue GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY added_in, product_id) AS skey, product_id, product_name, added_in,
       CASE WHEN listed_in IS NULL THEN 'placeholder' WHEN listed_in > added_in THEN 'resolved'
            ELSE 'listed' END AS origin
FROM seen LEFT JOIN listed USING (product_id)"""

PRICE_VERSIONS = """
WITH earlier AS (SELECT product_id, standard_cost, list_price FROM products WHERE extract_no = 1),
later AS (SELECT product_id, standard_cost, list_price FROM products WHERE extract_no = 2)
SELECT product_id, DATE '2025-06-01' AS valid_from, NULL::DATE AS valid_to, standard_cost, list_price
FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT product_id, DATE '2025-06-01', DATE '2026-01-01', standard_cost, list_price FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT product_id, DATE '2026-01-01', NULL, standard_cost, list_price FROM (FROM later EXCEPT FROM earlier)"""

CUSTOMERS_AFTER_ERASURE = f"""WITH runs(extract_no, load_time) AS (VALUES (1, TIMESTAMP '2025-06-01')), {_SOURCE_CTES},
offers AS (SELECT 'retail_basic' AS star, product_id FROM catalogue UNION ALL SELECT 'retail', product_id FROM branded),
bought AS (
    SELECT star, customer_id, count(DISTINCT (product_id, year(order_date), quarter(order_date))) AS fact_rows
    FROM headers JOIN lines USING (order_id) JOIN offers USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL
),
staying AS (
    SELECT customer_id, first_name || ' ' || last_name AS full_name, phone, email, city, true AS stays
    FROM customers WHERE customer_id IN (SELECT customer_id FROM store_customers WHERE extract_no = 2)
)
SELECT star, customer_id, stays IS NULL AS erased, full_name, phone, email, city, coalesce(fact_rows, 0) AS fact_rows
FROM (SELECT customer_id, unnest(['retail_basic', 'retail']) AS star FROM customers)
LEFT JOIN staying USING (customer_id) LEFT JOIN bought USING (star, customer_id)"""
