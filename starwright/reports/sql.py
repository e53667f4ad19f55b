"""Independent reference queries in DuckDB SQL, used by the tests to verify the reports."""

from __future__ import annotations

from starwright.plans.sql import (
    CITATIONS,
    CURRENT_RUN_CTE,
    DAILY_SHIPMENTS,
    DATED_SALES,
    NET_REVENUE,
    build_citation_measures_sql,
    days_of,
    build_retail_lines_sql,
)

_WITH_SALES = f"{CURRENT_RUN_CTE}, sales AS ({DATED_SALES}), regions AS (FROM territories WHERE extract_no = 2)"
_TOTALS = (
    "sum(total_quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_amount"
)
_TERRITORY_DAYS = f"""
SELECT territory_id, unnest((SELECT list(date_value) FROM ({days_of("order_headers", "order_date")}))) AS date_value
FROM territories WHERE extract_no = 2"""

SALES_SUBTOTALS = f"""{_WITH_SALES}
SELECT (4 - grouping(year) - grouping(quarter) - grouping(territory_group) - grouping(territory_id))::INTEGER AS depth,
       year, quarter, territory_group, territory_id, {_TOTALS}
FROM sales JOIN regions USING (territory_id)
GROUP BY ROLLUP (year, quarter, territory_group, territory_id) HAVING count(*) > 0"""

CATEGORY_MARGINS = f"""{_WITH_SALES}
SELECT *, revenue - cost AS margin, (revenue - cost)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM (
    SELECT parent_category_id AS category_id, year, quarter, category_name, sum(total_amount) AS revenue,
           sum(total_quantity * standard_cost) AS cost
    FROM sales JOIN categorised USING (product_id) GROUP BY ALL
)"""

HISTORIC_MARGINS = f"""{_WITH_SALES},
costed AS (
    SELECT *,
           (SELECT arg_max(standard_cost, taken_at) FROM price_lists l
            WHERE l.product_id = sales.product_id AND CAST(taken_at AS DATE) <= date_value) AS cost_then,
           (SELECT arg_min(standard_cost, taken_at) FROM price_lists l
            WHERE l.product_id = sales.product_id) AS earliest
    FROM sales
)
SELECT territory_id, year, quarter, sum(total_amount) AS revenue,
       sum(if(cost_then IS NOT NULL, total_amount, 0)) AS costed_revenue,
       sum(if(cost_then IS NULL AND earliest IS NOT NULL, total_amount, 0)) AS backdated_revenue,
       sum(total_amount - total_quantity * coalesce(cost_then, earliest)) AS margin
FROM costed GROUP BY ALL"""

RESTATED_FINES = """
WITH cited AS (
    SELECT row_number() OVER () AS citation, *, recorded_at < TIMESTAMP '2025-06-01' AS was_recorded
    FROM proceeding_violations JOIN proceedings USING (proceeding_id) WHERE held_at IS NOT NULL
),
fines AS (
    SELECT citation, polluter_id, held_at, was_recorded, count(*) = 2 AS in_both,
           coalesce(sum(amount) FILTER (extract_no = 1), 0) AS old_fine,
           coalesce(sum(amount) FILTER (extract_no = 2), 0) AS new_fine
    FROM cited JOIN violations USING (violation_id) JOIN polluters USING (polluter_id, extract_no)
    JOIN inspectors USING (inspector_id, extract_no)
    JOIN (SELECT employee_id AS inspector_id, extract_no FROM employees) USING (inspector_id, extract_no)
    WHERE extract_no = 2 OR was_recorded GROUP BY ALL
)
SELECT polluter_id, CAST(year(held_at) AS INTEGER) AS year, CAST(month(held_at) AS INTEGER) AS month,
       sum(old_fine) AS old_total,
       sum(if(NOT was_recorded, new_fine - old_fine, 0)) AS recorded_change,
       sum(if(in_both, new_fine - old_fine, 0)) AS tariff_change,
       sum(if(was_recorded AND NOT in_both, new_fine - old_fine, 0)) AS listing_change,
       sum(new_fine) AS new_total
FROM fines GROUP BY ALL"""

SALES_TO_DATE = f"""{_WITH_SALES},
daily AS (
    SELECT territory_id, date_value, coalesce(sum(total_amount), 0) AS day_amount
    FROM ({_TERRITORY_DAYS}) LEFT JOIN sales USING (territory_id, date_value) GROUP BY ALL
)
SELECT *,
       sum(day_amount) OVER (PARTITION BY territory_id ORDER BY date_value RANGE INTERVAL 27 DAYS PRECEDING)
           AS trailing_amount,
       sum(day_amount) OVER (PARTITION BY territory_id, year(date_value) ORDER BY date_value) AS ytd_amount
FROM daily"""

BEST_SELLERS = f"""{_WITH_SALES}
SELECT territory_id, year, quarter,
       row_number() OVER (PARTITION BY territory_id, year, quarter ORDER BY total_amount DESC, product_id)::INTEGER
           AS sales_rank,
       product_id, product_name, total_quantity, total_amount
FROM (SELECT territory_id, year, quarter, product_id, {_TOTALS} FROM sales GROUP BY ALL)
JOIN catalogue USING (product_id) QUALIFY sales_rank <= 10"""

ABC_CLASSES = f"""{_WITH_SALES},
revenues AS (SELECT product_id, sum(total_amount) AS revenue FROM sales GROUP BY ALL HAVING revenue > 0),
ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS revenue_before,
           sum(revenue) OVER () AS total
    FROM revenues
)
SELECT product_id, revenue, revenue_before,
       CASE WHEN revenue_before * 100 < total * 80 THEN 'A' WHEN revenue_before * 100 < total * 95 THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked"""

ORDERED_VS_SHIPPED = f"""{_WITH_SALES},
ordered AS (SELECT territory_id, year, quarter, sum(total_quantity)::BIGINT AS quantity FROM sales GROUP BY ALL),
shipped AS (
    SELECT territory_id, date_key // 10000 AS year, quarter(strptime(date_key::VARCHAR, '%Y%m%d'))::INTEGER AS quarter,
           sum(total_quantity)::BIGINT AS quantity
    FROM ({DAILY_SHIPMENTS}) GROUP BY ALL
)
SELECT territory_id, year, quarter, territory_name, coalesce(ordered.quantity, 0) AS ordered_quantity,
       coalesce(shipped.quantity, 0) AS shipped_quantity, ordered_quantity - shipped_quantity AS difference
FROM ordered FULL JOIN shipped USING (territory_id, year, quarter) JOIN regions USING (territory_id)"""

OPEN_ORDERS = f"""
WITH days AS ({_TERRITORY_DAYS}),
placed AS (SELECT territory_id, order_date::DATE AS date_value, count(*) AS orders FROM order_headers GROUP BY ALL),
waiting AS (
    SELECT territory_id, date_value::DATE AS date_value, count(*) AS orders
    FROM (
        SELECT territory_id, unnest(generate_series(
            order_date::DATE, least(ship_date::DATE - 1, (SELECT max(date_value) FROM days)), INTERVAL 1 DAY
        )) AS date_value
        FROM order_headers
    ) GROUP BY ALL
)
SELECT territory_id, date_value, coalesce(placed.orders, 0) AS placed_orders, coalesce(waiting.orders, 0) AS open_orders
FROM days LEFT JOIN placed USING (territory_id, date_value) LEFT JOIN waiting USING (territory_id, date_value)"""

LEAD_TIMES = """
SELECT ship_method_id, year(ship_date)::INTEGER AS year, quarter(ship_date)::INTEGER AS quarter,
       entry_name AS method_name, count(*) AS num_orders, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days, max(days) AS max_days
FROM (SELECT *, (ship_date::DATE - order_date::DATE)::INTEGER AS days FROM order_headers)
JOIN lookups ON lookup_id = ship_method_id AND list_name = 'ship_method' AND extract_no = 2
WHERE days >= 0 GROUP BY 1, 2, 3, 4"""

BRAND_QUARTERS = f"""{CURRENT_RUN_CTE}
SELECT brand_id, category_id, year, quarter, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS num_customers, count(DISTINCT product_id) AS num_products_sold,
       {NET_REVENUE} AS net_revenue, avg(list_price) AS average_price
FROM ({build_retail_lines_sql("branded")}) JOIN branded USING (product_id) GROUP BY ALL"""

PRODUCT_PAIRS = """
WITH bought AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM bought)
SELECT *, pair_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM bought) / orders_a / orders_b AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 5
)"""

COHORT_RETENTION = f"""{CURRENT_RUN_CTE},
orders AS (
    SELECT customer_id, date_trunc('quarter', order_date) AS period,
           min(period) OVER (PARTITION BY customer_id) AS cohort
    FROM order_headers SEMI JOIN customers USING (customer_id) WHERE order_date IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL)
SELECT year(cohort)::INTEGER AS cohort_year, quarter(cohort)::INTEGER AS cohort_quarter,
       date_diff('quarter', cohort, period)::INTEGER AS quarters_later, count(DISTINCT customer_id) AS active_customers,
       cohort_size, active_customers / cohort_size AS retention
FROM orders JOIN sizes USING (cohort) GROUP BY cohort, period, cohort_size"""

IDENTITY_GROUPS = """
WITH RECURSIVE accounts AS (SELECT DISTINCT customer_id, email, phone FROM store_customers WHERE extract_no = 2),
contacts AS (
    SELECT customer_id, 'email ' || nullif(lower(trim(email, ' ')), '') AS contact FROM accounts
    UNION ALL
    SELECT customer_id, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM accounts
),
links AS (SELECT a.customer_id, b.customer_id AS other FROM contacts a JOIN contacts b USING (contact)),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)"""

MONTHLY_INSPECTIONS = f"{CURRENT_RUN_CTE} {build_citation_measures_sql('polluter_id, inspector_id, year, month')}"

PROCEEDING_MEANS = f"""{CURRENT_RUN_CTE}
SELECT polluter_id, inspector_id, date_key, count(*) AS num_proceedings, avg(cited) AS mean_violations,
       avg(fine) AS mean_fine
FROM (SELECT DISTINCT polluter_id, inspector_id, date_key, proceeding_id, cited, fine FROM ({CITATIONS}))
GROUP BY ALL"""

INSPECTOR_WORKLOADS = f"""{CURRENT_RUN_CTE},
fines AS (FROM proceeding_violations JOIN violations USING (violation_id) WHERE extract_no = 2)
SELECT inspector_id, year(held_at)::INTEGER AS year, full_name, specialty,
       count(DISTINCT proceeding_id) AS num_proceedings, count(DISTINCT polluter_id) AS num_polluters,
       count(*) FILTER (violation_id IS NULL) AS clean_proceedings, coalesce(sum(amount), 0) AS total_fines,
       (num_proceedings - clean_proceedings) / num_proceedings AS hit_rate
FROM proceedings JOIN staff USING (inspector_id) LEFT JOIN fines USING (proceeding_id)
WHERE held_at IS NOT NULL GROUP BY 1, 2, 3, 4"""

REPEAT_OFFENCES = """
WITH offences AS (
    SELECT DISTINCT polluter_id, violation_id, held_at::DATE AS day
    FROM proceedings JOIN proceeding_violations USING (proceeding_id)
)
SELECT polluter_id, violation_id, later.day AS offence_day, max(earlier.day) AS previous_day, count(*) AS earlier_days
FROM offences later JOIN offences earlier USING (polluter_id, violation_id)
WHERE later.day - earlier.day BETWEEN 1 AND 365 GROUP BY ALL"""

FREQUENT_VIOLATION_SETS = """
WITH RECURSIVE cited AS (SELECT DISTINCT * FROM proceeding_violations WHERE violation_id IS NOT NULL),
needed AS (SELECT greatest(5, count(DISTINCT proceeding_id) / 1000) FROM cited),
single AS (
    SELECT violation_id, list(proceeding_id) AS holders FROM cited GROUP BY ALL HAVING count(*) >= (FROM needed)
),
sets(ids, holders) AS (
    SELECT [violation_id], holders FROM single
    UNION ALL
    SELECT list_append(ids, violation_id), list_intersect(sets.holders, single.holders) AS common
    FROM sets JOIN single ON violation_id > ids[-1] WHERE len(common) >= (FROM needed)
)
SELECT array_to_string(ids, ',') AS violation_ids, len(ids)::INTEGER AS set_size, len(holders) AS num_proceedings
FROM sets"""
