"""Independent DuckDB SQL reference implementations of the report queries."""

from starmart.functions.equivalent_sql import (
    HAS_CALENDAR_MONTH,
    MODEL_CATEGORY,
    REVENUE_PER_UNIT,
    SALE_DATE,
    TOTAL_REVENUE,
    TOTAL_UNITS,
)
from starmart.plans.equivalent_sql import FLAT_COLUMNS, star_join_sql

UNITS_BY_YEAR_BRANCH = """
SELECT sale_year, branch_name, CAST(sum(units_sold) AS BIGINT) AS total_units
FROM sales_data GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 3 DESC NULLS LAST, 2 NULLS FIRST
"""

TOP_BRANCHES_PER_YEAR = f"""
WITH ranked AS (
    SELECT sale_year, branch_id, {TOTAL_UNITS} AS total_units,
           rank() OVER (PARTITION BY sale_year ORDER BY {TOTAL_UNITS} DESC) AS units_rank
    FROM sales_data WHERE sale_year IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2
)
SELECT r.*, p.units_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.branch_id = r.branch_id AND p.sale_year = CAST(r.sale_year AS INT) - 1
WHERE r.units_rank <= 10
"""

MONTHLY_REVENUE_TREND = f"""
WITH months AS (
    SELECT {MODEL_CATEGORY} AS model_category, sale_year, sale_month,
           {TOTAL_REVENUE} AS total_revenue
    FROM sales_data WHERE {HAS_CALENDAR_MONTH} GROUP BY 1, 2, 3
)
SELECT m.*,
       CAST(sum(m.total_revenue) OVER (
           PARTITION BY m.model_category, m.sale_year ORDER BY m.sale_month) AS BIGINT)
           AS ytd_revenue,
       p.total_revenue AS prior_year_revenue,
       CASE WHEN p.total_revenue > 0 THEN (m.total_revenue - p.total_revenue) / p.total_revenue END
           AS growth
FROM months m LEFT JOIN months p ON p.model_category IS NOT DISTINCT FROM m.model_category
    AND p.sale_year = m.sale_year - 1 AND p.sale_month = m.sale_month
"""

SALES_ROLLUP = f"""
SELECT CASE grouping(sale_year, sale_month, product_name)
           WHEN 0 THEN 'product' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS grain,
       sale_year, sale_month, product_name, count(*) AS row_count,
       {TOTAL_REVENUE} AS total_revenue, {TOTAL_UNITS} AS total_units,
       count(DISTINCT branch_id) AS branch_count
FROM sales_data GROUP BY ROLLUP (sale_year, sale_month, product_name)
"""

PRODUCT_MARKET_SHARE = f"""
WITH units AS (
    SELECT sale_year,
           translate(product_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS product,
           {TOTAL_UNITS} AS total_units
    FROM sales_data WHERE sale_year IS NOT NULL GROUP BY 1, 2
),
shares AS (
    SELECT *, total_units / nullif(sum(total_units) OVER (PARTITION BY sale_year), 0) AS unit_share
    FROM units
)
SELECT s.*, p.unit_share AS previous_share
FROM shares s LEFT JOIN shares p
    ON p.product IS NOT DISTINCT FROM s.product AND p.sale_year = CAST(s.sale_year AS INT) - 1
"""

DATE_LABEL_CALENDAR = f"""
WITH days AS (
    SELECT date_id, {SALE_DATE} AS day, count(*) AS n
    FROM sales_data WHERE date_id IS NOT NULL GROUP BY 1, 2
)
SELECT date_id, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (day IS NULL), 0) AS BIGINT) AS undated_rows,
       count(day) AS date_count, min(day) AS first_date, max(day) AS last_date,
       first(day ORDER BY n DESC, day) FILTER (day IS NOT NULL) AS usual_date
FROM days GROUP BY 1
"""

DEALER_ROLLING_REVENUE = f"""
WITH days AS (
    SELECT dealer_id, {SALE_DATE} AS sale_date, {TOTAL_REVENUE} AS day_revenue,
           {TOTAL_UNITS} AS day_units
    FROM sales_data WHERE dealer_id IS NOT NULL AND {SALE_DATE} IS NOT NULL GROUP BY 1, 2
)
SELECT dealer_id, sale_date, day_revenue, CAST(sum(day_revenue) OVER w AS BIGINT) AS revenue_28d,
       CAST(sum(day_units) OVER w AS BIGINT) AS units_28d,
       CAST(count(*) OVER w AS INT) AS active_days_28d
FROM days
WINDOW w AS (PARTITION BY dealer_id ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)
"""

DEALER_COHORT_RETENTION = f"""
WITH active AS (
    SELECT DISTINCT dealer_id, make_date(sale_year, sale_month, 1) AS month
    FROM sales_data WHERE dealer_id IS NOT NULL AND units_sold > 0 AND {HAS_CALENDAR_MONTH}
),
cohorts AS (
    SELECT dealer_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM active GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
       count(*) AS active_dealers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (dealer_id) GROUP BY cohort_month, month, cohort_size
"""

BRANCH_DEALER_NETWORKS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT 'branch' || branch_id AS a, 'dealer' || dealer_id AS b FROM sales_data
    WHERE branch_id IS NOT NULL AND dealer_id IS NOT NULL
),
both_ways AS MATERIALIZED (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
reach AS (
    SELECT b AS member, substring(b, 7) AS dealer FROM links
    UNION
    SELECT b, dealer FROM reach JOIN both_ways ON member = a
    WHERE starts_with(b, 'branch') OR dealer < substring(b, 7)
),
members AS (
    SELECT left(member, 6) AS member_type, substring(member, 7) AS member_id,
           min(dealer) AS network_id
    FROM reach GROUP BY member
)
SELECT *, count(*) FILTER (member_type = 'branch') OVER w AS branch_count,
       count(*) FILTER (member_type = 'dealer') OVER w AS dealer_count
FROM members WINDOW w AS (PARTITION BY network_id)
"""

PRICE_OUTLIERS = f"""
WITH priced AS (
    SELECT branch_id, dealer_id, model_id, date_id, revenue, units_sold,
           {REVENUE_PER_UNIT} AS revenue_per_unit,
           median({REVENUE_PER_UNIT}) OVER (PARTITION BY model_id) AS median_price
    FROM sales_data WHERE model_id IS NOT NULL AND revenue > 0 AND units_sold > 0
)
SELECT *, CASE WHEN revenue_per_unit > median_price THEN 'high' ELSE 'low' END AS direction
FROM priced WHERE revenue_per_unit > 5 * median_price OR revenue_per_unit < median_price / 5
"""

FLAT_STAR = f"SELECT {FLAT_COLUMNS} FROM {star_join_sql('stored_fact_sales')}"

CATEGORY_REVENUE = f"""
SELECT model_category, count(*) AS fact_count, {TOTAL_REVENUE} AS total_revenue,
       {TOTAL_UNITS} AS total_units,
       sum(revenue) FILTER (units_sold IS NOT NULL)
           / nullif(sum(units_sold) FILTER (revenue IS NOT NULL), 0) AS revenue_per_unit,
       count(DISTINCT dealer_id) AS dealer_count
FROM ({FLAT_STAR}) GROUP BY 1
"""

TOP_MODELS_PER_DEALER = f"""
SELECT dealer_id,
       CAST(row_number() OVER (PARTITION BY dealer_id ORDER BY {TOTAL_REVENUE} DESC, model_id)
            AS INT) AS model_rank,
       model_id, {TOTAL_REVENUE} AS total_revenue, {TOTAL_UNITS} AS total_units
FROM ({FLAT_STAR}) WHERE dealer_id IS NOT NULL AND model_id IS NOT NULL
GROUP BY dealer_id, model_id QUALIFY model_rank <= 3
"""

DEALER_CONCENTRATION = f"""
WITH totals AS (
    SELECT dealer_id, {TOTAL_REVENUE} AS total_revenue FROM ({FLAT_STAR}) GROUP BY 1
),
names AS (
    SELECT dealer_id, dealer_name FROM stored_dim_dealer
    QUALIFY 1 = row_number() OVER (PARTITION BY dealer_id ORDER BY dealer_dim_key)
)
SELECT dealer_id, dealer_name, total_revenue, row_number() OVER w AS revenue_rank,
       CAST(sum(total_revenue) OVER w AS BIGINT) AS cumulative_revenue,
       sum(total_revenue) OVER w / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM totals JOIN names USING (dealer_id) WINDOW w AS (ORDER BY total_revenue DESC, dealer_id)
"""
