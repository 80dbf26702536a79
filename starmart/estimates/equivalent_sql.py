"""Independent DuckDB reference queries for the estimates that have an exact expected result."""

HEAVY_KEYS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS id_value, count(*) AS row_estimate,
           (SELECT count(*) FROM sales_data) AS total_rows
    FROM sales_data GROUP BY {name}
    HAVING count(*) >= (SELECT count(*) FROM sales_data) * CAST(0.0045 AS DOUBLE)
    """ for name in ("branch_id", "dealer_id", "model_id", "date_id"))

# A forecast fitted on four years of integer units is always a multiple of 1/48.
PRODUCT_DEMAND_FORECAST = """
WITH history AS (
    SELECT product_name, sale_year, sale_month, sum(units_sold) AS units FROM sales_data
    WHERE product_name IS NOT NULL AND sale_year BETWEEN 2021 AND 2024
      AND sale_month BETWEEN 1 AND 12
    GROUP BY ALL
),
grid AS (
    SELECT product_name, 2021 + step // 12 AS sale_year, step % 12 + 1 AS sale_month
    FROM (SELECT product_name, unnest(range(48)) AS step FROM history GROUP BY product_name)
),
months AS (
    SELECT product_name, sale_month, sum(coalesce(units, 0)) AS month_sum,
           regr_slope(coalesce(units, 0), sale_year) AS slope
    FROM grid LEFT JOIN history USING (product_name, sale_year, sale_month) GROUP BY 1, 2
)
SELECT product_name, CAST(2025 AS SMALLINT) AS sale_year,
       CAST(sale_month AS SMALLINT) AS sale_month,
       CAST(48 * (month_sum / 4 + 2.5 * avg(slope) OVER w) AS BIGINT) / 48 AS forecast_units,
       CAST(sum(month_sum) OVER w AS BIGINT) AS history_units
FROM months WINDOW w AS (PARTITION BY product_name)
"""
