"""DuckDB SQL fragments for derived columns, used in the reference queries that verify results."""

MODEL_CATEGORY = "split_part(model_id, '-', 1)"

REVENUE_PER_UNIT = "(CAST(revenue AS DOUBLE) / nullif(units_sold, 0))"

HAS_CALENDAR_MONTH = "sale_year BETWEEN 1970 AND 2099 AND sale_month BETWEEN 1 AND 12"

SALE_DATE = f"""
CASE WHEN {HAS_CALENDAR_MONTH} AND sale_day BETWEEN 1 AND 31
     THEN TRY_CAST(sale_year || '-' || sale_month || '-' || sale_day AS DATE) END
"""

TOTAL_REVENUE = "CAST(coalesce(sum(revenue), 0) AS BIGINT)"

TOTAL_UNITS = "CAST(coalesce(sum(units_sold), 0) AS BIGINT)"
