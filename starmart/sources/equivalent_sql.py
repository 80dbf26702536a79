"""Independent DuckDB SQL reference implementations of this package's queries."""

ALL_SALES = """
SELECT * FROM sales_data UNION ALL SELECT * EXCLUDE (batch_no) FROM sales_increments
"""

UNITS_AS_TEXT = (
    "SELECT * REPLACE (CAST(units_sold AS VARCHAR) AS units_sold) FROM sales_data"
)
