"""Monthly demand forecasting with a linear trend and month-of-year seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, when

from starmart.functions.sales import total


def forecast_demand(sales: DataFrame, year: int, history_years: int = 4) -> DataFrame:
    """Forecast units per product for each month of `year`, fitting on the preceding years.

    Months without sales count as 0, so every product has the same complete grid of months. On
    such a grid, least squares has a closed form: a month's level is its mean across years, and
    the slope comes from the yearly totals. A single aggregation therefore fits all products.
    """
    if history_years < 2:
        raise ValueError("A trend needs at least two years of history")
    years = range(year - history_years, year)

    units = col("units_sold")
    month = col("sale_month")
    # Doubling the offset from the midpoint year makes it an integer, which keeps the sum exact.
    doubled_year_offset = 2 * col("sale_year").cast("int") - (years[0] + years[-1])
    product_stats = (
        sales.filter(col("product_name").isNotNull())
        .filter(col("sale_year").between(years[0], years[-1]) & month.between(1, 12))
        .groupBy("product_name")
        .agg(
            array(*[total(when(month == m, units)) for m in range(1, 13)]).alias(
                "sums"
            ),
            total(doubled_year_offset * units).alias("moment"),
            total(units).alias("history_units"),
        )
    )
    # With n years, the yearly slope is moment / (2n(n^2 - 1)), and `year` is (n + 1) / 2 years
    # past the midpoint. Trend and level share a denominator, so only the final division rounds.
    scale = 4 * (history_years - 1)
    forecast = (scale * col("month_sum") + col("moment")) / (scale * history_years)
    return product_stats.select(
        "*", posexplode("sums").alias("month_index", "month_sum")
    ).select(
        "product_name",
        lit(year).cast("smallint").alias("sale_year"),
        (col("month_index") + 1).cast("smallint").alias("sale_month"),
        forecast.alias("forecast_units"),
        "history_units",
    )
