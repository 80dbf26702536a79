"""Price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starmart.functions.sales import has_price, revenue_per_unit
from starmart.lake.scratch import materialize
from starmart.model import MEASURES, SALE_IDS
from starmart.operators.joins import lookup_join
from starmart.operators.quantiles import exact_median


def outlying_prices(sales: DataFrame, factor: float = 5) -> DataFrame:
    """Return sales priced more than `factor` times above or below their model's exact median."""
    price = col("revenue_per_unit")
    median = col("median_price")
    priced_sales = sales.filter(col("model_id").isNotNull() & has_price()).select(
        *SALE_IDS, *MEASURES, revenue_per_unit().alias("revenue_per_unit")
    )
    medians = materialize(
        exact_median(priced_sales, ["model_id"], "revenue_per_unit", "median_price")
    )
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(priced_sales, medians, ["model_id"], "inner")
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )
