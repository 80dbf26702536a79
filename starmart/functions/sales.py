"""Column expressions for derived sales fields and measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, try_divide


def model_category(model_id: Column | str = "model_id") -> Column:
    """Return the model ID prefix before the first dash, or the full ID if it has no dash."""
    return substring_index(model_id, "-", 1)


def revenue_per_unit() -> Column:
    """Return unrounded revenue / units_sold, or null if either is null or units_sold is 0."""
    return try_divide("revenue", "units_sold")


def has_price() -> Column:
    """Return true for sales with positive revenue and units, excluding returns and giveaways."""
    return (col("revenue") > 0) & (col("units_sold") > 0)


def total(measure: Column | str) -> Column:
    """Sum a measure, returning 0 instead of null for a group with no non-null values."""
    return coalesce(F.sum(measure), lit(0))
