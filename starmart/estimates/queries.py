"""Estimation queries over the tables in a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.estimates import sketches
from starmart.estimates.demand import forecast_demand
from starmart.estimates.price_index import like_for_like_index
from starmart.estimates.segments import segment_dealers
from starmart.estimates.suggestions import recommend_models
from starmart.estimates.unit_price import fit_unit_prices
from starmart.functions.sales import has_price, revenue_per_unit
from starmart.model import MEASURES, SALE_IDS
from starmart.sources.datasets import Dataset


def approx_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct branch and dealer counts for each model category, per year and overall."""
    return sketches.estimate_active_members(Dataset(spark, data_dir).sales)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per product and year."""
    return sketches.estimate_price_quantiles(Dataset(spark, data_dir).sales)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids and date labels that account for roughly 0.5% or more of all rows."""
    return sketches.find_heavy_keys(Dataset(spark, data_dir).sales)


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index adjusted for changes in the vehicle model mix."""
    return like_for_like_index(Dataset(spark, data_dir).sales)


def unit_price_model(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Predict the unit price of each priced sale in `year`, training on earlier years."""
    sales = Dataset(spark, data_dir).sales.drop("branch_name", "dealer_name")
    model = fit_unit_prices(sales, before_year=year)
    predictions = model.predict(sales.filter(has_price() & (col("sale_year") == year)))
    actual_price = revenue_per_unit().alias("revenue_per_unit")
    return predictions.select(*SALE_IDS, *MEASURES, actual_price, "predicted_price")


def product_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast monthly units per product for `year` from the preceding four years."""
    return forecast_demand(Dataset(spark, data_dir).sales, year)


def dealer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dealers into five segments by sales volume, price level and order size."""
    return segment_dealers(Dataset(spark, data_dir).sales)


def dealer_model_recommendations(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Recommend five new vehicle models per dealer for `year`, based on earlier years."""
    return recommend_models(Dataset(spark, data_dir).sales, before_year=year)
