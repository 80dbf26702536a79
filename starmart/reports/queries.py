"""Report queries over the tables in a data directory. Each function takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession

from starmart.lake.paths import StoragePath
from starmart.model import DEALER, MODEL
from starmart.operators.merge import union_all
from starmart.plans.warehouse import create_scratch_warehouse
from starmart.reports import dealers, prices, sales, star
from starmart.sources.datasets import Dataset


def units_by_year_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per year and branch name, in descending order within each year."""
    return sales.units_by_year_and_branch(Dataset(spark, data_dir).sales)


def top_branches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling branches of each year, with their prior-year rank."""
    return sales.top_branches(Dataset(spark, data_dir).sales)


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per model category, with YTD revenue and year-over-year growth."""
    return sales.monthly_trend(Dataset(spark, data_dir).sales)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and active branches by year, month and product, with a grand total."""
    return sales.rollup(Dataset(spark, data_dir).sales)


def product_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each make's share of annual units sold, with its prior-year share."""
    return sales.market_share(Dataset(spark, data_dir).sales)


def date_label_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each date label to its calendar dates, so the star schema can be queried by date."""
    return sales.label_calendar(Dataset(spark, data_dir).sales)


def dealer_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's revenue and units over the trailing 28 calendar days."""
    return dealers.rolling_revenue(Dataset(spark, data_dir).sales)


def dealer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dealers still active in each month after their first sale."""
    return dealers.cohort_retention(Dataset(spark, data_dir).sales)


def branch_dealer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distribution networks: the connected components of the branch-dealer sales graph."""
    return dealers.distribution_networks(Dataset(spark, data_dir).sales)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced five times above or below their model's median, e.g. mistyped amounts."""
    return prices.outlying_prices(Dataset(spark, data_dir).sales)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each stored dimension as an external gold table and preview up to 100 rows each."""
    dataset = Dataset(spark, data_dir)
    gold = create_scratch_warehouse(spark).star
    previews = []
    for dimension, table in gold.dimensions.items():
        path = dataset.path(f"stored_dim_{dimension.name}")
        schema = dataset.members(dimension).schema
        spark.catalog.createTable(
            table.name, str(StoragePath(spark, path)), "parquet", schema
        )
        previews.append(star.preview_dimension(spark.table(table.name), dimension))
    return union_all(previews)


def star_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored star schema as the denormalized gold table `sales_flat` for dashboards."""
    dataset = Dataset(spark, data_dir)
    flat_df = star.flatten(dataset.facts, dataset.dimensions)
    export_table = create_scratch_warehouse(spark).star.table(
        "sales_flat", flat_df.schema
    )
    export_table.replace(flat_df)
    return export_table.read()


def star_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, average price and dealer count per model category of stored facts."""
    dataset = Dataset(spark, data_dir)
    return star.category_revenue(
        dataset.facts, dataset.members(MODEL), dataset.members(DEALER)
    )


def star_top_models_per_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's top three models by revenue from the stored star schema."""
    dataset = Dataset(spark, data_dir)
    return star.top_models(
        dataset.facts, dataset.members(MODEL), dataset.members(DEALER)
    )


def star_dealer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dealers in the stored star schema by revenue, with cumulative revenue share."""
    dataset = Dataset(spark, data_dir)
    return star.dealer_concentration(dataset.facts, dataset.members(DEALER))
