"""Read and write queries for the supported formats, run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.model import LABEL, SALES_FIELDS
from starmart.sources.database import (
    Database,
    get_or_create_database,
    unique_table_name,
)
from starmart.sources.datasets import Dataset


def database_append(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str | None = None,
) -> DataFrame:
    """Append the sales and then all deliveries to a database table, and read it back.

    `database` defaults to the one in the session config, falling back to an embedded database.
    """
    dataset = Dataset(spark, data_dir)
    database = database or get_or_create_database(spark)
    table = table or unique_table_name("sales_data")
    for df in (dataset.sales, dataset.deliveries):
        database.append(df, table, SALES_FIELDS)
    return database.read(table, SALES_FIELDS, split_by=LABEL)


def units_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with `units_sold` cast to string. The stored data is not modified."""
    sales = Dataset(spark, data_dir).sales
    return sales.withColumn("units_sold", col("units_sold").cast("string"))
