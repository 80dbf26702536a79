"""The silver layer: all bronze rows with derived columns added and no cleansing applied."""

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.sales import model_category, revenue_per_unit
from starmart.lake.layers import Layer
from starmart.lake.paths import Location, StoragePath
from starmart.lake.tables import read_folders
from starmart.model import SALES_COLUMNS, SALES_SCHEMA


def enrich(bronze_df: DataFrame) -> DataFrame:
    """Add `model_category` and `revenue_per_unit` to a batch or streaming sales DataFrame."""
    return bronze_df.withColumns(
        {"model_category": model_category(), "revenue_per_unit": revenue_per_unit()}
    )


def rebuild_silver(
    spark: SparkSession, bronze_path: Location, silver_path: Location
) -> None:
    """Overwrite the silver directory with all enriched bronze rows, using the same partitioning."""
    if StoragePath(spark, silver_path).overlaps(StoragePath(spark, bronze_path)):
        raise ValueError(
            f"Silver in {silver_path} would overwrite or lie inside bronze in {bronze_path}"
        )
    Layer(spark, bronze_path, SALES_SCHEMA).finish_swap()
    bronze_df = read_folders(spark, SALES_SCHEMA, bronze_path)
    partition_columns = [
        column for column in bronze_df.columns if column not in SALES_COLUMNS
    ]
    writer = enrich(bronze_df).write.option("partitionOverwriteMode", "static")
    writer.parquet(str(silver_path), mode="overwrite", partitionBy=partition_columns)


def read_silver(spark: SparkSession, path: Location) -> DataFrame:
    """Read silver by path. Derived columns are recomputed, so a raw sales directory also works."""
    return enrich(read_folders(spark, SALES_SCHEMA, path).select(*SALES_COLUMNS))


def query_silver(
    spark: SparkSession, silver_path: Location, statement: str
) -> DataFrame:
    """Run SQL with `{silver}` as a placeholder for the silver path, without registering a table."""
    escaped_path = str(silver_path).replace("`", "``")
    return spark.sql(statement.replace("{silver}", f"parquet.`{escaped_path}`"))
