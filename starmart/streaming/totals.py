"""Streaming aggregations that maintain the sales report tables.

These aggregations have no watermark, because a sale must count toward its own period however late
it arrives. State is one row per group. Each micro-batch emits the updated totals for the groups
it changed, and upserting them is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, ShortType, StringType, StructType

from starmart.functions.dates import FIRST_YEAR, LAST_YEAR, sale_date, week_start
from starmart.functions.sales import total
from starmart.lake.tables import PartitionedTable
from starmart.model import SALES_SCHEMA, build_schema
from starmart.plans.gold import Star
from starmart.plans.upsert import upsert
from starmart.streaming.feed import FileStream


def branch_units_table(star: Star) -> PartitionedTable:
    """Return the gold table of units per year and branch name."""
    schema = build_schema(
        sale_year=ShortType(),
        branch_name=StringType(),
        total_units=LongType(),
        row_count=LongType(),
    )
    return _yearly_table(star, "branch_units", schema, col("sale_year"))


def weekly_revenue_table(star: Star) -> PartitionedTable:
    """Return the gold table of revenue and units per calendar week and product."""
    measures = dict.fromkeys(("row_count", "total_revenue", "total_units"), LongType())
    schema = build_schema(week_start=DateType(), product_name=StringType(), **measures)
    return _yearly_table(star, "weekly_revenue", schema, F.year("week_start"))


def start_branch_units_stream(
    stream: FileStream, target: PartitionedTable
) -> StreamingQuery:
    """Start a query that aggregates units by year and branch name."""
    keys = ("sale_year", "branch_name")
    grouped = stream.rows(SALES_SCHEMA).groupBy(*keys)
    totals = grouped.agg(
        F.sum("units_sold").alias("total_units"), count("*").alias("row_count")
    )
    return _start_upsert_stream(stream, totals, target, keys)


def start_weekly_revenue_stream(
    stream: FileStream, target: PartitionedTable
) -> StreamingQuery:
    """Start aggregating revenue and units by product and week; undated sales have a null week."""
    keys = ("week_start", "product_name")
    totals = (
        stream.rows(SALES_SCHEMA)
        .withColumn("sale_date", sale_date())
        .withColumn("week_start", week_start(col("sale_date")))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            total("revenue").alias("total_revenue"),
            total("units_sold").alias("total_units"),
        )
    )
    return _start_upsert_stream(stream, totals, target, keys)


def _start_upsert_stream(
    stream: FileStream, totals: DataFrame, target: PartitionedTable, keys: Sequence[str]
) -> StreamingQuery:
    return stream.start(
        totals, lambda updates, _: upsert(target, updates, keys), mode="update"
    )


def _yearly_table(
    star: Star, name: str, schema: StructType, year: Column
) -> PartitionedTable:
    """Return a table partitioned by year, with one partition for null or out-of-range years."""
    partition_expr = when(year.between(FIRST_YEAR, LAST_YEAR), year).otherwise(0)
    return star.partitioned_table(name, schema, "year_block", lambda: partition_expr)
