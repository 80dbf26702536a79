"""Reports by period, branch and product, over the silver layer or any other sales table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
    try_divide,
    when,
)

from starmart.functions.dates import (
    DATE_PARTS,
    has_calendar_month,
    month_number,
    sale_date,
)
from starmart.functions.sales import model_category, total
from starmart.functions.text import ascii_lower
from starmart.lake.scratch import materialize
from starmart.model import LABEL
from starmart.operators.joins import lookup_join


def units_by_year_and_branch(sales: DataFrame) -> DataFrame:
    """Sum units per year and branch name, descending within a year. Same-named branches merge."""
    return (
        sales.groupBy("sale_year", "branch_name")
        .agg(F.sum("units_sold").alias("total_units"))
        .orderBy(
            asc_nulls_first("sale_year"), desc_nulls_last("total_units"), "branch_name"
        )
    )


def top_branches(sales: DataFrame, places: int = 10) -> DataFrame:
    """Return the best-selling branches of each year, including ties, with their prior-year rank.

    A window over all branches of a year would put them in a single task. Ranks are derived from
    the branch count per total instead: N units yield at most about 2 * sqrt(N) distinct totals.
    """
    totals_df = materialize(
        sales.filter(col("sale_year").isNotNull() & col("branch_id").isNotNull())
        .groupBy("sale_year", "branch_id")
        .agg(total("units_sold").alias("total_units"))
    )
    rank_keys = ["sale_year", "total_units"]
    rank_window = Window.partitionBy("sale_year").orderBy(desc("total_units"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    rank_lookup_df = materialize(
        totals_df.groupBy(*rank_keys).count().select(*rank_keys, rank.alias("rank"))
    )
    ranked_df = lookup_join(totals_df, rank_lookup_df, rank_keys, "inner")

    prior_year_df = ranked_df.select(
        (col("sale_year").cast("int") + 1).alias("sale_year"),
        "branch_id",
        col("rank").alias("previous_rank"),
    )
    return (
        ranked_df.filter(col("rank") <= places)
        .withColumnRenamed("rank", "units_rank")
        .join(prior_year_df, ["sale_year", "branch_id"], "left")
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return revenue per category and month, with YTD revenue and year-over-year growth."""
    month_window = Window.partitionBy("model_category").orderBy("month_no")
    ytd_window = Window.partitionBy("model_category", "sale_year").orderBy("month_no")
    revenue = col("total_revenue")
    prior_revenue = col("prior_year_revenue")
    return (
        sales.filter(has_calendar_month())
        .groupBy(model_category().alias("model_category"), "sale_year", "sale_month")
        .agg(total("revenue").alias("total_revenue"))
        .withColumn("month_no", month_number())
        .withColumn(
            "prior_year_revenue",
            F.sum(revenue).over(month_window.rangeBetween(-12, -12)),
        )
        .select(
            "model_category",
            "sale_year",
            "sale_month",
            revenue,
            F.sum(revenue).over(ytd_window).alias("ytd_revenue"),
            prior_revenue,
            when(prior_revenue > 0, (revenue - prior_revenue) / prior_revenue).alias(
                "growth"
            ),
        )
    )


def rollup(sales: DataFrame) -> DataFrame:
    """Roll up rows, revenue, units and exact branch counts at product, month, year and total grain.

    Each intermediate aggregate has one row per group and branch, and is built from the next finer
    grain. Sales are therefore scanned once, and a group's row count is its distinct branch count.
    """
    grains = {
        "product": ("sale_year", "sale_month", "product_name"),
        "month": ("sale_year", "sale_month"),
        "year": ("sale_year",),
        "total": (),
    }
    measures = {
        "row_count": lit(1),
        "total_revenue": col("revenue"),
        "total_units": col("units_sold"),
    }
    sum_exprs = [total(name).alias(name) for name in measures]
    per_branch_df = sales.withColumns(measures)
    grain_dfs = []
    for grain, keys in grains.items():
        per_branch_df = per_branch_df.groupBy(*keys, "branch_id").agg(*sum_exprs)
        grain_df = per_branch_df.groupBy(*keys).agg(
            *sum_exprs, count("branch_id").alias("branch_count")
        )
        grain_dfs.append(grain_df.select(lit(grain).alias("grain"), "*"))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), grain_dfs)


def market_share(sales: DataFrame) -> DataFrame:
    """Return each product's annual unit share and its prior-year share, ignoring ASCII case."""
    product_units_df = (
        sales.filter(col("sale_year").isNotNull())
        .groupBy("sale_year", "product_name")
        .agg(F.sum("units_sold").alias("units"))
        .groupBy("sale_year", ascii_lower("product_name").alias("product"))
        .agg(total("units").alias("total_units"))
    )
    # The year is a 16-bit integer, which bounds the size of both the broadcast and the window.
    year_totals_df = broadcast(
        product_units_df.groupBy("sale_year").agg(
            F.sum("total_units").alias("year_units")
        )
    )
    year_window = Window.partitionBy("product").orderBy(col("sale_year").cast("int"))
    share = try_divide("total_units", "year_units").alias("unit_share")
    return (
        product_units_df.join(year_totals_df, "sale_year")
        .select("sale_year", "product", "total_units", share)
        .withColumn(
            "previous_share", F.max("unit_share").over(year_window.rangeBetween(-1, -1))
        )
    )


def label_calendar(sales: DataFrame) -> DataFrame:
    """Return the date range and the most frequent date for each date label."""
    day, row_count = col("day"), col("count")
    mode_sort_key = when(day.isNotNull(), struct(-row_count, day))
    return (
        sales.filter(col(LABEL).isNotNull())
        .groupBy(LABEL, *DATE_PARTS)
        .count()
        .withColumn("day", sale_date())
        .groupBy(LABEL)
        .agg(
            F.sum(row_count).alias("row_count"),
            total(when(day.isNull(), row_count)).alias("undated_rows"),
            count(day).alias("date_count"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.min(mode_sort_key).day.alias("usual_date"),
        )
    )
