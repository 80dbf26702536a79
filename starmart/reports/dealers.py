"""Dealer reports: rolling revenue, cohort retention and distribution networks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_date

from starmart.functions.dates import (
    DATE_PARTS,
    has_calendar_month,
    month_number,
    month_start,
    sale_date,
)
from starmart.functions.sales import total
from starmart.lake.scratch import materialize
from starmart.operators.components import group_by_shared_links
from starmart.operators.joins import lookup_join


def rolling_revenue(sales: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling revenue, units and active days per dealer and sale date.

    The window covers the trailing `days` calendar days. It runs over daily aggregates, so
    high-volume dealers do not skew the window partitions.
    """
    dealer_window = Window.partitionBy("dealer_id").orderBy(unix_date("sale_date"))
    rolling_window = dealer_window.rangeBetween(1 - days, 0)
    return (
        sales.filter(col("dealer_id").isNotNull() & sale_date().isNotNull())
        .groupBy("dealer_id", *DATE_PARTS)
        .agg(
            total("revenue").alias("day_revenue"),
            total("units_sold").alias("day_units"),
        )
        .withColumn("sale_date", sale_date())
        .select(
            "dealer_id",
            "sale_date",
            "day_revenue",
            F.sum("day_revenue").over(rolling_window).alias(f"revenue_{days}d"),
            F.sum("day_units").over(rolling_window).alias(f"units_{days}d"),
            count("*").over(rolling_window).cast("int").alias(f"active_days_{days}d"),
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly dealer retention, with cohorts defined by the month of the first sale."""
    # There are only 1,560 valid months, which bounds the dealer and cohort window partitions.
    active_months = (
        sales.filter(col("dealer_id").isNotNull() & (col("units_sold") > 0))
        .filter(has_calendar_month())
        .select("dealer_id", month_number().alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("dealer_id")))
    )
    return (
        active_months.groupBy("cohort", "month")
        .agg(count("*").alias("active_dealers"))
        .select(
            month_start(col("cohort")).alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
            "active_dealers",
            F.max("active_dealers")
            .over(Window.partitionBy("cohort"))
            .alias("cohort_size"),
        )
        .withColumn("retention", col("active_dealers") / col("cohort_size"))
    )


def distribution_networks(sales: DataFrame) -> DataFrame:
    """Assign each branch and dealer to a network: its connected component in the sales graph.

    Dealers are grouped by shared branches. All dealers of a branch belong to the same component,
    so the branch can take its network ID from any one of them.
    """
    edges = materialize(
        sales.filter(col("branch_id").isNotNull() & col("dealer_id").isNotNull())
        .select("dealer_id", "branch_id")
        .distinct()
    )
    dealers = materialize(
        group_by_shared_links(edges, member="dealer_id", link="branch_id")
    )
    dealer_per_branch = edges.groupBy("branch_id").agg(
        F.min("dealer_id").alias("dealer_id")
    )
    branches = lookup_join(dealer_per_branch, dealers, ["dealer_id"], keys_from=edges)

    def to_members(df: DataFrame, member_type: str) -> DataFrame:
        members = df.select(lit(member_type), f"{member_type}_id", "group_id")
        return members.toDF("member_type", "member_id", "network_id")

    members = materialize(
        to_members(branches, "branch").unionByName(to_members(dealers, "dealer"))
    )
    network_sizes = members.groupBy("network_id").agg(
        count_if(col("member_type") == "branch").alias("branch_count"),
        count_if(col("member_type") == "dealer").alias("dealer_count"),
    )
    return lookup_join(members, network_sizes, ["network_id"])
