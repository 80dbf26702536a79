"""Read-only previews of the changes a refresh would make to the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when

from starmart.functions.sales import total
from starmart.lake.scratch import materialize
from starmart.model import DATE, FACT_KEYS, LABEL, MEASURES, SALE_IDS, Dimension
from starmart.operators.joins import lookup_join
from starmart.operators.members import get_latest_members
from starmart.operators.star import Dimensions, with_dimension_keys


def diff_members(
    sales: DataFrame, existing_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the `action` for each existing row and new ID: insert, update, unchanged or absent."""
    (name_column,) = dimension.reported
    incoming_df = materialize(
        get_latest_members(sales, dimension)
        .select(dimension.id, name_column, lit(True))
        .toDF("member_id", "new_name", "is_reported")
    )
    before_df = existing_df.select(dimension.id, dimension.key, name_column).toDF(
        "member_id", "stored_key", "old_name"
    )
    joined_df = lookup_join(before_df, incoming_df, ["member_id"])
    new_df = incoming_df.join(
        before_df.select("member_id").distinct(), "member_id", "left_anti"
    )
    action = (
        when(col("stored_key").isNull(), "insert")
        .when(col("is_reported").isNull(), "absent")
        .when(col("old_name").eqNullSafe(col("new_name")), "unchanged")
        .otherwise("update")
    )
    return joined_df.unionByName(new_df, allowMissingColumns=True).select(
        lit(dimension.name).alias("dimension"),
        *before_df.columns,
        "new_name",
        action.alias("action"),
    )


def diff_facts(
    sales: DataFrame, facts_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the `action` and measure deltas per fact key for sales that match every dimension.

    Both sides are counted in one aggregation to avoid join fan-out on duplicate keys. Existing
    facts whose date labels are not in `sales` are filtered out before the shuffle.
    """
    incoming_df = with_dimension_keys(
        sales.select(*SALE_IDS, *MEASURES), dimensions, "inner"
    )
    date_keys_df = dimensions[DATE].join(
        sales.select(LABEL).distinct(), LABEL, "left_semi"
    )
    existing_df = lookup_join(
        facts_df, date_keys_df.select(DATE.key), [DATE.key], "left_semi"
    )

    def tag_source(df: DataFrame, is_incoming: bool) -> DataFrame:
        return df.select(*FACT_KEYS, *MEASURES, lit(is_incoming).alias("is_incoming"))

    count_delta = col("incoming") - col("stored")
    action = (
        when(F.sum("stored") == 0, "insert")
        .when(every(count_delta == 0), "unchanged")
        .otherwise("update")
    )
    return (
        tag_source(incoming_df, True)
        .unionByName(tag_source(existing_df, False))
        .groupBy(*FACT_KEYS, *MEASURES)
        .agg(
            count_if(col("is_incoming")).alias("incoming"),
            count_if(~col("is_incoming")).alias("stored"),
        )
        .groupBy(*FACT_KEYS)
        .agg(
            F.sum("incoming").alias("incoming_rows"),
            F.sum("stored").alias("stored_rows"),
            action.alias("action"),
            total(count_delta * col("revenue")).alias("revenue_change"),
            total(count_delta * col("units_sold")).alias("units_change"),
        )
        .filter(col("incoming_rows") > 0)
    )
