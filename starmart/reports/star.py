"""Star schema reports. Facts are pre-aggregated by key to keep dimension joins small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    row_number,
    try_divide,
    when,
)

from starmart.functions.sales import model_category, revenue_per_unit, total
from starmart.lake.scratch import materialize
from starmart.model import DEALER, MEASURES, MODEL, Dimension
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_preceding_aggregates
from starmart.operators.star import FLAT_COLUMNS, Dimensions, with_dimension_attributes


def flatten(facts_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize to one row per fact, replacing surrogate keys with business keys and names."""
    flat_df = with_dimension_attributes(facts_df, dimensions).withColumn(
        "revenue_per_unit", revenue_per_unit()
    )
    return flat_df.select(*FLAT_COLUMNS)


def preview_dimension(
    dimension_df: DataFrame, dimension: Dimension, limit: int = 100
) -> DataFrame:
    """Return up to `limit` arbitrary rows of a dimension, in a schema shared by all dimensions."""
    return dimension_df.limit(limit).select(
        lit(dimension.name).alias("dimension"),
        col(dimension.key).alias("dim_key"),
        col(dimension.id).alias("member_id"),
        coalesce(*dimension.reported, lit(None).cast("string")).alias("member_name"),
    )


def category_revenue(
    facts_df: DataFrame, models_df: DataFrame, dealers_df: DataFrame
) -> DataFrame:
    """Return revenue, units, average price and dealer count per model category.

    The average price only includes facts where both measures are non-null. Facts without a
    matching model are grouped under the null category.
    """
    categories_df = models_df.select(
        MODEL.key, model_category().alias("model_category")
    )
    has_both_measures = col("revenue").isNotNull() & col("units_sold").isNotNull()
    per_dealer_df = (
        lookup_join(
            facts_df.select(MODEL.key, DEALER.key, *MEASURES),
            categories_df,
            [MODEL.key],
        )
        .groupBy("model_category", DEALER.key)
        .agg(
            count("*").alias("facts"),
            F.sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units"),
            F.sum(when(has_both_measures, col("revenue"))).alias("priced_revenue"),
            F.sum(when(has_both_measures, col("units_sold"))).alias("priced_units"),
        )
    )
    return (
        per_dealer_df.join(dealers_df, DEALER.key, "left")
        .groupBy("model_category")
        .agg(
            F.sum("facts").alias("fact_count"),
            total("revenue").alias("total_revenue"),
            total("units").alias("total_units"),
            try_divide(F.sum("priced_revenue"), F.sum("priced_units")).alias(
                "revenue_per_unit"
            ),
            count_distinct(DEALER.id).alias("dealer_count"),
        )
    )


def top_models(
    facts_df: DataFrame, models_df: DataFrame, dealers_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each dealer's top models by revenue, combining surrogate keys by business key."""
    sum_exprs = [total(name).alias(name) for name in MEASURES]
    per_key_df = facts_df.groupBy(DEALER.key, MODEL.key).agg(*sum_exprs)
    rank_window = Window.partitionBy(DEALER.id).orderBy(desc("revenue"), MODEL.id)
    return (
        lookup_join(per_key_df, models_df, [MODEL.key], "inner", keys_from=facts_df)
        .join(dealers_df, DEALER.key)
        .filter(col(DEALER.id).isNotNull() & col(MODEL.id).isNotNull())
        .groupBy(DEALER.id, MODEL.id)
        .agg(*sum_exprs)
        .select(
            DEALER.id,
            row_number().over(rank_window).alias("model_rank"),
            MODEL.id,
            col("revenue").alias("total_revenue"),
            col("units_sold").alias("total_units"),
        )
        .filter(col("model_rank") <= top_n)
    )


def dealer_concentration(facts_df: DataFrame, dealers_df: DataFrame) -> DataFrame:
    """Rank all dealers that have facts by revenue, with their cumulative share of total revenue."""
    per_key_df = facts_df.groupBy(DEALER.key).agg(total("revenue").alias("revenue"))
    totals_df = materialize(
        dealers_df.filter(col(DEALER.id).isNotNull())
        .join(per_key_df, DEALER.key, "left")
        .groupBy(DEALER.id)
        .agg(
            min_by("dealer_name", DEALER.key).alias("dealer_name"),
            F.sum("revenue").alias("total_revenue"),
        )
        .filter(col("total_revenue").isNotNull())
    )
    grand_total = totals_df.agg(total("total_revenue")).first()[0]
    ranked_df = with_preceding_aggregates(
        totals_df,
        [desc("total_revenue"), DEALER.id],
        sums={"dealers_ahead": lit(1), "revenue_ahead": col("total_revenue")},
    )
    cumulative_revenue = col("revenue_ahead") + col("total_revenue")
    return ranked_df.select(
        *totals_df.columns,
        (col("dealers_ahead") + 1).alias("revenue_rank"),
        cumulative_revenue.alias("cumulative_revenue"),
        try_divide(cumulative_revenue, lit(grand_total)).alias("cumulative_share"),
    )
