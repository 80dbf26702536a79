"""Recommend vehicle models that a dealer has not sold yet but is likely to sell.

A model's score is the probability that the dealer's next sale is in its category, times the
model's share of that category across all dealers. The first factor is the dealer's category mix,
smoothed toward the market mix so that categories it has never sold still get a nonzero score.

Within a category, models rank the same for every dealer. Candidates are therefore limited to the
top models in the dealer's categories and in the overall market, which avoids a cross join with
the full catalogue. The result is the same as scoring every dealer-model pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from starmart.functions.sales import model_category
from starmart.lake.scratch import materialize
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_row_number

# Smoothing prior: the market mix has the same weight as this many of the dealer's own sales.
_PRIOR_SALES = 5


def recommend_models(sales: DataFrame, before_year: int, top_k: int = 5) -> DataFrame:
    """Return the `top_k` models for each dealer, excluding those it sold before `before_year`."""
    history = materialize(
        sales.filter(col("dealer_id").isNotNull() & col("model_id").isNotNull())
        .filter((col("units_sold") > 0) & (col("sale_year") < before_year))
        .groupBy("dealer_id", "model_id")
        .agg(count("*").alias("sales"))
    )
    # Emit each row twice: with its category, and with a null category for the overall market.
    exploded = history.withColumn(
        "category", explode(array(model_category(), lit(None)))
    )
    rankings = with_row_number(
        exploded.groupBy("category", "model_id").agg(
            F.sum("sales").alias("model_sales")
        ),
        ["category", desc("model_sales"), "model_id"],
        "place",
    )
    candidate_ranks = _select_candidate_ranks(exploded, rankings, top_k)
    candidates = lookup_join(candidate_ranks, rankings.drop("category"), ["place"])

    score_window = Window.partitionBy("dealer_id").orderBy(desc("score"), "model_id")
    return (
        candidates.groupBy("dealer_id", "model_id")
        .agg(F.max(col("weight") * col("model_sales")).alias("score"))
        .join(history, ["dealer_id", "model_id"], "left_anti")
        .withColumn("suggestion_rank", row_number().over(score_window))
        .filter(col("suggestion_rank") <= top_k)
        .select("dealer_id", "suggestion_rank", "model_id", "score")
    )


def _select_candidate_ranks(
    history: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Select enough top ranks per dealer and category to cover `top_k` models new to the dealer.

    A model's score is its sales count times the rank's `weight`. A model selected from both its
    category ranking and the market ranking gets the category weight, which is the larger one.
    """
    category_stats = rankings.groupBy("category").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.sum("model_sales").alias("chart_sales"),
    )
    dealer_stats = history.groupBy("dealer_id", "category").agg(
        count("*").alias("own_models"), F.sum("sales").alias("own_sales")
    )
    window = Window.partitionBy("dealer_id")
    market_sales = F.max("chart_sales").over(window)
    dealer_sales = F.max("own_sales").over(window)
    share = when(col("category").isNotNull(), col("own_sales") / col("chart_sales"))
    weight = (zeroifnull(share) + _PRIOR_SALES / market_sales) / (
        dealer_sales + _PRIOR_SALES
    )
    cutoff = least(col("first_place") + col("own_models") + top_k - 1, "last_place")
    return (
        lookup_join(dealer_stats, category_stats, ["category"], null_safe=True)
        .withColumn("weight", weight)
        .select(
            "dealer_id",
            "weight",
            explode(sequence("first_place", cutoff)).alias("place"),
        )
    )
