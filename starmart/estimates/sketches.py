"""Sketch-based aggregations with a fixed shuffle size per group, regardless of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from starmart.functions.sales import has_price, model_category, revenue_per_unit
from starmart.model import SALE_IDS
from starmart.operators.frequent import find_frequent_values

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most 1 / 1000 of the group size.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_active_members(sales: DataFrame) -> DataFrame:
    """Estimate distinct branch and dealer counts for each category, per year and for `all_years`.

    The all-years estimates merge the yearly HyperLogLog sketches to avoid a second scan.
    """

    def build_hll_sketch(id_column: str) -> Column:
        # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
        hashed = when(col(id_column).isNotNull(), xxhash64(id_column))
        return hll_sketch_agg(hashed, _HLL_LOG_REGISTERS)

    yearly_sketches = sales.groupBy(
        model_category().alias("model_category"), "sale_year"
    ).agg(
        count("*").alias("rows"),
        build_hll_sketch("branch_id").alias("branches"),
        build_hll_sketch("dealer_id").alias("dealers"),
    )
    year = when(~col("all_years"), col("sale_year")).alias("sale_year")
    return (
        yearly_sketches.withColumn("all_years", explode(lit([False, True])))
        .groupBy("model_category", "all_years", year)
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("branches")).alias("branch_estimate"),
            hll_sketch_estimate(hll_union_agg("dealers")).alias("dealer_estimate"),
        )
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the p05, p50 and p95 prices per product and year. Each is an observed price."""
    probabilities = list(_QUANTILES.values())
    quantiles = percentile_approx(revenue_per_unit(), probabilities, _QUANTILE_ACCURACY)
    return (
        sales.filter(has_price())
        .groupBy("product_name", "sale_year")
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_keys(sales: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the branches, dealers, models and date labels with at least `min_share` of the rows.

    These heavy hitters cause join skew. The default leaves a margin below 0.5%.
    """
    heavy_hitters = find_frequent_values(sales, SALE_IDS, min_share)
    return heavy_hitters.toDF("column_name", "id_value", "row_estimate", "total_rows")
