"""Monthly price index adjusted for changes in the vehicle model mix.

Log prices are fitted by least squares with model and month fixed effects. Demeaning within each
model removes the model effects (the Frisch-Waugh-Lovell theorem) and leaves one normal equation
per month. Spark builds those equations. There are at most 1,560 valid months, so the system is
small and bounded enough to solve on the driver.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    log,
    map_from_arrays,
    nanvl,
    struct,
)

from starmart.functions.dates import has_calendar_month, month_number
from starmart.functions.sales import has_price, revenue_per_unit
from starmart.lake.scratch import materialize


def like_for_like_index(sales: DataFrame) -> DataFrame:
    """Compute each month's `price_index`, with the month that has the most sales as base 100.

    The index is null for months not connected to the base month by a chain of shared models.
    """
    by_model = Window.partitionBy("model_id")
    model_mean = F.sum("log_sum").over(by_model) / F.sum("rows").over(by_model)
    model_months = materialize(
        sales.where(col("model_id").isNotNull() & has_price() & has_calendar_month())
        .groupBy("model_id", "sale_year", "sale_month")
        .agg(count("*").alias("rows"), F.sum(log(revenue_per_unit())).alias("log_sum"))
        .withColumn("excess", col("log_sum") - col("rows") * model_mean)
        .withColumn("month", month_number())
    )
    monthly_stats = model_months.groupBy("month", "sale_year", "sale_month").agg(
        F.sum("rows").alias("row_count"), F.sum("excess").alias("excess")
    )
    totals = monthly_stats.toArrow().sort_by("month")
    months, counts, residual_sums = (
        totals[c].to_numpy() for c in ("month", "row_count", "excess")
    )

    effects = _solve_month_effects(
        counts, residual_sums, _compute_month_overlap(model_months, months)
    )
    index_by_month = map_from_arrays(lit(months), lit(100 * np.exp(effects)))
    price_index = nanvl(index_by_month[col("month")], lit(None)).alias("price_index")
    return monthly_stats.select("sale_year", "sale_month", "row_count", price_index)


def _compute_month_overlap(model_months: DataFrame, months: np.ndarray) -> np.ndarray:
    """Compute the month-by-month overlap matrix.

    Entry (i, j) is the sum over models of n_i * n_j / n, where n_i and n_j are the model's row
    counts in those months and n is its total row count.
    """

    def compute_partition_overlap(batches):
        overlap = np.zeros((len(months), len(months)))
        for batch in batches:
            for active_months, counts in zip(
                batch["months"], batch["rows"], strict=True
            ):
                indices = np.searchsorted(months, active_months)
                overlap[np.ix_(indices, indices)] += np.outer(
                    counts, counts / counts.sum()
                )
        i, j = np.nonzero(overlap)
        yield pd.DataFrame({"first": i, "second": j, "weight": overlap[i, j]})

    # Each model has at most one row per month, which bounds the size of collect_list.
    entries = (
        model_months.groupBy("model_id")
        .agg(collect_list(struct("month", "rows")).alias("cells"))
        .select(col("cells.month").alias("months"), col("cells.rows").alias("rows"))
        .mapInPandas(
            compute_partition_overlap, "first bigint, second bigint, weight double"
        )
        .groupBy("first", "second")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    i, j, weights = (column.to_numpy() for column in entries.columns)
    overlap = np.zeros((len(months), len(months)))
    overlap[i, j] = weights
    return overlap


def _solve_month_effects(
    counts: np.ndarray, residual_sums: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Solve for each month's effect relative to the base month; NaN where it is undetermined."""
    effects = np.full(len(counts), np.nan)
    if not len(counts):
        return effects
    base_idx = np.argmax(counts)
    connected = np.arange(len(counts)) == base_idx
    frontier = connected
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~connected
        connected = connected | frontier

    connected[base_idx] = False
    normal_matrix = (np.diag(counts) - overlap)[np.ix_(connected, connected)]
    effects[connected] = np.linalg.solve(normal_matrix, residual_sums[connected])
    effects[base_idx] = 0
    return effects
