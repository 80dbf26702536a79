"""Exact medians for groups that are too large to sort or hold in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, log1p, signum

from starmart.lake.scratch import materialize
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_preceding_aggregates

# Buckets are about 1.6% wide, so fewer than 100,000 cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 64


def find_median_buckets(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the one or two buckets that contain each group's middle rows.

    `histogram` has one row per group and `bucket`, with a `count`, and a bounded number of
    buckets per group. Adds `rows_below` (rows in lower buckets) and `group_rows` (the group total).
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return histogram.withColumns(
        {
            "rows_below": F.sum("count").over(running_window) - col("count"),
            "group_rows": F.sum("count").over(group_window),
        }
    ).filter(_contains_median(col("rows_below")))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls and averaging the middle two for even counts.

    The first pass builds a histogram to find the median buckets. The second pass runs a
    distributed sort over only the distinct values in those buckets.
    """
    value = col(value_col)
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed = df.filter(value.isNotNull()).select(
        *keys, value_col, bucket.alias("bucket")
    )
    median_buckets = materialize(
        find_median_buckets(bucketed.groupBy(*keys, "bucket").count(), keys)
    )

    candidates = (
        lookup_join(
            bucketed,
            median_buckets.drop("count"),
            [*keys, "bucket"],
            "inner",
            null_safe=True,
        )
        .groupBy(*keys, "bucket", "rows_below", "group_rows", value_col)
        .count()
    )
    ranked = with_preceding_aggregates(
        candidates,
        [value_col],
        group_by=[*keys, "bucket"],
        sums={"below_in_bucket": col("count")},
    )
    return (
        ranked.filter(_contains_median(col("rows_below") + col("below_in_bucket")))
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _contains_median(rows_below: Column) -> Column:
    """Check whether the `count` rows at offset `rows_below` include a middle row of the group."""
    return col("group_rows").between(2 * rows_below, 2 * (rows_below + col("count")))
