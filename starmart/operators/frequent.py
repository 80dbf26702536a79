"""Find frequent values (heavy hitters) without shuffling all distinct values.

Based on Fang et al., "Computing iceberg queries efficiently" (VLDB 1998).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

_NUM_BUCKETS = 4096


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find each column's values that occur in at least `min_fraction` of the rows.

    All `columns` must have the same type. The first pass counts rows per hash bucket, since a
    frequent value can only be in a frequent bucket. The second pass counts the values in those
    buckets. Null is treated as a value, and counts are exact.
    Returns `column_name`, `value`, `count` and `total_rows`.
    """
    bucket = col("column_no") * _NUM_BUCKETS + pmod(
        xxhash64("value"), lit(_NUM_BUCKETS)
    )
    exploded = df.select(posexplode(array(*columns)).alias("column_no", "value"))
    bucketed = exploded.select(bucket.alias("bucket"), "value")
    column_index = expr(f"CAST(bucket DIV {_NUM_BUCKETS} AS INT)")
    is_frequent = col("count") >= col("total_rows") * min_fraction
    frequent_buckets = (
        bucketed.groupBy("bucket")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy(column_index)))
        .filter(is_frequent)
        .drop("count")
    )
    # The broadcast is bounded at _NUM_BUCKETS rows per column, regardless of table size.
    return (
        bucketed.join(broadcast(frequent_buckets), "bucket")
        .groupBy("bucket", "value", "total_rows")
        .count()
        .filter(is_frequent)
        .withColumn("column_name", get(lit(list(columns)), column_index))
        .select("column_name", "value", "count", "total_rows")
    )
