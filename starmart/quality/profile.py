"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    length,
    lit,
    struct,
    when,
)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each string or integer column: null and exact distinct counts, range and max length.

    The table is scanned once. Values are unpivoted and partially aggregated before the shuffle,
    and all statistics are derived from the resulting value counts.
    """

    def to_value_struct(index: int, column: str, data_type: str) -> Column:
        text, integer = (
            (col(column), None) if data_type == "string" else (None, col(column))
        )
        return struct(
            lit(index).alias("column_no"),
            lit(text).cast("string").alias("text"),
            lit(integer).cast("bigint").alias("integer"),
        )

    def aggregate_as_string(agg_func) -> Column:
        return coalesce(agg_func("text"), agg_func("integer").cast("string"))

    structs = [
        to_value_struct(index, *column) for index, column in enumerate(rows.dtypes)
    ]
    value_counts = (
        rows.select(inline(array(*structs)))
        .groupBy("column_no", "text", "integer")
        .count()
    )
    zero_counts = rows.sparkSession.range(0, len(structs), numPartitions=1).select(
        col("id").cast("int").alias("column_no"), lit(0).alias("count")
    )
    is_null = col("text").isNull() & col("integer").isNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(get(lit(rows.columns), "column_no").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            aggregate_as_string(F.min).alias("min_value"),
            aggregate_as_string(F.max).alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )
