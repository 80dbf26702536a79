"""Row numbers and running aggregates over ordered data that is too large for one task.

Spark processes each window partition in a single task. These operators range-partition the data
instead, compute within each range, and apply an offset from the preceding ranges.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starmart.lake.scratch import materialize

_RANGE = "_range"
_GROUP = "_group"
_POSITION = "_position"


def get_max_value(df: DataFrame, column: str) -> Any:
    """Return a column's maximum non-null value, or None. Takes one row per task, with no shuffle."""
    max_row = df.select(column).orderBy(desc_nulls_last(column)).first()
    return None if max_row is None else max_row[0]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as a bigint column, using a single sort."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {_RANGE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )
    # This collects only one row per shuffle partition, regardless of input size.
    ranges = sorted(
        sorted_df.groupBy(_RANGE).agg(F.min(_POSITION), count("*")).collect()
    )

    offsets = [0] * (ranges[-1][0] + 1 if ranges else 1)
    next_row_number = 1
    for partition_id, first_position, row_count in ranges:
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count

    row_number = col(_POSITION) + get(lit(offsets), col(_RANGE))
    return sorted_df.withColumn(output_col, row_number).drop(_RANGE, _POSITION)


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    group_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates within each group, excluding the current row.

    `sums` and `maxima` map new column names to the values to aggregate. On the first row of a
    group a sum is 0 and a maximum is null. `order_by` must not have ties within a group.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    partitioned = materialize(
        df.withColumns({**sums, **maxima})
        .repartitionByRange(*group_by, *order_by)
        .withColumn(_RANGE, spark_partition_id())
        .withColumn(_GROUP, struct(*group_by) if group_by else lit(0))
    )

    def preceding_window(
        partition_by: Sequence[str], order: Sequence[Column | str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(*order)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_ranges = preceding_window([_GROUP], [_RANGE])
    range_offsets = (
        partitioned.groupBy(_GROUP, _RANGE)
        .agg(*[aggregate(name).alias(name) for name, aggregate in aggregates.items()])
        .select(
            _GROUP,
            _RANGE,
            *[
                aggregate(name).over(preceding_ranges).alias(f"_carried_{name}")
                for name, aggregate in aggregates.items()
            ],
        )
    )

    preceding_rows = preceding_window([_GROUP, _RANGE], order_by)
    local_aggs = {
        name: aggregate(name).over(preceding_rows)
        for name, aggregate in aggregates.items()
    }
    return (
        partitioned.join(range_offsets, [_GROUP, _RANGE])
        .withColumns(local_aggs)
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_carried_{name}") for name in sums}
        )
        .withColumns({name: greatest(name, f"_carried_{name}") for name in maxima})
        .select(*df.columns, *aggregates)
    )
