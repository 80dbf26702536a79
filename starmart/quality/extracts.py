"""Checks for pending and skipped rows in the watermark-based incremental extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from starmart.functions.sales import total
from starmart.lake.scratch import materialize
from starmart.model import LABEL
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_preceding_aggregates
from starmart.plans.extract import is_above_watermark


def summarize_backlog(sales: DataFrame, watermark: str | None) -> DataFrame:
    """Return a one-row summary of the extract backlog.

    Includes the watermark, the maximum date ID, and counts of rows that are pending, are at or
    below the watermark, or have a null date ID.
    """
    is_pending = is_above_watermark(watermark)
    row_count = col("count")
    has_date_id = col(LABEL).isNotNull()
    counts_by_date_id = sales.groupBy(LABEL).count()
    return counts_by_date_id.agg(
        lit(watermark).cast("string").alias("last_load"),
        F.max(LABEL).alias("max_date"),
        total(when(is_pending, row_count)).alias("pending_rows"),
        count_if(is_pending).alias("pending_labels"),
        total(when(has_date_id & ~is_pending, row_count)).alias("passed_rows"),
        total(when(~has_date_id, row_count)).alias("unlabelled_rows"),
    )


def find_skipped_rows(batches: DataFrame, initial_watermark: str | None) -> DataFrame:
    """Return the rows that an extract run after each batch would skip, with the reason.

    `initial_watermark` is the watermark before the first batch. A row is skipped if its date ID
    is null, or is at or below the watermark reached after the preceding batches.
    """
    batch_maxima = batches.groupBy("batch_no").agg(F.max(LABEL).alias(LABEL))
    watermarks = with_preceding_aggregates(
        batch_maxima, ["batch_no"], maxima={"earlier": col(LABEL)}
    ).select(
        "batch_no", greatest("earlier", lit(initial_watermark)).alias("mark_at_arrival")
    )
    date_id = col(LABEL)
    watermark = col("mark_at_arrival")
    reason = (
        when(date_id.isNull(), "no_label")
        .when(date_id == watermark, "at_mark")
        .when(date_id < watermark, "below_mark")
    )
    return (
        lookup_join(batches, materialize(watermarks), ["batch_no"])
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )
