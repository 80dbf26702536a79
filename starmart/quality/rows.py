"""Row-level source checks: validation, deduplication and key conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, xxhash64
from pyspark.sql.types import BooleanType, IntegerType, LongType

from starmart.concurrency import run_concurrently
from starmart.functions.dates import sale_date
from starmart.functions.text import is_blank
from starmart.lake.scratch import materialize
from starmart.lake.tables import VersionedTable
from starmart.model import MEASURES, SALE_IDS, SALES_COLUMNS, SALES_SCHEMA, build_schema
from starmart.operators.joins import split_by_bloom_filter
from starmart.sizing import fits_broadcast

VALIDATION_FLAGS = ("missing_id", "missing_measure", "zero_units", "bad_date")
QUARANTINE_SCHEMA = build_schema(
    SALES_SCHEMA, **dict.fromkeys(VALIDATION_FLAGS, BooleanType())
)
DISTINCT_SALES_SCHEMA = build_schema(
    SALES_SCHEMA, copies=LongType(), first_batch=IntegerType()
)


def with_validation_flags(sales: DataFrame) -> DataFrame:
    """Add a failure flag for each validation rule, plus `is_valid` for rows that pass them all.

    Negative measures represent returns and are valid, as are duplicates and missing names.
    """
    failure_flags = {
        "missing_id": greatest(*map(is_blank, SALE_IDS)),
        "missing_measure": col("revenue").isNull() | col("units_sold").isNull(),
        "zero_units": col("units_sold").eqNullSafe(0),
        "bad_date": sale_date().isNull(),
    }
    return sales.withColumns(failure_flags).withColumn(
        "is_valid", ~greatest(*VALIDATION_FLAGS)
    )


def validate_and_quarantine(
    sales: DataFrame, valid_table: VersionedTable, quarantine_table: VersionedTable
) -> None:
    """Write each row to the valid or the quarantine table. Quarantined rows keep their flags."""
    flagged = with_validation_flags(sales)
    jobs = [
        lambda: valid_table.replace(flagged.filter(col("is_valid"))),
        lambda: quarantine_table.replace(flagged.filter(~col("is_valid"))),
    ]
    run_concurrently(sales.sparkSession, jobs)


def deduplicate_sales(batches: DataFrame) -> DataFrame:
    """Return distinct sales with their row count (`copies`) and earliest batch (`first_batch`).

    For large inputs, only row hashes are shuffled at first. Candidate duplicates are then grouped
    by all sales columns, while the remaining rows skip the shuffle. This scans `batches` three
    times, so it must be deterministic.
    """

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*SALES_COLUMNS).agg(
            count("*").alias("copies"), F.min("batch_no").alias("first_batch")
        )

    if fits_broadcast(batches):
        return aggregate_duplicates(batches)
    hashed = batches.withColumn("row_hash", xxhash64(*SALES_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("row_hash").count().filter(col("count") > 1)
    )
    candidates, unique_rows = split_by_bloom_filter(
        hashed, duplicate_hashes, col("row_hash")
    )
    return aggregate_duplicates(candidates).union(
        unique_rows.select(*SALES_COLUMNS, lit(1), "batch_no")
    )


def key_conflicts(sales: DataFrame) -> DataFrame:
    """Return duplicate composite keys with their number of distinct measure combinations."""
    return (
        sales.groupBy(*SALE_IDS, *MEASURES)
        .count()
        .groupBy(*SALE_IDS)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("measure_variants"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
        .filter(col("row_count") > 1)
    )
