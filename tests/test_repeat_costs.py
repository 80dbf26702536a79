"""Deduplication is exact and avoids shuffling rows that cannot be duplicates."""

from pyspark.sql.functions import broadcast, col, lit, sha2

from starmart.lake.scratch import materialize
from starmart.model import DELIVERY_SCHEMA
from starmart.quality.rows import deduplicate_sales
from starmart.streaming.repeats import filter_unseen_rows
from tests.costs import measured
from tests.helpers import collect_multiset, make_df, make_sale

# Spark's hash functions skip nulls, so these two distinct sales produce a hash collision.
SALES_WITH_SWAPPED_NULLS = [
    make_sale(branch_name=None, dealer_name="X"),
    make_sale(branch_name="X", dealer_name=None),
]
ALL_NULL_SALE = dict.fromkeys(make_sale())


def generate_distinct_sales(spark, num_rows):
    df = spark.range(num_rows).crossJoin(broadcast(make_df(spark, [make_sale()])))
    return materialize(df.withColumn("revenue", col("id")).drop("id"))


def test_stored_rows_without_incoming_duplicates_are_not_shuffled(
    spark, like_a_cluster
):
    stored_df = generate_distinct_sales(spark, 20_000).union(
        make_df(spark, [SALES_WITH_SWAPPED_NULLS[0], ALL_NULL_SALE, ALL_NULL_SALE])
    )
    new_sales = [
        SALES_WITH_SWAPPED_NULLS[1],
        make_sale(revenue=-1),
        make_sale(date_id=None),
    ]
    incoming_df = make_df(spark, [*new_sales, make_sale(revenue=7), ALL_NULL_SALE])
    with measured(spark) as metrics:
        unseen_rows = collect_multiset(filter_unseen_rows(incoming_df, stored_df))
    assert unseen_rows == collect_multiset(make_df(spark, new_sales))
    assert metrics.shuffled_rows < 200


def test_deduplication_shuffles_only_hashes_for_unique_sales(spark, like_a_cluster):
    columns = {
        "batch_no": lit(0),
        "dealer_name": sha2(col("revenue").cast("string"), 256),
    }
    sale_batch_pairs = [
        (SALES_WITH_SWAPPED_NULLS[0], 1),
        (SALES_WITH_SWAPPED_NULLS[1], 2),
        (ALL_NULL_SALE, 5),
        (ALL_NULL_SALE, 3),
        (ALL_NULL_SALE, None),
    ]
    later_batches_df = make_df(
        spark,
        [row | {"batch_no": batch_no} for row, batch_no in sale_batch_pairs],
        DELIVERY_SCHEMA,
    )
    deliveries_df = (
        generate_distinct_sales(spark, 20_000)
        .withColumns(columns)
        .unionByName(later_batches_df)
    )
    with measured(spark) as metrics:
        counts = collect_multiset(
            deduplicate_sales(deliveries_df), "copies", "first_batch"
        )
    assert counts == {(1, 0): 20_000, (1, 1): 1, (1, 2): 1, (3, 3): 1}
    assert metrics.shuffled_bytes < 20_000 * 30
