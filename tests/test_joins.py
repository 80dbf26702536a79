import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    size,
    spark_partition_id,
    struct,
    when,
)

from starmart.lake.scratch import materialize
from starmart.operators.joins import join_lookups, lookup_join, filter_by_values
from tests.conftest import spark_settings
from tests.helpers import collect_multiset, make_df, get_executed_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where a third share one hot key, a sixth have a null key and the rest are unique."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 == 1, None).otherwise(row_id)
    return spark.range(0, 60_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(0, "hot"), (2, "cold"), (None, "none"), (-1, "unused")]
    return make_df(spark, rows, "key bigint, found string")


def test_small_lookup_is_broadcast(skewed, lookup):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup, ["key"])
    )


def test_large_lookup_is_not_broadcast(spark):
    uniform_df = spark.range(60_000).toDF("key")
    large_lookup_df = spark.range(10**9).toDF("key")
    assert "Broadcast" not in get_executed_plan(
        lookup_join(uniform_df, large_lookup_df, ["key"], "left_semi")
    )


def test_only_hot_keys_of_large_lookup_are_broadcast(spark, skewed):
    plan = get_executed_plan(
        lookup_join(skewed, spark.range(10**9).toDF("key"), ["key"], "left_semi")
    )
    _, broadcast_plan = plan.split("BroadcastExchange")
    assert re.search(
        r"Filter xxhash64\(id#\d+L, 42\) IN \(-?\d+,-?\d+\)", broadcast_plan
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(like_a_cluster, skewed, lookup, how, null_safe):
    right_df = lookup.withColumnRenamed("key", "other")
    join_condition = (
        skewed.key.eqNullSafe(right_df.other)
        if null_safe
        else skewed.key == right_df.other
    )
    expected_df = skewed.join(broadcast(right_df), join_condition, how).drop("other")
    actual_df = lookup_join(skewed, lookup, ["key"], how, null_safe=null_safe)
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_hot_key_rows_stay_distributed_across_partitions(
    like_a_cluster, skewed, lookup
):
    df = skewed.withColumn("second_key", col("key"))
    joined_df = join_lookups(
        df, {"key": lookup, "second_key": lookup.toDF("second_key", "again")}
    )
    counts_per_task = collect_multiset(
        joined_df.withColumn("task", spark_partition_id()), "found", "again", "task"
    )
    hot_key_counts = [
        count
        for (*lookup_values, _), count in counts_per_task.items()
        if lookup_values == ["hot", "hot"]
    ]
    assert sum(hot_key_counts) == 20_000
    assert max(hot_key_counts) == 20_000 / 32


def test_many_hot_keys_all_stay_distributed_across_partitions(spark, like_a_cluster):
    df = spark.range(0, 600_000, numPartitions=8).select((col("id") % 200).alias("key"))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        joined_df = lookup_join(df, spark.range(200).toDF("key"), ["key"], "inner")
        key_tasks_df = joined_df.select("key", spark_partition_id().alias("task"))
        task_counts_df = key_tasks_df.groupBy("key").agg(
            size(collect_set("task")).alias("tasks")
        )
        assert collect_multiset(task_counts_df, "tasks") == {8: 200}


def test_bigint_hot_key_matches_int_lookup_key(spark, like_a_cluster, skewed):
    int_lookup_df = make_df(spark, [(0,)], "key int")
    assert lookup_join(skewed, int_lookup_df, ["key"], "left_semi").count() == 20_000


def test_struct_hot_key_matches_materialized_lookup(like_a_cluster, skewed):
    df = skewed.select(struct("key", F.hash("key").alias("never_null")).alias("key"))
    assert (
        lookup_join(df, materialize(df.distinct()), ["key"], "inner").count() == 60_000
    )


def test_filter_on_large_join_is_pushed_down_to_every_scan(
    like_a_cluster, skewed, lookup
):
    df = materialize(
        skewed.withColumns({"amount": F.hash("key"), "unused": lit("text")})
    )
    joined_df = lookup_join(df, lookup, ["key"]).filter("amount > 5").select("found")
    with spark_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(joined_df)
    assert plan.count("GreaterThan(amount,5)") == plan.count("FileScan") == 2
    assert "Sort [xxhash64" not in plan and "unused" not in plan


def test_short_value_list_is_pushed_down_to_scan(spark, skewed):
    filtered_df = filter_by_values(
        materialize(skewed), make_df(spark, [(2,), (4,), (None,)], "key bigint")
    )
    assert "PushedFilters: [Or(In(key, [2,4]),IsNull(key))]" in get_executed_plan(
        filtered_df
    )
    assert collect_multiset(filtered_df) == {2: 1, 4: 1, None: 10_000}


def test_long_value_list_is_not_truncated(spark):
    filtered_df = filter_by_values(spark.range(10_000), spark.range(0, 10_000, 2))
    assert collect_multiset(filtered_df) == dict.fromkeys(range(0, 10_000, 2), 1)


def test_long_value_list_is_pushed_down_as_ranges(spark):
    filtered_df = filter_by_values(
        materialize(spark.range(10_000)), spark.range(3_000, 5_000)
    )
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert "GreaterThanOrEqual(id,3000)" in get_executed_plan(filtered_df)
    assert filtered_df.count() == 2_000
