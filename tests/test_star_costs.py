"""Star schema operations avoid shuffling or sorting facts when a cheaper plan gives the same result."""

from itertools import combinations

from pyspark.sql.functions import col, lit

from starmart.lake.scratch import materialize
from starmart.model import DATE, DEALER, DIMENSIONS, FACT_KEYS
from starmart.operators.joins import join_lookups
from starmart.operators.members import LAST_LABEL, get_latest_members
from starmart.operators.star import with_dimension_keys, with_dimension_attributes
from starmart.plans.upsert import upsert
from starmart.sizing import estimate_size_bytes
from tests.conftest import spark_settings
from tests.costs import measured
from tests.helpers import (
    collect_multiset,
    make_df,
    import_small_star,
    get_executed_plan,
    make_sale,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def make_lookup_and_rows(spark):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id % 2 AS value")
    return lookup_df, spark.range(120_000).selectExpr("id % 1200 AS key")


def test_lookup_just_above_broadcast_threshold_avoids_shuffling_large_input(spark):
    lookup_df, df = make_lookup_and_rows(spark)
    conf = {BROADCAST_THRESHOLD_KEY: estimate_size_bytes(lookup_df) // 2}
    with spark_settings(spark, conf), measured(spark) as metrics:
        value_counts = collect_multiset(join_lookups(df, {"key": lookup_df}), "value")
    assert (value_counts, metrics.shuffled_rows) == (
        {0: 50_000, 1: 50_000, None: 20_000},
        0,
    )


def test_large_lookup_is_joined_without_broadcast_or_sort(spark):
    lookup_df, df = make_lookup_and_rows(spark)
    with spark_settings(
        spark, {BROADCAST_THRESHOLD_KEY: estimate_size_bytes(lookup_df) // 6}
    ):
        joined_df = join_lookups(df, {"key": lookup_df})
        assert "Broadcast" not in get_executed_plan(
            joined_df
        ) and "Sort" not in get_executed_plan(joined_df)
        assert collect_multiset(joined_df, "value") == {
            0: 50_000,
            1: 50_000,
            None: 20_000,
        }


def test_bulk_upsert_does_not_shuffle_incoming_rows(spark, warehouse):
    star = warehouse.star
    import_small_star(star, [("D1", "Acme", 1)], [1])
    columns = dict.fromkeys(("revenue", "units_sold", *FACT_KEYS), col("id"))
    facts_df = spark.range(0, 24_000, numPartitions=2).withColumns(columns)
    incoming_df = materialize(
        star.complete(facts_df.withColumn(DATE.key, col("id") % 12 + 2))
    )
    with spark_settings(spark, {BROADCAST_THRESHOLD_KEY: "100k"}), measured(
        spark
    ) as metrics:
        upsert(star.facts, incoming_df, FACT_KEYS)
    assert metrics.shuffled_rows < 100
    assert collect_multiset(star.facts.read(), DATE.key) == {1: 1} | dict.fromkeys(
        range(2, 14), 2000
    )


def test_get_latest_members_memory_is_independent_of_sales_count(spark):
    def measure_task_memory(num_sales):
        columns = ("STRING(id % 10)", "CONCAT('DT', 100 + id % 900)", "'Acme'")
        sales_df = spark.range(0, num_sales, numPartitions=2).selectExpr(*columns)
        with measured(spark) as metrics:
            members = collect_multiset(
                get_latest_members(
                    sales_df.toDF(DEALER.id, "date_id", "dealer_name"), DEALER
                )
            )
        assert members == {(str(n), f"DT{990 + n}", "Acme"): 1 for n in range(10)}
        return metrics.task_memory

    assert measure_task_memory(900_000) == measure_task_memory(9000)


def test_labels_of_any_length_and_script_are_ordered_by_code_point(spark):
    labels = [
        "",
        "\0",
        "\0\0",
        "9",
        "10",
        "DT31098",
        "DT31098 ",
        "DT310980",
        "DT31099",
        "dt31098",
    ]
    labels += [
        "é",
        "\uffff",
        "𝒳",
        "𝒳𝒳",
        "𝒳𝒴",
        "𝒴𝒳",
        "A" * 200,
        "A" * 199 + "B",
        "B" + "A" * 199,
    ]
    label_pairs = dict(enumerate(combinations(labels, 2)))
    rows = [
        (str(n), label, "Acme")
        for n, pair in label_pairs.items()
        for label in (*pair, None)
    ]
    sales_df = make_df(
        spark, rows, "dealer_id string, date_id string, dealer_name string"
    )
    latest_labels = collect_multiset(
        get_latest_members(sales_df, DEALER), DEALER.id, LAST_LABEL
    )
    assert latest_labels == {(str(n), max(pair)): 1 for n, pair in label_pairs.items()}


def test_initial_fact_load_is_written_without_a_sort(spark, warehouse):
    star = warehouse.star
    columns = dict.fromkeys(("revenue", "units_sold", *FACT_KEYS), col("id") % 12)
    with measured(spark) as metrics:
        upsert(
            star.facts, star.complete(spark.range(120).withColumns(columns)), FACT_KEYS
        )
    assert metrics.writer_memory == 0
    assert collect_multiset(star.facts.read(), DATE.key) == dict.fromkeys(range(12), 10)


def make_dimensions_with_many_dealers(spark):
    member = make_sale() | dict.fromkeys(FACT_KEYS, 1)
    dimensions = {dim: make_df(spark, [member], dim.schema) for dim in DIMENSIONS}
    dealers_df = spark.range(1000).selectExpr("STRING(id)", "'Acme'", "id")
    return dimensions | {DEALER: dealers_df.toDF(*DEALER.schema.names)}


def test_facts_are_shuffled_before_broadcast_joins_add_columns(spark):
    facts_df = spark.range(3).select(*[col("id").alias(key) for key in FACT_KEYS])
    with spark_settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}):
        joined_df = with_dimension_attributes(
            facts_df, make_dimensions_with_many_dealers(spark)
        )
        plan = get_executed_plan(joined_df)
    assert plan.rindex("BroadcastHashJoin") < plan.index("ShuffledHashJoin")
    assert (
        1,
        1,
        1,
        1,
        "Cat-M1",
        "Cat",
        "B1",
        "North",
        "1",
        "Acme",
        "DT001",
    ) in collect_multiset(joined_df)


def test_surrogate_key_lookup_does_not_shuffle_large_delivery(spark):
    columns = {name: lit(value) for name, value in make_sale().items()}
    columns[DEALER.id] = (col("id") % 2000).cast("string")
    with spark_settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}), measured(
        spark
    ) as metrics:
        delivery_df = spark.range(40_000).withColumns(columns)
        key_counts = collect_multiset(
            with_dimension_keys(delivery_df, make_dimensions_with_many_dealers(spark)),
            DEALER.key,
        )
    assert key_counts == dict.fromkeys(range(1000), 20) | {None: 20_000}
    assert metrics.shuffled_rows < 2000
