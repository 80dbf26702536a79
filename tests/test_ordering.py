import random

import pytest
from pyspark.sql.functions import col, desc

from starmart.operators.ordering import (
    get_max_value,
    with_preceding_aggregates,
    with_row_number,
)
from tests.helpers import collect_multiset, make_df, get_executed_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    words = [f"w{number}" for number in random.Random(1).sample(range(10**6), 500)]
    df = make_df(spark, [(word,) for word in words], "word string").repartition(
        partitions
    )
    numbered_df = with_row_number(df, ["word"], "number")
    assert sorted(collect_multiset(numbered_df, "number", "word")) == list(
        enumerate(sorted(words), start=1)
    )
    assert dict(numbered_df.dtypes)["number"] == "bigint"


def test_preceding_aggregates_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    groups = ["big"] * 4 + [None, "small"]
    rows = [
        (rng.choice(groups), step, rng.choice([None, -5, 3, step]))
        for step in range(300)
    ]

    def build_expected_row(group, step, value):
        preceding_values = [
            v for g, s, v in rows if g == group and s > step and v is not None
        ]
        return (
            group,
            step,
            value,
            sum(preceding_values),
            max(preceding_values, default=None),
        )

    result_df = with_preceding_aggregates(
        make_df(spark, rows, "team string, step int, value bigint"),
        [desc("step")],
        group_by=["team"],
        sums={"sum": col("value")},
        maxima={"max": col("value")},
    )
    assert collect_multiset(result_df) == {build_expected_row(*row): 1 for row in rows}


def test_global_running_sum_avoids_single_partition_exchange(spark):
    result_df = with_preceding_aggregates(
        spark.range(1000), ["id"], sums={"before": col("id")}
    )
    assert "SinglePartition" not in get_executed_plan(result_df)
    assert collect_multiset(result_df) == {
        (n, n * (n - 1) // 2): 1 for n in range(1000)
    }


def test_ordering_operators_handle_empty_input(spark):
    empty_df = spark.range(0)
    assert with_row_number(empty_df, ["id"], "number").count() == 0
    assert (
        with_preceding_aggregates(empty_df, ["id"], sums={"before": col("id")}).count()
        == 0
    )
    assert get_max_value(empty_df, "id") is None
