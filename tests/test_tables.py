from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    raise_error,
    regexp_extract,
)
from pyspark.sql.types import LongType

from starmart.lake.paths import StoragePath
from starmart.lake.scratch import discarding_steps, keeping_last_step, materialize
from starmart.lake.tables import AppendTable
from starmart.model import build_schema
from starmart.plans.upsert import upsert
from tests.helpers import (
    collect_multiset,
    make_df,
    simulate_restart,
    stopped_at,
    crash_at_call,
)

SCHEMA = build_schema(key=LongType(), value=LongType())


def whole_table(warehouse):
    return warehouse.star.table("numbers", SCHEMA)


def table_by_tens(warehouse):
    return warehouse.star.partitioned_table(
        "numbers", SCHEMA, "tens", lambda: expr("key DIV 10")
    )


parametrize_table_types = pytest.mark.parametrize(
    "open_table", [whole_table, table_by_tens]
)


@parametrize_table_types
def test_missing_table_reads_as_empty(warehouse, open_table):
    df = open_table(warehouse).read()
    assert (df.dtypes, df.count()) == ([("key", "bigint"), ("value", "bigint")], 0)


@parametrize_table_types
def test_replace_can_read_from_target_table(spark, warehouse, open_table):
    table = open_table(warehouse)
    table.replace(make_df(spark, [(1, 1), (-15, 2)], SCHEMA))
    table.replace(table.read().withColumn("key", col("key") + 20))
    assert collect_multiset(spark.table(table.name), "key", "value") == {
        (21, 1): 1,
        (5, 2): 1,
    }


@parametrize_table_types
def test_failed_or_interrupted_write_preserves_existing_rows(
    spark, warehouse, open_table
):
    table = open_table(warehouse)
    table.replace(make_df(spark, [(1, 1)], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("value", raise_error("disk full")))
    with stopped_at(table, "commit"):
        table.replace(make_df(spark, [(2, 2)], SCHEMA))
    assert collect_multiset(spark.table(table.name), "key") == {1: 1}

    table = open_table(simulate_restart(warehouse))
    assert collect_multiset(table.read(), "key") == {1: 1}
    table.replace(make_df(spark, [(3, 3)], SCHEMA))
    assert collect_multiset(table.read(), "key") == {3: 1}


@parametrize_table_types
def test_read_returns_latest_commit_when_catalog_is_stale(spark, warehouse, open_table):
    reader = open_table(warehouse)
    writer = open_table(warehouse)
    reader.replace(make_df(spark, [(1, 1)], SCHEMA))
    with stopped_at(writer, "_point_entry_at"):
        writer.replace(make_df(spark, [(2, 2)], SCHEMA))
    assert collect_multiset(reader.read()) == {(2, 2): 1}


def test_upsert_is_atomic_for_catalog_readers(spark, warehouse):
    def run_upsert(value):
        rows = [(key, value) for key in (1, 11, 21, 31)] + [
            (100 * value, value)
        ] * bool(value)
        upsert(table_by_tens(warehouse), make_df(spark, rows, SCHEMA), ["key"])

    run_upsert(0)
    table_name = table_by_tens(warehouse).name
    outcomes = set()
    for call_number in count(1):
        before = collect_multiset(table_by_tens(warehouse).read())
        crashed = crash_at_call(
            call_number, SparkSession, "sql", lambda: run_upsert(call_number)
        )
        catalog_rows = collect_multiset(spark.table(table_name), "key", "value")
        assert catalog_rows in (
            before,
            collect_multiset(table_by_tens(warehouse).read()),
        )
        outcomes.add((crashed, catalog_rows == before))
        if not crashed:
            break
    assert outcomes == {(True, True), (True, False), (False, False)}


def test_replace_partitions_with_empty_input_clears_partition(spark, warehouse):
    table = table_by_tens(warehouse)
    table.replace(make_df(spark, [(1, 0), (11, 0)], SCHEMA))
    table.replace_partitions([1], make_df(spark, [], SCHEMA))
    assert collect_multiset(spark.table(table.name), "key") == {1: 1}
    assert collect_multiset(
        table_by_tens(simulate_restart(warehouse)).read(), "key"
    ) == {1: 1}


def test_replace_rejects_existing_table_at_different_location(spark, warehouse):
    table = whole_table(warehouse)
    spark.range(3).write.saveAsTable(
        table.name, path=str(warehouse.folder / "elsewhere")
    )
    with pytest.raises(ValueError, match="not stored in"):
        table.replace(make_df(spark, [(1, 1)], SCHEMA))
    assert spark.table(table.name).count() == 3


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = table_by_tens(warehouse)
    upsert(table, make_df(spark, [(1, 0), (11, 0), (12, 0)], SCHEMA), ["key"])
    upsert(table, make_df(spark, [(11, 1), (11, 1), (25, 1)], SCHEMA), ["key"])

    version = regexp_extract(input_file_name(), r"/numbers/v(\d+)", 1).cast("int")
    expected = {(1, 0, 1): 1, (11, 1, 2): 2, (12, 0, 2): 1, (25, 1, 2): 1}
    assert collect_multiset(table.read(), "key", "value", version) == expected
    assert (
        collect_multiset(
            table_by_tens(simulate_restart(warehouse)).read(), "key", "value", version
        )
        == expected
    )
    assert table.superseded_folders() == [f"{table.folder}/v000001/tens=1"]


def test_replace_compacts_small_files(spark, warehouse):
    table = whole_table(warehouse)
    table.replace(
        spark.range(0, 40, numPartitions=40).selectExpr("id AS key", "id AS value")
    )
    table.replace(table.read())
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 40)


def test_upsert_compacts_small_files_in_partition(spark, warehouse):
    table = table_by_tens(warehouse)
    fragmented_df = spark.range(0, 40, numPartitions=40).selectExpr(
        "1 AS key", "id AS value"
    )
    table.replace_partitions([0], fragmented_df)
    upsert(table, make_df(spark, [(2, 0)], SCHEMA), ["key"])
    assert len(table.read().inputFiles()) <= 4
    assert table.read().count() == 41


def test_unpartitioned_table_lists_old_versions_as_superseded(spark, warehouse):
    table = whole_table(warehouse)
    for value in (1, 2):
        table.replace(make_df(spark, [(1, value)], SCHEMA))
    assert table.superseded_folders() == [f"{table.folder}/v000001"]


def test_append_overwrites_named_parts_and_adds_unnamed_parts(spark, warehouse):
    table = warehouse.table(AppendTable, "source", "numbers", SCHEMA)
    for part, value in (("load", 1), ("load", 2), (None, 3), (None, 3)):
        table.append(make_df(spark, [(0, value)], SCHEMA), part)
    assert collect_multiset(spark.table(table.name), "value") == {2: 1, 3: 2}


def test_uncommitted_parts_are_not_visible_to_readers(spark, warehouse):
    table = warehouse.table(AppendTable, "source", "numbers", SCHEMA)
    table.append(make_df(spark, [(0, 1)], SCHEMA), "first")
    for part in ("first", "second"):
        with stopped_at(table, "commit"):
            table.append(make_df(spark, [(0, 2)], SCHEMA), part)
    table.append(make_df(spark, [(0, 3)], SCHEMA), "third")
    for df in (spark.table(table.name), table.read(), table.read_files()):
        assert collect_multiset(df, "value") == {1: 1, 3: 1}
    assert table.parts() == ["first", "third"]
    assert len(table.superseded_folders()) == 2


def test_only_last_materialized_step_is_retained_on_context_exit(spark):
    with keeping_last_step():
        first_df = materialize(spark.range(3))
        first_path = StoragePath(spark, first_df.inputFiles()[0])
        last_df = materialize(first_df)
    assert (first_path.exists(), last_df.count()) == (False, 3)


def test_materialized_steps_use_checkpoint_dir_and_are_deleted_on_context_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    retained_df = materialize(spark.range(3))
    with discarding_steps():
        step_path = StoragePath(spark, materialize(spark.range(3)).inputFiles()[0])
        assert step_path.exists() and step_path.overlaps(
            StoragePath(spark, checkpoint_dir)
        )
    assert not step_path.exists()
    assert retained_df.count() == 3
