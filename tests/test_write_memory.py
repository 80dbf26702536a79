"""Test that bronze and silver write tasks do not buffer rows in memory."""

import pytest
from pyspark.sql.functions import lit

from starmart.model import LABEL, SALES_SCHEMA
from starmart.plans.backfill import backfill_bronze
from starmart.plans.extract import TableSource, extract
from starmart.plans.refresh import refresh_silver
from starmart.session import use_concurrent_writers
from starmart.streaming.feed import FileStream
from starmart.streaming.intake import append_to_silver
from tests.costs import measured
from tests.helpers import (
    collect_multiset,
    make_df,
    make_sale,
    stopped_at,
    write_parquet,
)

LABELS = [f"DT{block:02d}01" for block in range(20)]
SALES = [make_sale(date_id=date_id) for date_id in LABELS * 2]


def test_session_config_is_restored_after_overlapping_and_failed_writes(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    first_context = use_concurrent_writers(spark)
    first_context.__enter__()
    with pytest.raises(OSError), use_concurrent_writers(spark):
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(conf_key)) > 0
        raise OSError
    assert spark.conf.get(conf_key) == original_value


def test_micro_batch_write_to_silver_does_not_sort(spark, warehouse, tmp_path):
    stream = FileStream(spark, tmp_path / "inbox", tmp_path / "checkpoint")
    write_parquet(stream.path / "1.parquet", SALES)
    with measured(spark) as metrics:
        append_to_silver(stream, warehouse.silver).awaitTermination()
    assert metrics.writer_memory == 0
    assert collect_multiset(warehouse.silver.read(), LABEL) == dict.fromkeys(LABELS, 2)


def test_no_rows_are_lost_when_partitions_exceed_concurrent_writer_limit(
    spark, warehouse, tmp_path
):
    stream = FileStream(spark, tmp_path / "inbox", tmp_path / "checkpoint")
    date_ids = [None, *(f"DT{block:02d}01" for block in range(60))]
    write_parquet(
        stream.path / "1.parquet",
        [make_sale(date_id=date_id) for date_id in date_ids * 2],
    )
    append_to_silver(stream, warehouse.silver).awaitTermination()
    assert collect_multiset(warehouse.silver.read(), LABEL) == dict.fromkeys(
        date_ids, 2
    )


def test_restarted_extract_does_not_sort(spark, warehouse):
    source = TableSource(make_df(spark, SALES).coalesce(1))
    with measured(spark) as metrics:
        with stopped_at(warehouse.mark, "replace"):
            extract(source, warehouse.mark, warehouse.bronze)
        extract(source, warehouse.mark, warehouse.bronze)
    assert metrics.writer_memory == 0
    assert collect_multiset(warehouse.bronze.read(), LABEL) == dict.fromkeys(LABELS, 2)


def test_incremental_extract_above_watermark_does_not_sort(spark, warehouse):
    warehouse.mark.replace(make_df(spark, [(LABELS[1],)], "last_load string"))
    with measured(spark) as metrics:
        extract(
            TableSource(make_df(spark, SALES).coalesce(1)),
            warehouse.mark,
            warehouse.bronze,
        )
    assert metrics.writer_memory == 0
    assert collect_multiset(warehouse.bronze.read(), LABEL) == dict.fromkeys(
        LABELS[2:], 2
    )


def test_initial_extract_writes_one_file_per_partition_without_sorting(
    spark, warehouse
):
    with measured(spark) as metrics:
        extract(
            TableSource(make_df(spark, SALES).coalesce(1)),
            warehouse.mark,
            warehouse.bronze,
        )
    assert metrics.writer_memory == 0
    assert len(warehouse.bronze.read().inputFiles()) == len(warehouse.bronze.blocks())


def test_backfill_writer_memory_does_not_grow_with_late_row_count(spark, warehouse):
    def measure_writer_memory(num_rows):
        columns = [
            lit(value).cast(SALES_SCHEMA[name].dataType)
            for name, value in make_sale().items()
        ]
        sales_df = (
            spark.range(0, num_rows, numPartitions=1).select(columns).toDF(*make_sale())
        )
        with measured(spark) as metrics:
            backfill_bronze(warehouse, sales_df)
        assert warehouse.bronze.read().count() == num_rows
        return metrics.writer_memory

    extract(
        TableSource(make_df(spark, [make_sale()])), warehouse.mark, warehouse.bronze
    )
    assert measure_writer_memory(10) == measure_writer_memory(300_000)


def test_refresh_silver_does_not_sort_bronze_or_silver_writes(spark, warehouse):
    with measured(spark) as metrics:
        refresh_silver(warehouse, TableSource(make_df(spark, SALES).coalesce(1)))
    assert metrics.writer_memory == 0
    assert collect_multiset(warehouse.silver.read(), LABEL) == dict.fromkeys(LABELS, 2)
