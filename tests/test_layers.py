"""Bronze directory swaps and compaction, including recovery from a crash at each move."""

from itertools import count

from starmart.lake.compaction import compact
from starmart.lake.layers import Layer
from starmart.lake.paths import StoragePath
from starmart.model import LABEL, SALES_SCHEMA
from starmart.plans.backfill import backfill_bronze
from starmart.plans.extract import TableSource, extract
from starmart.plans.refresh import compact_bronze, refresh
from tests.costs import measured
from tests.helpers import (
    collect_multiset,
    get_file_mtimes,
    make_df,
    make_sale,
    crash_at_call,
)

LABELS = ["A01", "A02", "B01", "B02"]


def extract_daily(warehouse, labels):
    for label in labels:
        source = TableSource(
            make_df(warehouse.spark, [make_sale(date_id=label)] * 2).coalesce(1)
        )
        extract(source, warehouse.mark, warehouse.bronze)


def test_bronze_recovers_from_crash_during_backfill_swap_without_source(
    spark, warehouse
):
    extract_daily(warehouse, ["A01"])
    with_late_row_df = make_df(spark, [make_sale(date_id="A01")] * 3)
    assert crash_at_call(
        2, StoragePath, "move_to", lambda: backfill_bronze(warehouse, with_late_row_df)
    )
    assert warehouse.bronze.read().count() == 3
    backfill_bronze(warehouse, make_df(spark, []))
    assert spark.read.parquet(str(warehouse.bronze.folder)).count() == 3


def test_compaction_crash_at_any_move_does_not_lose_or_duplicate_rows(spark, tmp_path):
    for move_number in count(1):
        bronze = Layer(spark, tmp_path / f"stopped at {move_number}", SALES_SCHEMA)
        for extract_id, label in enumerate(LABELS[:2]):
            bronze.write_extract(extract_id, make_df(spark, [make_sale(date_id=label)]))
        crashed = crash_at_call(
            move_number, StoragePath, "move_to", lambda: compact(bronze)
        )
        assert collect_multiset(bronze.read(), LABEL) == {"A01": 1, "A02": 1}
        compact(bronze)
        parquet_df = spark.read.parquet(str(bronze.folder))
        assert (parquet_df.count(), len(parquet_df.inputFiles())) == (2, 1)
        if not crashed:
            break
    assert move_number == 4


def test_compaction_is_idempotent_and_allows_later_extracts(warehouse):
    extract_daily(warehouse, LABELS)
    assert compact_bronze(warehouse) == 4
    assert len(warehouse.bronze.read().inputFiles()) == 2
    mtimes_before = get_file_mtimes(warehouse.folder)
    assert compact_bronze(warehouse) == 0
    assert get_file_mtimes(warehouse.folder) == mtimes_before

    extract_daily(warehouse, ["B03"])
    refresh(warehouse)
    for df in (
        warehouse.bronze.read(),
        warehouse.silver.read(),
        warehouse.star.read_joined(),
    ):
        assert collect_multiset(df, LABEL) == dict.fromkeys([*LABELS, "B03"], 2)


def test_compacted_file_count_depends_on_target_size(spark, warehouse):
    sales_df = make_df(spark, [make_sale()] * 240).repartition(24)
    warehouse.bronze.write_extract(1, sales_df)
    total_bytes = sum(
        path.stat().st_size for path in get_file_mtimes(warehouse.bronze.folder)
    )
    assert compact(warehouse.bronze, target_bytes=total_bytes // 6) == 24
    assert 2 <= len(warehouse.bronze.read().inputFiles()) <= 6
    assert warehouse.bronze.read().count() == 240


def test_compaction_uses_one_task_per_block_without_shuffling_data(spark, warehouse):
    for extract_id, label in enumerate(LABELS):
        warehouse.bronze.write_extract(
            extract_id, make_df(spark, [make_sale(date_id=label)] * 500)
        )
    with measured(spark) as metrics:
        replaced_file_count = compact(warehouse.bronze)
    assert metrics.shuffled_rows <= replaced_file_count
    assert (metrics.writing_tasks, metrics.writer_memory) == (2, 0)
    assert collect_multiset(warehouse.bronze.read(), LABEL) == dict.fromkeys(
        LABELS, 500
    )
