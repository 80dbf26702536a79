import pytest

from starmart.model import LABEL, WATERMARK_SCHEMA
from starmart.plans.extract import TableSource, extract, get_watermark
from starmart.plans.refresh import refresh_silver, replace_silver, update_silver
from starmart.plans.silver import query_silver, rebuild_silver
from starmart.sources.datasets import Dataset
from tests.helpers import (
    collect_multiset,
    get_file_mtimes,
    make_df,
    get_executed_plan,
    simulate_restart,
    make_sale,
    stopped_at,
    write_parquet,
)


def make_source(spark, *labels):
    return TableSource(make_df(spark, [make_sale(date_id=label) for label in labels]))


def run_extract(warehouse, *labels):
    return extract(
        make_source(warehouse.spark, *labels), warehouse.mark, warehouse.bronze
    )


def test_extract_copies_only_labels_above_watermark(spark, warehouse):
    warehouse.mark.replace(
        make_df(spark, [("D01",), ("D02",), (None,)], WATERMARK_SCHEMA)
    )
    run_extract(warehouse, "D01", "D02", "D03", "D03", None)
    assert collect_multiset(warehouse.bronze.read(), LABEL) == {"D03": 2}
    assert collect_multiset(spark.table(warehouse.mark.name)) == {"D03": 1}
    assert all(
        path.endswith(".snappy.parquet")
        for path in warehouse.bronze.read().inputFiles()
    )


def test_extract_without_watermark_copies_empty_label_once(warehouse):
    for _ in range(2):
        run_extract(warehouse, "", None)
    assert collect_multiset(warehouse.bronze.read(), LABEL) == {"": 1}
    assert get_watermark(warehouse.mark.read()) == ""


def test_extract_without_new_rows_writes_nothing_and_keeps_watermark(warehouse):
    assert run_extract(warehouse, None) is None
    assert not get_file_mtimes(warehouse.folder)
    run_extract(warehouse, "D05")
    mtimes_before = get_file_mtimes(warehouse.folder)
    assert run_extract(warehouse, "D04") is None
    assert get_file_mtimes(warehouse.folder) == mtimes_before


def test_labels_arriving_during_extract_are_deferred_to_next_run(spark, warehouse):
    class GrowingSource:
        highest_label = make_source(spark, "D01").highest_label
        rows_between = make_source(spark, "D01", "D02").rows_between

    extract(GrowingSource(), warehouse.mark, warehouse.bronze)
    assert collect_multiset(warehouse.bronze.read(), LABEL) == {"D01": 1}
    run_extract(warehouse, "D01", "D02")
    assert collect_multiset(warehouse.bronze.read(), LABEL) == {"D01": 1, "D02": 1}


@pytest.mark.parametrize("step", ["replace", "commit", "register"])
def test_interrupted_watermark_update_creates_no_duplicates(spark, warehouse, step):
    with stopped_at(warehouse.mark, step):
        run_extract(warehouse, "A01", "B01")
    warehouse = simulate_restart(warehouse)
    update_silver(warehouse)
    refresh_silver(warehouse, make_source(spark, "A01", "B01", "C01"))
    for layer in (warehouse.bronze, warehouse.silver):
        assert collect_multiset(spark.read.parquet(str(layer.folder)), LABEL) == {
            "A01": 1,
            "B01": 1,
            "C01": 1,
        }


def test_both_bounds_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_executed_plan(
        TableSource(Dataset(spark, sample_dir).sales).rows_between("A", "B")
    )
    assert "GreaterThan(date_id,A), LessThanOrEqual(date_id,B)" in plan
    assert "Exchange" not in plan


def test_rebuild_overwrites_existing_silver_data(spark, tmp_path):
    write_parquet(tmp_path / "silver/old.parquet", [make_sale(model_id="Old-1")])
    write_parquet(tmp_path / "bronze/1.parquet", [make_sale(model_id="A-1")])
    write_parquet(tmp_path / "bronze/2.parquet", [make_sale(model_id="B")])
    rebuild_silver(spark, tmp_path / "bronze", tmp_path / "silver")
    categories_df = query_silver(
        spark, tmp_path / "silver", "SELECT model_category FROM {silver}"
    )
    assert collect_multiset(categories_df) == {"A": 1, "B": 1}


def test_rebuild_refuses_to_overwrite_its_input(spark, tmp_path):
    write_parquet(tmp_path / "bronze/1.parquet", [make_sale()])
    with pytest.raises(ValueError, match="overwrite"):
        rebuild_silver(spark, tmp_path / "bronze", tmp_path)


def test_refresh_after_rebuild_appends_only_new_rows(spark, warehouse):
    refresh_silver(warehouse, make_source(spark, "D01"))
    replace_silver(warehouse)
    mtimes_after_rebuild = get_file_mtimes(warehouse.silver.folder)
    refresh_silver(warehouse, make_source(spark, "D01", "D02"))
    assert collect_multiset(warehouse.silver.read(), LABEL) == {"D01": 1, "D02": 1}
    assert (
        mtimes_after_rebuild.items() <= get_file_mtimes(warehouse.silver.folder).items()
    )
