"""Test that large row groups are not buffered in memory, since a single task reads each one."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starmart.lake.layers import EXTRACT
from starmart.model import LABEL, SALES_SCHEMA
from starmart.plans.extract import TableSource, extract, get_watermark
from starmart.streaming.feed import FileStream
from starmart.streaming.intake import append_to_silver
from tests.costs import measured
from tests.helpers import make_arrow_table, make_df, make_sale

pytestmark = pytest.mark.usefixtures("like_a_cluster")

LABELS = [f"DT{block:02d}01" for block in range(60)]
ROWS_PER_LABEL = 5000


def write_row_group(path, labels, rows_per_label=ROWS_PER_LABEL):
    """Write a Parquet file with one row group, interleaved labels and about 130 bytes per row."""
    sales = [make_sale(date_id=label, branch_name="North" * 8) for label in labels]
    table = pa.concat_tables(
        [make_arrow_table(sales, SALES_SCHEMA)] * rows_per_label
    ).combine_chunks()
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, path, row_group_size=len(table), compression="none", use_dictionary=False
    )


def count_rows_per_label(layer):
    return dict(layer.read().groupBy(LABEL).count().collect())


@pytest.fixture
def sales(spark, tmp_path):
    write_row_group(tmp_path / "sales.parquet", [None, *LABELS])
    return spark.read.parquet(str(tmp_path / "sales.parquet"))


def test_initial_extract_does_not_sort_large_row_group(spark, warehouse, sales):
    with measured(spark) as metrics:
        extract(TableSource(sales), warehouse.mark, warehouse.bronze)
    assert metrics.writer_heap == 0
    assert metrics.writing_tasks > 8
    assert count_rows_per_label(warehouse.bronze) == dict.fromkeys(
        LABELS, ROWS_PER_LABEL
    )
    assert get_watermark(warehouse.mark.read()) == LABELS[-1]


def test_large_row_groups_with_few_blocks_each_are_not_shuffled(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "sales"
    for start in (0, 20, 40):
        write_row_group(
            folder / f"{start}.parquet", LABELS[start : start + 20], 3 * ROWS_PER_LABEL
        )
    with measured(spark) as metrics:
        extract(
            TableSource(spark.read.parquet(str(folder))),
            warehouse.mark,
            warehouse.bronze,
        )
    assert metrics.writer_heap == 0
    assert metrics.shuffled_rows < 2 * len(LABELS)
    assert count_rows_per_label(warehouse.bronze) == dict.fromkeys(
        LABELS, 3 * ROWS_PER_LABEL
    )


def test_replace_blocks_does_not_sort_large_row_group(spark, warehouse, sales):
    with measured(spark) as metrics:
        warehouse.bronze.replace_blocks(sales.withColumn(EXTRACT, lit(1)))
    assert metrics.writer_heap == 0
    assert count_rows_per_label(warehouse.bronze) == dict.fromkeys(
        [None, *LABELS], ROWS_PER_LABEL
    )


def test_streaming_to_silver_does_not_sort_large_row_group(spark, warehouse, tmp_path):
    stream = FileStream(spark, tmp_path / "inbox", tmp_path / "checkpoint")
    write_row_group(stream.path / "1.parquet", [None, *LABELS])
    with measured(spark) as metrics:
        append_to_silver(stream, warehouse.silver).awaitTermination()
    assert metrics.writer_heap == 0
    assert count_rows_per_label(warehouse.silver) == dict.fromkeys(
        [None, *LABELS], ROWS_PER_LABEL
    )


def test_incremental_extract_does_not_sort_large_row_group(spark, warehouse, sales):
    warehouse.mark.replace(make_df(spark, [(LABELS[1],)], "last_load string"))
    with measured(spark) as metrics:
        extract_numbers = [
            extract(TableSource(sales), warehouse.mark, warehouse.bronze)
            for _ in range(2)
        ]
    assert metrics.writer_heap == 0
    assert extract_numbers == [2, None]
    assert count_rows_per_label(warehouse.bronze) == dict.fromkeys(
        LABELS[2:], ROWS_PER_LABEL
    )
    assert get_watermark(warehouse.mark.read()) == LABELS[-1]


def test_extract_does_not_sort_highly_compressed_row_group(spark, warehouse, tmp_path):
    path = tmp_path / "sales.parquet"
    sales = make_arrow_table(
        [make_sale(date_id=label) for label in LABELS], SALES_SCHEMA
    )
    table = pa.concat_tables([sales] * ROWS_PER_LABEL).combine_chunks()
    revenue = pa.array(range(len(table)))
    table = table.set_column(SALES_SCHEMA.names.index("revenue"), "revenue", revenue)
    pq.write_table(table, path, row_group_size=len(table), compression="zstd")
    assert path.stat().st_size < 2**20

    source = TableSource(spark.read.parquet(str(path)))
    warehouse.mark.replace(make_df(spark, [(LABELS[1],)], "last_load string"))
    with measured(spark) as metrics:
        extract_numbers = [
            extract(source, warehouse.mark, warehouse.bronze) for _ in range(2)
        ]
    assert metrics.writer_heap == 0
    assert extract_numbers == [2, None]
    assert count_rows_per_label(warehouse.bronze) == dict.fromkeys(
        LABELS[2:], ROWS_PER_LABEL
    )
    assert get_watermark(warehouse.mark.read()) == LABELS[-1]
