"""Writer memory stays bounded when the input is not clustered by date label.

A task sorts its rows when they span more blocks than it may have open writers,
so the input size per task is kept small.
"""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starmart.model import LABEL, NAME_LENGTH, SALES_SCHEMA
from starmart.plans.backfill import backfill_bronze
from starmart.plans.extract import TableSource, extract
from starmart.plans.refresh import refresh_silver
from starmart.plans.warehouse import create_scratch_warehouse
from tests.costs import measured
from tests.helpers import (
    make_arrow_table,
    collect_multiset,
    make_df,
    make_sale,
    stopped_at,
)

LABELS = [f"DT{block:02d}01" for block in range(60)]


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    """Return paths to Parquet files of about 40 and 120 MB, keyed by rows per label.

    Branch and dealer names are random synthetic values.
    """

    def generate_random_name():
        return "".join(uuid.uuid4().hex for _ in range(NAME_LENGTH // 32))

    sales = [
        make_sale(
            date_id=label,
            branch_name=generate_random_name(),
            dealer_name=generate_random_name(),
        )
        for label in LABELS * 160
    ]
    table = make_arrow_table(sales, SALES_SCHEMA)
    data_dir = tmp_path_factory.mktemp("scattered")
    paths = {160 * copies: str(data_dir / f"{copies}.parquet") for copies in (1, 3)}
    for rows_per_label, path in paths.items():
        scaled_table = pa.concat_tables([table] * (rows_per_label // 160))
        pq.write_table(scaled_table, path, row_group_size=240, compression="none")
    return paths


@pytest.fixture
def memory_growth(spark, sources):
    """Yield a function that measures the growth factor of writer memory when a job's input triples.

    The job must return the layer it wrote, which must contain every row for the given labels.
    """

    def measure_growth(job, labels=LABELS):
        heap_sizes = []
        for rows_per_label, path in sources.items():
            with measured(spark) as metrics:
                layer = job(
                    create_scratch_warehouse(spark),
                    TableSource(spark.read.parquet(path)),
                )
            assert collect_multiset(layer.read(), LABEL) == dict.fromkeys(
                labels, rows_per_label
            )
            heap_sizes.append(metrics.writer_heap)
        return heap_sizes[1] / heap_sizes[0]

    # Simulate a table far larger than the cluster: don't split files just to use idle cores.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield measure_growth
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_restarted_extract_has_bounded_memory(memory_growth):
    def run_restarted_extract(warehouse, source):
        with stopped_at(warehouse.mark, "replace"):
            extract(source, warehouse.mark, warehouse.bronze)
        extract(source, warehouse.mark, warehouse.bronze)
        return warehouse.bronze

    assert memory_growth(run_restarted_extract) < 1.3


def test_incremental_extract_has_bounded_memory(spark, memory_growth):
    def run_incremental_extract(warehouse, source):
        warehouse.mark.replace(make_df(spark, [(LABELS[1],)], "last_load string"))
        extract(source, warehouse.mark, warehouse.bronze)
        return warehouse.bronze

    assert memory_growth(run_incremental_extract, LABELS[2:]) < 1.3


def test_initial_extract_has_bounded_memory_and_preserves_split_size(
    spark, memory_growth
):
    def run_initial_extract(warehouse, source):
        extract(source, warehouse.mark, warehouse.bronze)
        return warehouse.bronze

    split_size_before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert memory_growth(run_initial_extract) < 1.3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size_before


def test_backfill_has_bounded_memory(spark, memory_growth):
    def run_backfill(warehouse, source):
        warehouse.mark.replace(make_df(spark, [(LABELS[-1],)], "last_load string"))
        backfill_bronze(warehouse, source.sales)
        return warehouse.bronze

    assert memory_growth(run_backfill) < 1.3


def test_silver_refresh_splits_large_bronze_file_across_tasks(
    spark, warehouse, sources
):
    sales_df = spark.read.parquet(sources[480]).withColumn(LABEL, lit(LABELS[0]))
    refresh_silver(warehouse, TableSource(sales_df.coalesce(1)))
    assert len(warehouse.bronze.read().inputFiles()) == 1
    assert len(warehouse.silver.read().inputFiles()) >= 3
    assert collect_multiset(warehouse.silver.read(), LABEL) == {
        LABELS[0]: 480 * len(LABELS)
    }
