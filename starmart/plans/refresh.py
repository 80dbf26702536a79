"""Scheduled jobs that incrementally load new sales through bronze, silver and gold.

Each layer checkpoints its progress only after a successful write and resumes from there. The same
call therefore handles initial loads, incremental loads and restarts. Cost scales with the new
rows rather than the full history, and a run with no new rows writes nothing.
"""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.lake.compaction import TARGET_FILE_BYTES, compact
from starmart.lake.markers import LoadProgress
from starmart.lake.paths import Location
from starmart.model import LABEL
from starmart.plans.extract import Source, TableSource, extract, list_committed_extracts
from starmart.plans.gold import refresh_star
from starmart.plans.load import load_new_files
from starmart.plans.replay import replay_labels
from starmart.plans.silver import enrich
from starmart.plans.warehouse import Warehouse
from starmart.sources.csv_files import HeaderRule


def update_silver(warehouse: Warehouse) -> None:
    """Enrich all pending bronze extracts and write them to silver."""
    progress = LoadProgress(warehouse.silver.folder)
    for extract_no in progress.pending(
        list_committed_extracts(warehouse.mark, warehouse.bronze)
    ):
        warehouse.silver.write_extract(
            extract_no, enrich(warehouse.bronze.read([extract_no]))
        )
        progress.record(extract_no)


def replace_silver(warehouse: Warehouse) -> None:
    """Rebuild silver, as required when a derived column changes. Run `replay` next to update gold.

    Reprocesses all of bronze and preserves rows that were streamed directly into silver.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    silver.finish_swap()
    extracts = list_committed_extracts(warehouse.mark, bronze)
    streamed_df = silver.read_with_partitions(silver.micro_batches())
    enriched_df = enrich(bronze.read_with_partitions(extracts)).unionByName(
        enrich(streamed_df)
    )
    silver.replace_blocks(enriched_df, emptied=silver.blocks())
    if extracts:
        LoadProgress(silver.folder).record(extracts[-1])


def compact_bronze(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact the small files of all committed extracts and return the number of files replaced.

    Compaction loses the boundaries between extracts, so pending ones are loaded into silver first.
    """
    update_silver(warehouse)
    extracts = list_committed_extracts(warehouse.mark, warehouse.bronze)
    return compact(warehouse.bronze, target_bytes, extracts)


def refresh_silver(warehouse: Warehouse, source: Source | None = None) -> None:
    """Extract new rows to bronze, advance the watermark, and update silver.

    `source` defaults to the warehouse's own source table.
    """
    warehouse.create_schemas()
    extract(
        source or TableSource(warehouse.source.read()), warehouse.mark, warehouse.bronze
    )
    update_silver(warehouse)


def refresh(warehouse: Warehouse, source: Source | None = None) -> None:
    """Refresh every layer in order: bronze, the watermark, silver, dimensions, then facts."""
    refresh_silver(warehouse, source)
    update_gold(warehouse)


def update_gold(warehouse: Warehouse) -> None:
    """Merge pending silver extracts and micro-batches into the star schema.

    A merge needs every row of the date labels it affects. Micro-batch labels are therefore
    replayed, and extracts are unioned with the streamed rows at or above their minimum label.
    """
    silver, star = warehouse.silver, warehouse.star
    micro_batches = silver.micro_batches()
    uncommitted = LoadProgress(silver.folder).pending(silver.extracts())
    pending = LoadProgress(star.facts.folder).pending(silver.extracts())
    if extracts := [
        extract_no for extract_no in pending if extract_no not in uncommitted
    ]:
        df = silver.read(extracts)
        if micro_batches:
            min_label = df.agg(F.min(LABEL)).first()[0]
            df = df.unionByName(
                silver.read(micro_batches).filter(col(LABEL) >= lit(min_label))
            )
        refresh_star(star, df, load_no=extracts[-1])

    stream_progress = LoadProgress(star.facts.folder, "streamed")
    if new_batches := stream_progress.pending(
        -extract_no for extract_no in micro_batches
    ):
        labels_df = (
            silver.read([-batch_no for batch_no in new_batches])
            .select(LABEL)
            .distinct()
        )
        replay_labels(star, silver.read(), labels_df)
        stream_progress.record(new_batches[-1])


def load_and_refresh(
    warehouse: Warehouse, landing_dir: Location, header_rule: HeaderRule = HeaderRule()
) -> None:
    """Ingest new CSV files under `landing_dir` and refresh every layer."""
    warehouse.create_schemas()
    tables = warehouse.source, warehouse.rejected_lines, warehouse.loaded_files
    load_new_files(landing_dir, *tables, rule=header_rule)
    refresh(warehouse)
