"""Backfill late-arriving rows whose label is at or below the extract watermark."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType

from starmart.functions.dates import label_block
from starmart.lake.layers import BLOCK, EXTRACT, Layer, is_in_blocks
from starmart.lake.scratch import discarding_steps, materialize
from starmart.lake.tables import VersionedTable
from starmart.model import LABEL, build_schema
from starmart.operators.joins import lookup_join, filter_by_values
from starmart.plans.extract import TableSource, list_committed_extracts, get_watermark
from starmart.plans.refresh import refresh
from starmart.plans.replay import replay_labels
from starmart.plans.silver import enrich
from starmart.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

# Extract number assigned to labels that have no rows in any extract.
_BEFORE_ALL_EXTRACTS = 0
_LABEL_SCHEMA = build_schema(date_id=StringType())


@discarding_steps()
def backfill(warehouse: Warehouse, sales: DataFrame | None = None) -> None:
    """Refresh the warehouse, then backfill missed late rows into bronze, silver and the star schema.

    Bronze and silver are each reconciled with their upstream layer, which fully scans one column.
    The labels to replay into the star schema are persisted before silver changes and cleared at
    the end, so an interrupted backfill can be completed by rerunning it.
    """
    warehouse.create_schemas()
    sales = warehouse.source.read() if sales is None else sales
    refresh(warehouse, TableSource(sales))
    backfill_bronze(warehouse, sales)

    enriched = enrich(warehouse.bronze.read())
    silver = warehouse.silver
    silver.finish_swap()
    replay_table = warehouse.table(
        VersionedTable, "silver", "labels_to_replay", _LABEL_SCHEMA
    )
    incomplete_labels = _find_incomplete_labels(
        _compare_label_counts(enriched, silver, silver.extracts())
    )
    if not incomplete_labels.isEmpty():
        replay_table.replace(
            replay_table.read().unionByName(incomplete_labels.select(LABEL)).distinct()
        )
        _backfill_labels(incomplete_labels, enriched, silver, silver.extracts())

    pending_labels = replay_table.read()
    if not pending_labels.isEmpty():
        replay_labels(warehouse.star, silver.read(), pending_labels)
        replay_table.replace(pending_labels.limit(0))


def backfill_bronze(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Reload every label up to the watermark that has fewer rows in bronze than in `sales`.

    Returns each label's `upstream_rows` and `stored_rows` from before the backfill. Labels above
    the watermark are left to the next extract.
    """
    warehouse.bronze.finish_swap()
    eligible_sales = sales.filter(
        col(LABEL) <= lit(get_watermark(warehouse.mark.read()))
    )
    extracts = list_committed_extracts(warehouse.mark, warehouse.bronze)
    counts = _compare_label_counts(eligible_sales, warehouse.bronze, extracts)
    _backfill_labels(
        _find_incomplete_labels(counts), eligible_sales, warehouse.bronze, extracts
    )
    return counts


def _compare_label_counts(
    upstream: DataFrame, layer: Layer, extracts: Collection[int]
) -> DataFrame:
    upstream_counts = upstream.groupBy(LABEL).agg(count("*").alias("upstream_rows"))
    stored_counts = (
        layer.read_with_partitions(extracts)
        .groupBy(LABEL)
        .agg(count("*").alias("stored_rows"), F.max(EXTRACT).alias(EXTRACT))
    )
    counts = upstream_counts.join(stored_counts, LABEL, "left")
    return materialize(counts.fillna({"stored_rows": 0, EXTRACT: _BEFORE_ALL_EXTRACTS}))


def _find_incomplete_labels(counts: DataFrame) -> DataFrame:
    """Return the labels with missing rows, each with the single extract it belongs to."""
    return counts.filter(col("stored_rows") < col("upstream_rows")).select(
        LABEL, EXTRACT
    )


def _backfill_labels(
    labels: DataFrame, upstream: DataFrame, layer: Layer, extracts: Collection[int]
) -> None:
    """Reload `labels`, rewriting only the affected blocks and preserving their other labels."""
    affected_blocks = labels.select(EXTRACT, label_block()).distinct().collect()
    if affected_blocks:
        stored = layer.read_with_partitions(extracts).filter(
            is_in_blocks(affected_blocks)
        )
        unchanged = lookup_join(stored, labels.select(LABEL), [LABEL], "left_anti")
        reloaded = lookup_join(
            filter_by_values(upstream, labels.select(LABEL)), labels, [LABEL], "inner"
        )
        layer.replace_blocks(unchanged.drop(BLOCK).unionByName(reloaded))
        log.info("Rewrote %d blocks of %s", len(affected_blocks), layer.folder)
