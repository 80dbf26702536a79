"""Streaming deduplication of incoming sales against those already in the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starmart.lake.scratch import materialize
from starmart.lake.tables import PartitionedTable
from starmart.model import LABEL, SALES_COLUMNS, SALES_SCHEMA
from starmart.operators.joins import lookup_join, split_by_bloom_filter
from starmart.plans.upsert import merge_into
from starmart.plans.warehouse import Warehouse
from starmart.sizing import fits_broadcast
from starmart.streaming.feed import FileStream


def filter_unseen_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of `incoming` (already deduplicated) with no null-safe match in `existing`.

    `existing` is much larger, so it is filtered during the scan and only actual matches are kept
    for the anti join. If `incoming` is too large to broadcast, Bloom filters on its labels and
    full rows prune non-matching existing rows before the shuffle.
    """
    if not fits_broadcast(incoming):
        for columns in ([LABEL], SALES_COLUMNS):
            # Equal values have equal hashes only if they have the same types.
            typed_cols = [
                col(name).try_cast(SALES_SCHEMA[name].dataType) for name in columns
            ]
            existing, _ = split_by_bloom_filter(
                existing, incoming, xxhash64(*typed_cols)
            )
        existing = materialize(existing)
    duplicates = lookup_join(
        existing, incoming, SALES_COLUMNS, "left_semi", null_safe=True
    )
    duplicates = materialize(duplicates.distinct())
    return lookup_join(incoming, duplicates, SALES_COLUMNS, "left_anti", null_safe=True)


class StreamDeduplicator:
    """Deduplicates a stream against `held_sales` (the initial source snapshot) and `new_sales`.

    These tables record every sale seen, so duplicates are detected however late they arrive,
    without unbounded streaming state. Both are hash-partitioned by label into `label_buckets`
    partitions, plus one for null labels; the bucket count must never change. Each micro-batch
    reads only the partitions for its own labels.
    """

    def __init__(self, warehouse: Warehouse, label_buckets: int = 4096):
        def bucket_expr() -> Column:
            bucket = pmod(xxhash64(LABEL), lit(label_buckets))
            return when(col(LABEL).isNull(), -1).otherwise(bucket)

        def make_table(name: str) -> PartitionedTable:
            path = warehouse.folder / "source" / name
            qualified_name = f"{warehouse.prefix}source.{name}"
            return PartitionedTable(
                warehouse.spark,
                path,
                SALES_SCHEMA,
                qualified_name,
                "label_bucket",
                bucket_expr,
            )

        self.held = make_table("held_sales")
        self.passed = make_table("new_sales")

    def start(self, stream: FileStream, source: DataFrame) -> StreamingQuery:
        """Start deduplicating a sales stream. `source` is read only once, on the first start."""
        if not self.held.version:
            self.held.replace(source)
        return stream.start(
            stream.rows(SALES_SCHEMA), lambda batch_df, _: self.pass_on(batch_df)
        )

    def comparable_rows(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing sales from the partitions that `batch_df` maps to."""
        partitions = self.held.partitions_of(batch_df)
        return self.held.read(partitions).unionByName(self.passed.read(partitions))

    def pass_on(self, batch_df: DataFrame) -> None:
        """Deduplicate the batch and append unseen sales to `passed`. This is idempotent."""
        deduplicated = materialize(batch_df.select(*SALES_COLUMNS).distinct())
        unseen = filter_unseen_rows(deduplicated, self.comparable_rows(deduplicated))
        merge_into(
            self.passed,
            unseen,
            lambda existing, incoming: existing.unionByName(incoming),
        )
