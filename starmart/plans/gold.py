"""The gold layer: four SCD Type 1 dimensions and the fact table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, shiftright
from pyspark.sql.types import StringType, StructType

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.functions.sales import revenue_per_unit
from starmart.lake.catalog import create_schema
from starmart.lake.markers import Marker, LoadProgress
from starmart.lake.paths import Location, StoragePath
from starmart.lake.scratch import discarding_steps, materialize
from starmart.lake.tables import PartitionedTable, VersionedTable
from starmart.model import (
    DATE,
    DELIVERY_SCHEMA,
    DIMENSIONS,
    FACT_KEYS,
    FACT_SCHEMA,
    SALE_IDS,
    Dimension,
    build_schema,
)
from starmart.operators.members import (
    get_changed_members,
    get_latest_members,
    get_next_key,
    with_derived_attributes,
    with_new_keys,
)
from starmart.operators.merge import require_unique
from starmart.operators.star import (
    Dimensions,
    with_dimension_keys,
    with_dimension_attributes,
)
from starmart.plans.upsert import upsert, upsert_in_bulk
from starmart.sizing import fits_broadcast, coalesce_if_small

log = logging.getLogger(__name__)

# Surrogate keys that differ only in this many low-order bits form one contiguous key range.
_RUN_BITS = 8
_NO_DELIVERY = -(2**32)


@dataclass(frozen=True)
class PartitionLayout:
    """Partition granularity of the gold tables. A merge rewrites every affected partition.

    Facts are partitioned into ranges of `labels_per_partition` date keys. The branch and dealer
    dimensions receive inserts and name updates, so they are spread over `member_partitions`
    partitions in short key ranges, which co-locates new members. A table's layout is fixed by its
    first write.
    """

    labels_per_partition: int = 1
    member_partitions: int = 256


# Few, large partitions, for a warehouse that is loaded years at a time rather than daily.
BULK_LAYOUT = PartitionLayout(labels_per_partition=128, member_partitions=8)


class Star:
    """The gold tables, stored under `path` and registered in the catalog schema `schema`.

    In addition to `dimensions` and `facts`, `waiting_corrections` holds corrections with missing
    dimension members, and `fact_history` is used to roll back a withdrawn delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: str = "gold",
        fact_schema: StructType = FACT_SCHEMA,
        layout: PartitionLayout = PartitionLayout(),
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema
        self.layout = layout
        self.dimensions = {
            dimension: self._dimension_table(dimension) for dimension in DIMENSIONS
        }
        self.facts, self.fact_history = (
            self.partitioned_table(name, fact_schema, "date_block", self._date_block)
            for name in ("fact_sales", "fact_history")
        )
        self.waiting_corrections = self.partitioned_table(
            "unapplied_corrections", DELIVERY_SCHEMA, "delivery", _delivery_order
        )

    def set_up(self) -> None:
        """Create the catalog schema if it does not exist. Tables are created on first write."""
        create_schema(self.spark, self.schema, self.folder)

    def table(self, name: str, schema: StructType) -> VersionedTable:
        """Return a gold table that is overwritten in full."""
        return VersionedTable(
            self.spark, self.folder / name, schema, f"{self.schema}.{name}"
        )

    def partitioned_table(
        self,
        name: str,
        schema: StructType,
        partition_column: str,
        partition_expr: Callable[[], Column],
    ) -> PartitionedTable:
        """Return a gold table that is overwritten per partition."""
        folder = self.folder / name
        qualified_name = f"{self.schema}.{name}"
        return PartitionedTable(
            self.spark, folder, schema, qualified_name, partition_column, partition_expr
        )

    def reports_dated_by(self, dimension: Dimension) -> list[str]:
        """Return the extra columns that track how recent a member's attributes are.

        Batch loads arrive in date label order, so they need none.
        """
        return []

    def reserved_keys(self, dimension: Dimension) -> Marker:
        """Return the marker for the highest reserved surrogate key.

        New members get keys above it, even if no stored member uses it.
        """
        return Marker(self.dimensions[dimension].folder, "reserved_keys")

    def read_dimensions(self) -> Dimensions:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def read_joined(self) -> DataFrame:
        """Return all facts with their surrogate keys, natural keys and dimension attributes."""
        return with_dimension_attributes(self.facts.read(), self.read_dimensions())

    def as_facts(self, sales: DataFrame) -> DataFrame:
        """Convert each silver row to a fact, replacing natural keys with stored surrogate keys."""
        shared_columns = [
            name for name in self.facts.schema.names if name in sales.columns
        ]
        return self.complete(
            with_dimension_keys(
                sales.select(*SALE_IDS, *shared_columns), self.read_dimensions()
            )
        )

    def complete(self, facts: DataFrame) -> DataFrame:
        """Conform keyed rows to the fact schema, deriving missing columns or filling in nulls."""
        missing_fields = [
            field for field in self.facts.schema if field.name not in facts.columns
        ]
        column_exprs = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        column_exprs["revenue_per_unit"] = revenue_per_unit()
        return facts.withColumns(column_exprs).select(*self.facts.schema.names)

    def member_partitions(self, dimension: Dimension) -> int:
        """Return a dimension's partition count. The small model and date dimensions need one."""
        default_count = self.layout.member_partitions if dimension.reported else 1
        return _get_or_init_setting(
            self.dimensions[dimension], "partitions", default_count
        )

    def _dimension_table(self, dimension: Dimension) -> PartitionedTable:
        def key_block() -> Column:
            key_range = shiftright(dimension.key, _RUN_BITS)
            return pmod(key_range, lit(self.member_partitions(dimension)))

        recency_fields = dict.fromkeys(self.reports_dated_by(dimension), StringType())
        schema = build_schema(dimension.schema, **recency_fields)
        return self.partitioned_table(
            f"dim_{dimension.name}", schema, "key_block", key_block
        )

    def _date_block(self) -> Column:
        block_size = _get_or_init_setting(
            self.facts, "labels_per_partition", self.layout.labels_per_partition
        )
        return coalesce(expr(f"{DATE.key} DIV {block_size}"), lit(-1))


def _delivery_order() -> Column:
    return coalesce(col("batch_no").cast("bigint"), lit(_NO_DELIVERY))


def _get_or_init_setting(table: VersionedTable, setting: str, default: int) -> int:
    marker = Marker(table.folder, setting)
    if marker.value is None:
        marker.record(default)
    return marker.value


def import_dimension(star: Star, dimension: Dimension, members: DataFrame) -> None:
    """Import an externally built dimension, preserving its surrogate keys."""
    null_recency_columns = dict.fromkeys(
        star.reports_dated_by(dimension), lit(None).cast("string")
    )
    star.dimensions[dimension].replace(
        with_derived_attributes(members, dimension).withColumns(null_recency_columns)
    )


def import_star(star: Star, dimensions: Dimensions, facts: DataFrame) -> None:
    """Import an externally built star schema, preserving its surrogate keys.

    The facts may contain orphaned keys. These are reserved so that a new dimension member is never
    joined to unrelated facts.
    """

    def reserve_keys() -> None:
        max_keys = facts.agg(*map(F.max, FACT_KEYS)).first()
        for dimension, key in zip(DIMENSIONS, max_keys, strict=True):
            if key is not None:
                star.reserved_keys(dimension).record(key)

    def import_facts() -> None:
        conformed_facts = star.complete(facts)
        star.facts.replace(
            conformed_facts, gather=star.facts.needs_gathering(conformed_facts)
        )

    dimension_jobs = [
        partial(import_dimension, star, *item) for item in dimensions.items()
    ]
    run_concurrently(star.spark, [import_facts, reserve_keys, *dimension_jobs])


@discarding_steps()
def refresh_dimension(star: Star, dimension: Dimension, sales: DataFrame) -> None:
    """Upsert members from `sales`, preserving existing keys and members absent from the input.

    Only partitions with a new or changed member are written, and none if nothing changed.
    """
    table = star.dimensions[dimension]
    is_new = col(dimension.key).isNull()
    stored = table.read()
    incoming = get_latest_members(sales, dimension)
    changes = materialize(
        get_changed_members(
            stored, incoming, dimension, star.reports_dated_by(dimension)
        )
    )
    partition_counts = dict(
        coalesce_if_small(changes).groupBy(table.partition_of()).count().collect()
    )
    num_new = partition_counts.pop(None, 0)
    affected_partitions = set(partition_counts)
    upserts = changes.filter(~is_new)
    if num_new:
        first_key = get_next_key(stored, dimension, star.reserved_keys(dimension).value)
        upserts = upserts.unionByName(
            with_new_keys(changes.filter(is_new), dimension, first_key)
        )
        num_partitions = star.member_partitions(dimension)
        key_ranges = range(
            first_key >> _RUN_BITS, ((first_key + num_new - 1) >> _RUN_BITS) + 1
        )
        affected_partitions |= {
            key_range % num_partitions for key_range in key_ranges[:num_partitions]
        }
    if affected_partitions or not table.version:
        unchanged = table.read(affected_partitions)
        if partition_counts:
            unchanged = unchanged.join(changes, dimension.key, "left_anti")
        table.replace_partitions(affected_partitions, unchanged.unionByName(upserts))
        log.info(
            "Stored %d new and %d changed rows in %s",
            num_new,
            sum(partition_counts.values()),
            table.name,
        )


def refresh_dimensions(star: Star, sales: DataFrame) -> None:
    """Refresh all four dimensions. Each scans only the columns of `sales` that it needs."""
    map_concurrently(
        star.spark, partial(refresh_dimension, star, sales=sales), DIMENSIONS
    )


@discarding_steps()
def refresh_facts(star: Star, silver: DataFrame) -> None:
    """Upsert silver rows, replacing the stored facts that have the same four natural keys.

    Facts corrected by a numbered delivery are newer than silver and are preserved.
    """
    is_corrected = col("batch_no").isNotNull()
    facts = star.as_facts(silver.drop("batch_no"))
    source_ids = silver.select(*SALE_IDS)
    if star.facts.version and not fits_broadcast(source_ids):
        date_ids = materialize(source_ids.select(DATE.id).distinct())
        date_keys = with_dimension_keys(date_ids, {DATE: star.dimensions[DATE].read()})
        partitions = star.facts.partitions_of(date_keys)
        upsert_in_bulk(
            star.facts, facts, FACT_KEYS, partitions, source_ids, spared=is_corrected
        )
    else:
        upsert(star.facts, facts, FACT_KEYS, spared=is_corrected)
    log.info("Stored %s", star.facts.name)


def refresh_star(
    star: Star, silver: DataFrame, *, load_no: int | None = None, strict: bool = False
) -> None:
    """Merge silver rows into the star schema, dimensions first so that fact key lookups succeed.

    Every step is idempotent, so an interrupted run can be completed by rerunning it. If loads have
    an increasing `load_no`, the retry also skips tables that the load has already updated. With
    `strict`, duplicates on the four natural keys raise an error before anything is written.
    """

    def run_if_pending(table: VersionedTable, step: Callable[[], None]) -> None:
        progress = LoadProgress(table.folder)
        if load_no is None:
            step()
        elif progress.pending([load_no]):
            step()
            progress.record(load_no)

    def refresh_dimension_if_pending(dimension: Dimension) -> None:
        run_if_pending(
            star.dimensions[dimension],
            partial(refresh_dimension, star, dimension, silver),
        )

    if strict:
        require_unique(silver, SALE_IDS)
    map_concurrently(star.spark, refresh_dimension_if_pending, DIMENSIONS)
    run_if_pending(star.facts, partial(refresh_facts, star, silver))
