"""Watermark-based incremental extraction from the source to bronze."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.lake.layers import Layer
from starmart.model import LABEL, SALES_FIELDS
from starmart.operators.ordering import get_max_value
from starmart.sources.database import Database

log = logging.getLogger(__name__)


def get_watermark(watermark_df: DataFrame) -> str | None:
    """Return the highest date label extracted so far, or None if the control table has none."""
    return get_max_value(watermark_df, "last_load")


def is_above_watermark(watermark: str | None) -> Column:
    """Match rows with a date label above the watermark, or any non-null label if it is None."""
    return col(LABEL).isNotNull() if watermark is None else col(LABEL) > watermark


class Source(Protocol):
    """Interface for a sales source that supports incremental extraction."""

    def highest_label(self, above: str | None) -> str | None:
        """Return the maximum date label, or None if no label is greater than `above`."""

    def rows_between(self, above: str | None, up_to: str) -> DataFrame:
        """Return the rows with a date label in the range (`above`, `up_to`]."""


@dataclass(frozen=True)
class TableSource:
    """A sales source scanned by Spark. The bounds are literals to allow predicate pushdown."""

    sales: DataFrame

    def highest_label(self, above: str | None) -> str | None:
        return self.sales.filter(is_above_watermark(above)).agg(F.max(LABEL)).first()[0]

    def rows_between(self, above: str | None, up_to: str) -> DataFrame:
        return self.sales.filter(is_above_watermark(above) & (col(LABEL) <= up_to))


@dataclass(frozen=True)
class DatabaseSource:
    """A relational sales source. The upper-bound query and range filter run in the database."""

    database: Database
    table: str

    def append(self, sales: DataFrame) -> None:
        """Insert sales, creating the table if it is missing."""
        self.database.append(sales, self.table, SALES_FIELDS)

    def highest_label(self, above: str | None) -> str | None:
        max_label = self.database.greatest(self.table, LABEL)
        return (
            max_label
            if above is None or (max_label is not None and max_label > above)
            else None
        )

    def rows_between(self, above: str | None, up_to: str) -> DataFrame:
        in_range = self.database.range_condition(LABEL, above, up_to)
        return self.database.read(self.table, SALES_FIELDS, LABEL, in_range)


class WatermarkStore(Protocol):
    """Storage for the extract watermark: a `VersionedTable` or a `DatabaseWatermarkStore`."""

    @property
    def version(self) -> int:
        """The last committed extract number. The next extract uses `version + 1`."""

    def read(self) -> DataFrame:
        """Return the `last_load` rows, whose maximum is the watermark."""

    def replace(self, df: DataFrame) -> None:
        """Store a new watermark."""


@dataclass(frozen=True)
class DatabaseWatermarkStore:
    """Stores the watermark for extracts to `bronze` in a control table of the source database."""

    database: Database
    table: str
    bronze: Layer

    @property
    def version(self) -> int:
        """The last committed extract number.

        All rows of an uncommitted extract are above the watermark, so checking one is enough.
        """
        last_extract_no = max(self.bronze.extracts(), default=0)
        row = self.bronze.read([last_extract_no]).select(LABEL).first()
        watermark = self._label()
        is_committed = (
            row is not None and watermark is not None and row[LABEL] <= watermark
        )
        return last_extract_no if is_committed else max(last_extract_no - 1, 0)

    def read(self) -> DataFrame:
        return _create_watermark_df(self.database.spark, self._label())

    def replace(self, df: DataFrame) -> None:
        self.database.set_everywhere(self.table, "last_load", get_watermark(df))

    def _label(self) -> str | None:
        return self.database.greatest(self.table, "last_load")


def extract(
    source: Source, watermark_store: WatermarkStore, bronze: Layer
) -> int | None:
    """Copy rows above the watermark to bronze, then advance it to the highest date label copied.

    Returns the extract number, or None if there were no new rows and nothing was written.

    The upper bound is fixed before the copy, so higher labels that arrive during it are left for
    the next run. The extract number is derived from the starting watermark version: if a run fails
    before committing its watermark, the retry gets the same number and overwrites its rows.
    Late-arriving rows with a label at or below the watermark are handled by `backfill`.
    """
    extract_no = watermark_store.version + 1
    lower_bound = get_watermark(watermark_store.read())
    upper_bound = source.highest_label(above=lower_bound)
    if upper_bound is None:
        log.info("No rows above the mark %r", lower_bound)
        return None
    bronze.write_extract(extract_no, source.rows_between(lower_bound, upper_bound))
    watermark_store.replace(_create_watermark_df(bronze.spark, upper_bound))
    log.info(
        "Extract %d copied the labels above %r up to %r",
        extract_no,
        lower_bound,
        upper_bound,
    )
    return extract_no


def list_committed_extracts(
    watermark_store: WatermarkStore, bronze: Layer
) -> list[int]:
    """List the bronze extracts with a committed watermark, which no retry will overwrite."""
    last_committed = watermark_store.version
    return [
        extract_no for extract_no in bronze.extracts() if extract_no <= last_committed
    ]


def _create_watermark_df(spark: SparkSession, watermark: str | None) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(
        lit(watermark).cast("string").alias("last_load")
    )
