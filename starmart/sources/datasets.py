"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructType

from starmart.model import (
    DELIVERY_SCHEMA,
    DIMENSIONS,
    FACT_KEYS,
    WATERMARK_SCHEMA,
    MEASURES,
    SALES_SCHEMA,
    Dimension,
    build_schema,
)

CSV_LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
STORED_FACT_SCHEMA = build_schema(**dict.fromkeys((*MEASURES, *FACT_KEYS), LongType()))

_PAGE = 1000


@dataclass(frozen=True)
class Dataset:
    """A snapshot of a warehouse's inputs. Explicit schemas avoid schema inference jobs."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @property
    def sales(self) -> DataFrame:
        """The source table: one row per reported sale, with no primary key."""
        return self._read("sales_data", SALES_SCHEMA)

    @property
    def deliveries(self) -> DataFrame:
        """Incremental sales batches that reach the source later, identified by `batch_no`."""
        return self._read("sales_increments", DELIVERY_SCHEMA)

    @property
    def all_sales(self) -> DataFrame:
        """The source table with all incremental batches appended."""
        return self.sales.unionByName(self.deliveries.drop("batch_no"))

    def delivery(self, batch_no: int) -> DataFrame:
        """Return the rows of one incremental batch."""
        return self.deliveries.filter(col("batch_no") == batch_no)

    def batch_numbers(self) -> Iterator[int]:
        """Yield the distinct batch numbers in ascending order, using keyset pagination."""
        remaining_df = batch_numbers_df = self.deliveries.select("batch_no").distinct()
        while True:
            page = [
                batch_no for (batch_no,) in remaining_df.orderBy("batch_no").take(_PAGE)
            ]
            yield from page
            if len(page) < _PAGE:
                return
            remaining_df = batch_numbers_df.filter(col("batch_no") > page[-1])

    @property
    def csv_lines(self) -> DataFrame:
        """The raw lines of incoming CSV files, with their line numbers."""
        return self._read("sales_csv_lines", CSV_LINES_SCHEMA)

    @property
    def marks(self) -> DataFrame:
        """The watermark control table for the extract."""
        return self._read("water_mark", WATERMARK_SCHEMA)

    @property
    def facts(self) -> DataFrame:
        """The fact table written by previous runs, without derived measures."""
        return self._read("stored_fact_sales", STORED_FACT_SCHEMA)

    def members(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table written by previous runs, without derived attributes."""
        stored_fields = [
            field for field in dimension.schema if field.name not in dimension.derived
        ]
        return self._read(f"stored_dim_{dimension.name}", StructType(stored_fields))

    @property
    def dimensions(self) -> dict[Dimension, DataFrame]:
        """All four stored dimension tables."""
        return {dimension: self.members(dimension) for dimension in DIMENSIONS}

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
