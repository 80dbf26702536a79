"""Storage locations and catalog names for the layers of a warehouse."""

import uuid
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.lake.catalog import create_schema
from starmart.lake.layers import Layer
from starmart.lake.paths import Location, StoragePath
from starmart.lake.scratch import ScratchFolder
from starmart.lake.tables import AppendTable, VersionedTable
from starmart.model import FACT_SCHEMA, WATERMARK_SCHEMA, SALES_SCHEMA, SILVER_SCHEMA
from starmart.plans.gold import BULK_LAYOUT, PartitionLayout, Star
from starmart.plans.load import LEDGER_SCHEMA, REJECTED_SCHEMA

Table = TypeVar("Table", AppendTable, VersionedTable)


class Warehouse:
    """A stateless handle to the tables under `path`. All state is persisted in storage.

    `prefix` is prepended to the source, silver and gold schema names so that multiple warehouses
    can share a catalog. `fact_schema` may add columns to the fact table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        prefix: str = "",
        fact_schema: StructType = FACT_SCHEMA,
        layout: PartitionLayout = PartitionLayout(),
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.prefix = prefix

        self.source = self.table(AppendTable, "source", "sales_data", SALES_SCHEMA)
        self.mark = self.table(VersionedTable, "source", "water_mark", WATERMARK_SCHEMA)
        self.rejected_lines = self.table(
            AppendTable, "source", "rejected_lines", REJECTED_SCHEMA
        )
        self.loaded_files = self.table(
            AppendTable, "source", "loaded_files", LEDGER_SCHEMA
        )

        self.bronze = Layer(spark, self.folder / "bronze/sales", SALES_SCHEMA)
        self.silver = Layer(spark, self.folder / "silver/sales", SILVER_SCHEMA)
        self.star = Star(
            spark, self.folder / "gold", f"{prefix}gold", fact_schema, layout
        )

    def table(
        self, table_cls: type[Table], layer: str, name: str, schema: StructType
    ) -> Table:
        """Return a `table_cls` instance for a table in the source, silver or gold schema."""
        return table_cls(
            self.spark,
            self.folder / layer / name,
            schema,
            f"{self.prefix}{layer}.{name}",
        )

    def reopened(self) -> "Warehouse":
        """Return a new handle to this warehouse from storage alone, as after a restart."""
        star = self.star
        return Warehouse(
            self.spark, self.folder, self.prefix, star.facts.schema, star.layout
        )

    def create_schemas(self) -> None:
        """Create the source, silver and gold schemas if they do not exist."""
        for layer in ("source", "silver", "gold"):
            create_schema(self.spark, f"{self.prefix}{layer}", self.folder / layer)

    def set_up(self) -> None:
        """Create the schemas and the typed sales and watermark tables if they do not exist.

        Also registers the other tables written by earlier runs, in case the catalog is new.
        """
        self.create_schemas()
        ingestion_tables = (self.rejected_lines, self.loaded_files)
        star = self.star
        gold = (
            *star.dimensions.values(),
            star.facts,
            star.fact_history,
            star.waiting_corrections,
        )
        existing_tables = [table for table in ingestion_tables if table.folder.exists()]
        existing_tables += [table for table in gold if table.version]
        for table in (self.source, self.mark, *existing_tables):
            table.register()


def create_scratch_warehouse(
    spark: SparkSession, fact_schema: StructType = FACT_SCHEMA
) -> Warehouse:
    """Create an empty warehouse with unique schema names in shared scratch space.

    Uses the bulk layout because trial runs load a full snapshot at once.
    """
    prefix = f"trial_{uuid.uuid4().hex[:12]}_"
    scratch_dir = ScratchFolder(spark, "warehouse")
    warehouse = Warehouse(spark, scratch_dir, prefix, fact_schema, BULK_LAYOUT)
    warehouse.create_schemas()
    return warehouse
