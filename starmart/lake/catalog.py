"""Register Parquet folders in the Spark catalog and profile catalog tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from starmart.lake.paths import Location, StoragePath

_FOLDER_PROPERTY = "starmart.folder"
_VERSION_PROPERTY = "starmart.version"


def sql_string_literal(value: object) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_schema(spark: SparkSession, name: str, folder: StoragePath) -> None:
    """Create a schema if it does not exist."""
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_string_literal(folder)}"
        )


class CatalogEntry:
    """The catalog table or view that exposes the data stored under `folder`.

    A single statement switches versions, so readers never see a mix of two versions.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, folder: StoragePath
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.folder = folder
        self.version = self._version_of(name)

    def show_folder(self, version: int, location: Location) -> None:
        """Create or update the entry as an external table at `location`."""
        location_clause = f"LOCATION {sql_string_literal(location)}"
        if self.version is None:
            self._create_table(self.name, location_clause, version)
        else:
            self.spark.sql(f"ALTER TABLE {self.name} SET {location_clause}")
            self.spark.sql(f"ALTER TABLE {self.name} SET {self._properties(version)}")

    def show_partitions(
        self,
        version: int,
        partition_columns: Sequence[str],
        new_partitions: Mapping[tuple[int, ...], Location],
        predicate: str,
    ) -> None:
        """Create or update the entry as a view of the partitions matching the SQL `predicate`.

        `new_partitions` are first added to a backing table and only become visible once the view
        is updated. The view exposes all `partition_columns` except the first.
        """
        backing_table = f"{self.name}_partitions"
        if self._version_of(backing_table) is None:
            partition_ddl = ", ".join(
                f"{column} BIGINT" for column in partition_columns
            )
            self._create_table(
                backing_table,
                f"PARTITIONED BY ({partition_ddl}) LOCATION {sql_string_literal(self.folder)}",
            )
        if new_partitions:
            partition_specs = [
                f"PARTITION ({', '.join(map('{} = {}'.format, partition_columns, values))}) "
                f"LOCATION {sql_string_literal(location)}"
                for values, location in new_partitions.items()
            ]
            self.spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

        select_list = ", ".join(
            f"`{name}`" for name in (*self.schema.names, *partition_columns[1:])
        )
        query = f"SELECT {select_list} FROM {backing_table} WHERE {predicate}"
        if self.version is None:
            self.spark.sql(
                f"CREATE VIEW {self.name} {self._properties(version)} AS {query}"
            )
        else:
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
            self.spark.sql(f"ALTER VIEW {self.name} SET {self._properties(version)}")

    def _version_of(self, name: str) -> int | None:
        """Return the entry's version, or None if missing. Raise if it is not for this folder."""
        if not self.spark.catalog.tableExists(name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get(_FOLDER_PROPERTY) != str(self.folder):
            raise ValueError(
                f"The table {name} exists, but it is not stored in {self.folder}"
            )
        return int(properties[_VERSION_PROPERTY])

    def _create_table(self, name: str, clauses: str, version: int = 0) -> None:
        columns = self.schema.toDDL()
        properties = self._properties(version)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {clauses} {properties}"
        )

    def _properties(self, version: int) -> str:
        folder = sql_string_literal(self.folder)
        return f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {folder}, '{_VERSION_PROPERTY}' = {version})"


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per table column with its position, type, row count and non-null count."""
    table_df = spark.table(name)
    column_stats = [
        struct(
            lit(name.rpartition(".")[2]).alias("table_name"),
            lit(column.lower()).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(column).alias("filled_count"),
        )
        for position, (column, data_type) in enumerate(table_df.dtypes, start=1)
    ]
    return table_df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
