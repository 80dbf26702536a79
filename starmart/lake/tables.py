"""Parquet tables whose updates can be safely interrupted and retried.

Plain Parquet has no MERGE, and overwriting a folder while reading it loses data. Each update is
therefore written to a new folder, and the catalog entry is then pointed at it. The folders are
the source of truth: a stale or empty catalog is synced on the next read.
Each table supports one writer at a time.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import StructType

from starmart.lake.catalog import CatalogEntry
from starmart.lake.paths import Location, StoragePath
from starmart.session import OPEN_FILES_PER_TASK, use_concurrent_writers
from starmart.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    coalesce_if_small,
    is_fragmented,
)

_FILES_PER_TASK = 8
_MAX_CONCURRENT_JOBS = 4
_COMPLETE = "_COMPLETE"
_PARTIAL = "-partial"
_VERSION_FOLDER = re.compile(rf"v(\d+)({_PARTIAL})?")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_folders(
    spark: SparkSession, schema: StructType, *folders: Location
) -> DataFrame:
    """Read Parquet folders with an explicit schema. Return an empty DataFrame if given none."""
    if not folders:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*map(str, folders))


def list_partition_numbers(folder: StoragePath, column: str) -> list[int]:
    """List the integer values of the `column=value` subfolders, in ascending order."""
    split_names = (name.partition("=") for name in folder.child_names())
    return sorted(int(value) for key, _, value in split_names if key == column)


class AppendTable:
    """A table that appends one subfolder (a part) per load. Only committed parts are visible."""

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        name: str | None = None,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema
        self.name = name

    def append(self, df: DataFrame, part: str | None = None) -> None:
        """Append `df`. Rewriting a named part supersedes it, which makes retries idempotent.

        Columns outside the table schema are also stored and can be read with `read_files`.
        """
        casts = {
            field.name: col(field.name).cast(field.dataType) for field in self.schema
        }
        write_numbers = [
            _parse_write_number(name)
            for name in self.folder.child_names()
            if name != _COMPLETE
        ]
        folder = (
            self.folder
            / f"{max(write_numbers, default=0) + 1:09d}-{part or uuid.uuid4().hex}"
        )
        df.withColumns(casts).write.parquet(str(folder))
        self.commit(folder)

    def commit(self, folder: StoragePath) -> None:
        """Mark a written part as complete, making it visible to readers."""
        (self.folder / _COMPLETE / folder.name).touch()
        self.register()

    def parts(self) -> list[str]:
        """List the names of the committed parts."""
        return list(_get_latest_folder_per_part(self._complete_folders()))

    def read(self) -> DataFrame:
        """Read all rows, through the catalog if the table has a name."""
        if self.name is None:
            return self.read_files()
        self.register()
        return self.spark.table(self.name)

    def read_files(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows directly from storage using `schema` (default: the table schema)."""
        base_path = str(self.folder)
        names = _get_latest_folder_per_part(self._complete_folders()).values()
        return read_folders(
            self.spark,
            schema or self.schema,
            *[f"{base_path}/{name}" for name in names],
        )

    def register(self) -> None:
        """Create the catalog entry if it is missing and add any unregistered parts."""
        if self.name is None:
            return
        entry = CatalogEntry(self.spark, self.name, self.schema, self.folder)
        committed = self._complete_folders()
        version = max(map(_parse_write_number, committed), default=0)
        if entry.version != version:
            self.folder.make_folder()
            current = set(_get_latest_folder_per_part(committed).values())
            unregistered = [
                name
                for name in current
                if _parse_write_number(name) > (entry.version or 0)
            ]
            superseded = [
                0,
                *(
                    _parse_write_number(name)
                    for name in committed
                    if name not in current
                ),
            ]
            predicate = f"write_no <= {version} AND write_no NOT IN ({_format_number_list(superseded)})"
            new_partitions = {
                (_parse_write_number(name),): self.folder / name
                for name in unregistered
            }
            entry.show_partitions(version, ["write_no"], new_partitions, predicate)

    def superseded_folders(self) -> list[str]:
        """List folders with no current data, for a retention job to remove."""
        current = set(_get_latest_folder_per_part(self._complete_folders()).values())
        latest = max(current, default="")
        names = self.folder.child_names()
        return [
            str(self.folder / name)
            for name in names
            if name < latest and name not in current
        ]

    def _complete_folders(self) -> list[str]:
        return (self.folder / _COMPLETE).child_names()


class VersionedTable:
    """A table that is overwritten by writing a new snapshot: `v000001`, `v000002` and so on."""

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        name: str | None = None,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema
        self.name = name
        self._registered_version: int | None = None

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        return next((version for version, _ in self._complete_versions()), 0)

    def read(self) -> DataFrame:
        """Read the latest version (empty if none), through the catalog if the table has a name."""
        latest_folder = next((folder for _, folder in self._complete_versions()), None)
        if latest_folder is None:
            return empty_frame(self.spark, self.schema)
        if self.name is None:
            return read_folders(self.spark, self.schema, latest_folder)
        self.register()
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        output_df = self._typed(df)
        # Adding rows to the existing data accumulates files, so compact once it is fragmented.
        if self.version and is_fragmented(self.read()):
            output_df = output_df.hint("rebalance")
        self.commit(self._write(output_df.write))

    def commit(self, folder: StoragePath) -> None:
        """Mark a written version as complete. Until then, readers see the previous version."""
        (folder / _COMPLETE).touch()
        self.register()

    def register(self) -> None:
        """Create the catalog entry if it is missing and update it to the latest version."""
        version = self.version
        if self.name is None or version == self._registered_version:
            return
        entry = CatalogEntry(self.spark, self.name, self.schema, self.folder)
        if entry.version == version:
            self.spark.catalog.refreshTable(self.name)
        else:
            self._point_entry_at(entry, version)
        self._registered_version = version

    def superseded_folders(self) -> list[str]:
        """List folders with no current data, for a retention job to remove."""
        current_version = self.version
        return [
            str(folder)
            for version, folder in self._versions()
            if version < current_version
        ]

    def _versions(self) -> Iterator[tuple[int, StoragePath]]:
        """Yield every (version, folder) pair, committed or not, newest first."""
        matches = filter(
            None, map(_VERSION_FOLDER.fullmatch, self.folder.child_names())
        )
        for version, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            yield version, self.folder / name

    def _complete_versions(self) -> Iterator[tuple[int, StoragePath]]:
        """Yield committed versions, newest first, ending with the latest full snapshot."""
        for version, folder in self._versions():
            if (folder / _COMPLETE).exists():
                yield version, folder
                if not folder.name.endswith(_PARTIAL):
                    return

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _write(self, writer: DataFrameWriter, suffix: str = "") -> StoragePath:
        max_version = next((version for version, _ in self._versions()), 0)
        folder = self.folder / f"v{max_version + 1:06d}{suffix}"
        writer.parquet(str(folder))
        return folder

    def _point_entry_at(self, entry: CatalogEntry, version: int) -> None:
        location = self.folder / f"v{version:06d}"
        if not version:
            location.make_folder()
        entry.show_folder(version, location)


class PartitionedTable(VersionedTable):
    """A versioned table whose updates rewrite only the affected partitions.

    `partition_of()` computes each row's non-null integer partition value, exposed in the catalog
    as `partition_column`. Each partition is read from the latest version that contains it, and
    the catalog entry is a view over just those folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: StructType,
        name: str,
        partition_column: str,
        partition_of: Callable[[], Column],
    ):
        super().__init__(spark, path, schema, name)
        self.partition_column = partition_column
        self.partition_of = partition_of
        self._known_homes: tuple[int, dict[int, tuple[int, str]]] = 0, {}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        df = super().read()
        if partitions is not None and self.version:
            df = df.filter(col(self.partition_column).isin(*partitions))
        return df.drop(self.partition_column)

    def partitions(self) -> list[int]:
        """List the partitions that have a folder."""
        return sorted(self._homes())

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted distinct partition values of the rows in `df`."""
        partitions_df = coalesce_if_small(df).select(self.partition_of()).distinct()
        return sorted(partition for (partition,) in partitions_df.collect())

    def needs_gathering(self, scan_df: DataFrame) -> bool:
        """Check whether a scan is too small, or spans too many partitions, to write unshuffled."""
        return (
            fits_broadcast(scan_df)
            or len(self.partitions_of(scan_df)) >= OPEN_FILES_PER_TASK
        )

    def replace(self, df: DataFrame, gather: bool = True) -> None:
        with use_concurrent_writers(df.sparkSession):
            folder = self._write(self._writer(df, gather))
        self.commit(folder)

    def replace_partitions(
        self,
        partitions: Collection[int],
        df: DataFrame,
        incoming_df: DataFrame | None = None,
    ) -> None:
        """Overwrite only the given partitions with `df`, whose rows must all belong to them.

        `incoming_df` is a scan of the new rows. If it is large, spans few partitions and is at
        least the size of their existing data, the shuffle is skipped. A later merge compacts any
        small files.
        """
        existing_df = self._scan(partitions)
        should_rebalance = len(partitions) > _FILES_PER_TASK or is_fragmented(
            existing_df
        )
        if (
            should_rebalance
            and incoming_df is not None
            and len(partitions) < OPEN_FILES_PER_TASK
        ):
            should_rebalance = fits_broadcast(incoming_df) or estimate_size_bytes(
                incoming_df
            ) < estimate_size_bytes(existing_df)
        with use_concurrent_writers(df.sparkSession):
            folder = self._write(self._writer(df, should_rebalance), _PARTIAL)
        for empty_partition in set(partitions).difference(
            list_partition_numbers(folder, self.partition_column)
        ):
            (folder / f"{self.partition_column}={empty_partition}").make_folder()
        self.commit(folder)

    def superseded_folders(self) -> list[str]:
        current_version = self.version
        active_paths = {path for _, path in self._homes().values()}
        older_folders = [
            folder for version, folder in self._versions() if version < current_version
        ]
        return [
            path
            for folder in older_folders
            for path in self._paths_in(folder).values()
            if path not in active_paths
        ]

    def _writer(self, df: DataFrame, gather: bool) -> DataFrameWriter:
        """Build a partitioned writer. If `gather` is set, rebalance first to reduce the file count.

        Each partition is salted into a few buckets, and Spark splits any that are still large.
        """
        output_df = self._typed(df).withColumn(
            self.partition_column, self.partition_of()
        )
        if gather:
            salted_df = output_df.withColumn(
                "_lane", spark_partition_id() % _MAX_CONCURRENT_JOBS
            )
            output_df = salted_df.hint(
                "rebalance", self.partition_column, "_lane"
            ).drop("_lane")
        return output_df.write.partitionBy(self.partition_column)

    def _scan(self, partitions: Collection[int]) -> DataFrame:
        paths = [
            path
            for partition, (_, path) in self._homes().items()
            if partition in partitions
        ]
        return read_folders(self.spark, self.schema, *paths)

    def _paths_in(self, version: StoragePath) -> dict[int, str]:
        prefix = f"{version}/{self.partition_column}="
        return {
            partition: f"{prefix}{partition}"
            for partition in list_partition_numbers(version, self.partition_column)
        }

    def _homes(self) -> dict[int, tuple[int, str]]:
        """Map each partition to its current (version, path).

        Committed versions are immutable, so only those added since the last call are listed.
        """
        cached_version, cached_locations = self._known_homes
        latest_version, locations = 0, {}
        for version, folder in self._complete_versions():
            latest_version = max(latest_version, version)
            if version == cached_version:
                locations = cached_locations | locations
                break
            locations = {
                partition: (version, path)
                for partition, path in self._paths_in(folder).items()
            } | locations
        self._known_homes = latest_version, locations
        return locations

    def _point_entry_at(self, entry: CatalogEntry, version: int) -> None:
        new_partitions = {}
        partitions_by_version = defaultdict(list)
        for partition, (partition_version, path) in self._homes().items():
            partitions_by_version[partition_version].append(partition)
            if partition_version > (entry.version or 0):
                new_partitions[partition_version, partition] = path
        predicate = " OR ".join(
            f"version_no = {partition_version} AND {self.partition_column} IN ({_format_number_list(partitions)})"
            for partition_version, partitions in partitions_by_version.items()
        )
        partition_columns = ["version_no", self.partition_column]
        entry.show_partitions(
            version, partition_columns, new_partitions, predicate or "false"
        )


def _parse_write_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _get_latest_folder_per_part(sorted_folder_names: list[str]) -> dict[str, str]:
    return {name.partition("-")[2]: name for name in sorted_folder_names}


def _format_number_list(numbers: Collection[int]) -> str:
    return ", ".join(map(str, numbers))
