"""The bronze and silver layers: plain Parquet folders that any Spark job can read by path."""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from pyspark.sql.types import LongType, StructType

from starmart.functions.dates import LABEL_BLOCKS, label_block
from starmart.lake.markers import Marker
from starmart.lake.paths import Location, StoragePath
from starmart.lake.tables import empty_frame, list_partition_numbers
from starmart.model import build_schema
from starmart.session import (
    SPLIT_BYTES,
    get_max_open_files,
    use_small_splits,
    use_concurrent_writers,
)
from starmart.sizing import estimate_size_bytes

EXTRACT = "extract_no"
BLOCK = "label_block"

_SORTED_ROWS_PER_TASK = 250_000
# Size estimates come from compressed files, where a row is much smaller than in a sort buffer.
_MIN_BYTES_PER_ROW = 1
# With at most 200 partitions, Spark shuffles without buffering rows. It then splits large ones.
_WRITE_SHUFFLE_PARTITIONS = 128

Block = tuple[int, int]


def is_in_blocks(blocks: Collection[Block]) -> Column:
    """Build a partition-pruning filter for the given (extract, block) pairs."""
    block_keys = [extract * LABEL_BLOCKS + block for extract, block in blocks]
    return (col(EXTRACT) * LABEL_BLOCKS + col(BLOCK)).isin(block_keys)


class Layer:
    """Sales stored as Snappy Parquet, partitioned as `extract_no=N/label_block=M`.

    Partitioning by extract lets a run write, retry and propagate its own rows without touching
    older ones. Label blocks let a backfill rewrite a few labels of a very large extract. Streaming
    micro-batches are numbered -1, -2 and so on, so they never collide with an extract.
    """

    def __init__(self, spark: SparkSession, path: Location, schema: StructType):
        self.spark = spark
        self.folder = StoragePath(spark, path)
        self.schema = schema
        self._swaps = self.folder / "_swaps"
        self._decided_swap = Marker(self.folder, "decided_swap")
        self._finished_swap = Marker(self.folder, "finished_swap")

    def extracts(self) -> list[int]:
        """List the extract numbers that have a folder, in ascending order."""
        return [number for number in self._numbers() if number >= 0]

    def micro_batches(self) -> list[int]:
        """List the (negative) micro-batch numbers, earliest first."""
        return [number for number in reversed(self._numbers()) if number < 0]

    def blocks(self) -> list[Block]:
        """List the (extract, block) pair of every partition folder."""
        return _list_blocks(self.folder)

    def read(self, extracts: Collection[int] | None = None) -> DataFrame:
        """Read the given extracts or micro-batches (default: all)."""
        return self.read_with_partitions(extracts).drop(EXTRACT, BLOCK)

    def read_with_partitions(
        self, extracts: Collection[int] | None = None
    ) -> DataFrame:
        """Like `read`, but include both partition columns. Files in other extracts are not listed.

        An interrupted swap is read as if it had completed.
        """
        df = self._scan(self.folder, extracts)
        if pending_swap := self._open_swap():
            unchanged_df = df.filter(~is_in_blocks(_list_blocks(pending_swap / "new")))
            return unchanged_df.unionByName(self._scan(pending_swap / "new", extracts))
        return df

    def write_extract(self, extract_number: int, df: DataFrame) -> None:
        """Write one extract, overwriting any output from an earlier attempt."""
        self.finish_swap()
        with use_small_splits(df.sparkSession):
            self._write(df, self.folder / f"{EXTRACT}={extract_number}", [BLOCK])

    def write_micro_batch(self, name: str, df: DataFrame) -> None:
        """Write a micro-batch under the next free number, unless `name` is already committed."""
        self.finish_swap()
        batch_marker = Marker(self.folder, f"micro_batches/{name}")
        commit_file_name = f"_{name}"
        if (
            batch_marker.value
            and (
                self.folder / f"{EXTRACT}={-batch_marker.value}" / commit_file_name
            ).exists()
        ):
            return
        staging_folder = self.folder / f"_arriving-{uuid.uuid4().hex}"
        self._write(df, staging_folder, [BLOCK])
        (staging_folder / commit_file_name).touch()
        batch_number = min(self.micro_batches(), default=0) - 1
        batch_marker.record(-batch_number)
        staging_folder.move_to(self.folder / f"{EXTRACT}={batch_number}")

    def replace_blocks(self, df: DataFrame, emptied: Collection[Block] = ()) -> None:
        """Overwrite the blocks present in `df`, which must include `extract_no`.

        Blocks in `emptied` are cleared even if `df` has no rows for them. All new folders are
        staged before any is swapped in, and the old ones are retained in the swap folder.
        """
        self.finish_swap()
        swap_number = len(self._swaps.child_names()) + 1
        staging_folder = self._swaps / f"{swap_number:06d}/new"
        with use_small_splits(df.sparkSession):
            self._write(df, staging_folder, [EXTRACT, BLOCK])
        for block in emptied:
            _block_path(staging_folder, block).make_folder()
        self._decided_swap.record(swap_number)
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete a swap that stopped halfway. A writer does so before it reads the layer."""
        if pending_swap := self._open_swap():
            for block in _list_blocks(pending_swap / "new"):
                staged_path = _block_path(pending_swap / "new", block)
                current_path = _block_path(self.folder, block)
                if current_path.exists():
                    current_path.move_to(_block_path(pending_swap / "old", block))
                if staged_path.child_names():
                    staged_path.move_to(current_path)
            self._finished_swap.record(int(pending_swap.name))

    def superseded_folders(self) -> list[str]:
        """List folders with no current data, for a retention job to remove."""
        last_finished = self._finished_swap.value or 0
        return [
            str(self._swaps / f"{number:06d}/old")
            for number in range(1, last_finished + 1)
        ]

    def _open_swap(self) -> StoragePath | None:
        last_committed = self._decided_swap.value
        is_pending = (
            last_committed is not None and last_committed != self._finished_swap.value
        )
        return self._swaps / f"{last_committed:06d}" if is_pending else None

    def _numbers(self) -> list[int]:
        pending_swap = self._open_swap()
        roots = [self.folder, pending_swap / "new"] if pending_swap else [self.folder]
        return sorted(
            {
                number
                for root in roots
                for number in list_partition_numbers(root, EXTRACT)
            }
        )

    def _scan(self, root: StoragePath, extracts: Collection[int] | None) -> DataFrame:
        schema = build_schema(self.schema, **{EXTRACT: LongType(), BLOCK: LongType()})
        existing = set(list_partition_numbers(root, EXTRACT))
        extract_numbers = sorted(
            existing if extracts is None else existing.intersection(extracts)
        )
        if not extract_numbers:
            return empty_frame(self.spark, schema)
        base_path = str(root)
        folders = [f"{base_path}/{EXTRACT}={number}" for number in extract_numbers]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
        )

    def _write(
        self, df: DataFrame, folder: StoragePath, partition_columns: list[str]
    ) -> None:
        output_df = df.withColumn(BLOCK, label_block()).select(
            *self.schema.names, *partition_columns
        )
        if _needs_repartition(output_df, partition_columns):
            output_df = output_df.hint(
                "rebalance", _WRITE_SHUFFLE_PARTITIONS, *partition_columns
            )
        writer = output_df.write.option("partitionOverwriteMode", "static").partitionBy(
            partition_columns
        )
        # Each open file buffers a row group in memory, and downstream reads cannot split one.
        writer = writer.option("parquet.block.size", SPLIT_BYTES)
        with use_concurrent_writers(df.sparkSession):
            writer.parquet(str(folder), mode="overwrite", compression="snappy")


def _needs_repartition(df: DataFrame, partition_columns: list[str]) -> bool:
    """Check whether a large write task would hit the open-file limit and fall back to sorting.

    Small input splits do not prevent this, since row groups and JDBC partitions are not splittable.
    """
    if estimate_size_bytes(df) <= _SORTED_ROWS_PER_TASK * _MIN_BYTES_PER_ROW:
        return False
    file_stats_df = df.groupBy(
        spark_partition_id().alias("task"), *partition_columns
    ).count()
    task_stats_df = file_stats_df.groupBy("task").agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )
    sorting_tasks_df = task_stats_df.filter(
        col("files") >= get_max_open_files(df.sparkSession)
    )
    return not sorting_tasks_df.filter(col("rows") > _SORTED_ROWS_PER_TASK).isEmpty()


def _list_blocks(root: StoragePath) -> list[Block]:
    return [
        (extract, block)
        for extract in list_partition_numbers(root, EXTRACT)
        for block in list_partition_numbers(root / f"{EXTRACT}={extract}", BLOCK)
    ]


def _block_path(root: StoragePath, block: Block) -> StoragePath:
    return root / f"{EXTRACT}={block[0]}/{BLOCK}={block[1]}"
