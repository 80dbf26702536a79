"""Small-file compaction for lake layers."""

import math
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.lake.layers import BLOCK, EXTRACT, Block, Layer, is_in_blocks
from starmart.lake.markers import Marker
from starmart.operators.merge import union_all
from starmart.session import overriding

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    layer: Layer,
    target_bytes: int = TARGET_FILE_BYTES,
    extracts: Collection[int] | None = None,
) -> int:
    """Compact small files in `extracts` (default: all) and return the number of files replaced.

    Each label block is rewritten as files of about `target_bytes` under the latest selected
    extract. Folders whose average file size is at least half the target are skipped. Nothing is
    rewritten unless an extract was added since the last compaction.
    """
    layer.finish_swap()
    extract_numbers = layer.extracts() if extracts is None else extracts
    compaction_marker = Marker(layer.folder, "compacted")
    if not extract_numbers or compaction_marker.value == max(extract_numbers):
        return 0

    candidates_by_block = defaultdict(list)
    for folder in _get_folder_sizes(layer, extract_numbers):
        if folder.bytes < folder.files * target_bytes / 2:
            candidates_by_block[folder[BLOCK]].append(folder)
    block_dfs, selected_folders = [], []
    df = layer.read_with_partitions(extract_numbers)
    for folders in candidates_by_block.values():
        target_file_count = math.ceil(
            sum(folder.bytes for folder in folders) / target_bytes
        )
        if sum(folder.files for folder in folders) > target_file_count:
            block_dfs.append(
                _resize_partitions(
                    df.filter(is_in_blocks(_get_folder_blocks(folders))),
                    target_file_count,
                )
            )
            selected_folders += folders

    if selected_folders:
        compacted_df = union_all(block_dfs).withColumn(
            EXTRACT, lit(max(extract_numbers))
        )
        # Spark would otherwise run a union of single-partition DataFrames as one task.
        with overriding(layer.spark, "spark.sql.unionOutputPartitioning", "false"):
            layer.replace_blocks(
                compacted_df, emptied=_get_folder_blocks(selected_folders)
            )
    compaction_marker.record(max(extract_numbers))
    return sum(folder.files for folder in selected_folders)


def _resize_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    """Coalesce to `num_partitions`, shuffling only if there are too few input partitions."""
    can_coalesce = num_partitions == 1 or df.rdd.getNumPartitions() >= num_partitions
    return (
        df.coalesce(num_partitions) if can_coalesce else df.repartition(num_partitions)
    )


def _get_folder_blocks(folders: list[Row]) -> list[Block]:
    return [(folder[EXTRACT], folder[BLOCK]) for folder in folders]


def _get_folder_sizes(layer: Layer, extracts: Collection[int]) -> list[Row]:
    """Return each folder's file count (`files`) and size (`bytes`) without opening any files."""
    files_df = layer.spark.read.format("binaryFile").load(str(layer.folder))
    if EXTRACT not in files_df.columns:
        return []
    aggregations = [count("*").alias("files"), F.sum("length").alias("bytes")]
    requested_extracts = set(extracts)
    folders = files_df.groupBy(EXTRACT, BLOCK).agg(*aggregations).collect()
    return [folder for folder in folders if folder[EXTRACT] in requested_extracts]
