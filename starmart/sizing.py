"""Size estimates from query plan statistics, obtained without running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

_SMALL_FILE_BYTES = 4 * 2**20
_MAX_SMALL_FILES = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, in bytes.

    The estimate is based on file sizes. It is far too high for joins and aggregations, so
    materialize those first.
    """
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame, times: int = 1) -> bool:
    """Whether `rows` are known to be within so many `spark.sql.autoBroadcastJoinThreshold`s."""
    return (
        estimate_size_bytes(rows)
        <= times * rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce broadcast-sized input to one partition, so grouping or sorting needs no shuffle."""
    return rows.coalesce(1) if fits_broadcast(rows) else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def is_fragmented(df: DataFrame) -> bool:
    """Check whether `df` scans too many small files for its size."""
    expected_file_count = estimate_size_bytes(df) // _SMALL_FILE_BYTES
    return len(df._jdf.inputFiles()) > expected_file_count + _MAX_SMALL_FILES
