"""Spark session settings tuned for these jobs. The library also works with any other session."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

OPEN_FILES_PER_TASK = 32
SPLIT_BYTES = 32 * 2**20
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_SETTINGS = {
    # Sales arrive roughly in label order, so a task writes to few partitions and can skip the sort.
    _MAX_WRITERS_CONF: str(OPEN_FILES_PER_TASK),
    # A streaming report keeps one state row per branch and year, too many for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_overrides_lock = threading.Lock()


def start_session(app_name: str = "starmart") -> SparkSession:
    """Start a session with the Spark UI disabled. `spark-submit` settings take precedence."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. With concurrent overrides, the last to exit restores it."""
    with _overrides_lock:
        ref_count, original_value = _overrides.get(
            (spark, key), (0, spark.conf.get(key))
        )
        spark.conf.set(key, value)
        _overrides[spark, key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop((spark, key))
            if ref_count > 1:
                _overrides[spark, key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)


def get_max_open_files(spark: SparkSession) -> int:
    """Return the session's open file limit per write task, or `OPEN_FILES_PER_TASK` if unset."""
    return int(spark.conf.get(_MAX_WRITERS_CONF)) or OPEN_FILES_PER_TASK


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let partitioned writes keep one file open per output partition instead of sorting first.

    A task that exceeds the open file limit falls back to sorting its remaining rows. A limit
    already configured on the session is preserved.
    """
    return overriding(spark, _MAX_WRITERS_CONF, str(get_max_open_files(spark)))


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap input splits at `SPLIT_BYTES`, or at the session's limit if that is lower.

    A partitioned write task may buffer all its rows, in open files or in a sort. With small
    splits, larger inputs increase the number of tasks rather than the memory per task.
    """
    max_split_bytes = min(spark._jconf.filesMaxPartitionBytes(), SPLIT_BYTES)
    return overriding(spark, "spark.sql.files.maxPartitionBytes", str(max_split_bytes))
