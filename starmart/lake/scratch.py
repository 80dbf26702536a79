"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results stored there survive executor loss. Each scratch folder gets a unique random name, and
only folders created by this module are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.lake.paths import StoragePath


class ScratchFolder(StoragePath):
    """A new temporary folder on shared storage, deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark, f"{_shared_folder(spark)}/starmart-{purpose}-{uuid.uuid4().hex}"
        )
        self._made = self._path
        self.make_folder()
        self._files.deleteOnExit(self._made)

    def discard(self) -> None:
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)


_job_scratch_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "steps_of_job", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to a scratch folder as Parquet and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate
    size statistics.
    """
    folder = ScratchFolder(df.sparkSession, "step")
    scratch_folders = _job_scratch_folders.get()
    if scratch_folders is not None:
        scratch_folders.append(folder)
    df.write.parquet(str(folder), mode="append", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete the folders that `materialize` wrote in this block or decorated job.

    Intended for jobs that write their own output. DataFrames built inside must not be used later.
    """
    scratch_folders: list[ScratchFolder] = []
    token = _job_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _job_scratch_folders.reset(token)
        for folder in scratch_folders:
            folder.discard()


@contextmanager
def keeping_last_step() -> Iterator[None]:
    """Like `discarding_steps`, but keep the last materialized result for the enclosing scope."""
    outer_folders = _job_scratch_folders.get()
    with discarding_steps():
        yield
        result_folder = _job_scratch_folders.get().pop()
    if outer_folders is not None:
        outer_folders.append(result_folder)
