"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], R]]) -> list[R]:
    """Run a few jobs concurrently, one thread each, and return their results in input order.

    Waits for all jobs to finish before raising the first failure. The jobs inherit the caller's
    job group and tags, so cancelling by group or tag cancels them too.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to a few items concurrently, one thread each."""
    return run_concurrently(spark, [partial(func, item) for item in items])
