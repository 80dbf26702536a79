"""Spark task metrics for a block of code, collected from a dedicated event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class ExecutionMetrics:
    """Aggregated task metrics. `task_memory` is the peak execution memory of any task, in bytes."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0
    written_rows: int = 0
    writing_tasks: int = 0
    writer_memory: int = 0
    # Unlike `writer_memory`, this includes the fallback sort when a task hits its open file limit.
    writer_heap: int = 0

    def add(self, task):
        peak_memory = task["Peak Execution Memory"]
        self.shuffled_rows += task["Shuffle Write Metrics"]["Shuffle Records Written"]
        self.shuffled_bytes += task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.task_memory = max(self.task_memory, peak_memory)
        if task["Output Metrics"]["Records Written"]:
            self.written_rows += task["Output Metrics"]["Records Written"]
            self.writing_tasks += 1
            self.writer_memory = max(self.writer_memory, peak_memory)
            self.writer_heap = max(
                self.writer_heap, task["Peak On Heap Execution Memory"]
            )


@contextmanager
def measured(spark):
    """Yield an `ExecutionMetrics` that is populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    assert tasks, "The block ran no task"
    for task in tasks:
        metrics.add(task)
