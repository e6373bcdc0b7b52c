"""Collect per-task read and memory metrics from a Spark event log."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    shuffled_rows: int
    memory_bytes: int


def task_of(metrics: dict) -> Task:
    shuffled_rows = metrics["Shuffle Read Metrics"]["Total Records Read"]
    return Task(shuffled_rows, metrics["Peak Execution Memory"])


def input_rows(metrics: dict) -> int:
    return metrics["Input Metrics"]["Records Read"]


@contextmanager
def logged_tasks(spark, folder: Path, measure: Callable = task_of) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each task run in the block.

    The event log is written to `folder`, which must not already exist.
    """
    folder.mkdir()
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            tasks.append(measure(metrics))
