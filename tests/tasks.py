"""Collect per-task row counts and peak memory for a block of code from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    rows_made: int
    rows_shuffled: int
    rows_written: int
    peak_memory: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated with the block's Spark task metrics when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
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
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as event_log:
        events = map(json.loads, event_log)
        tasks += [
            _parse_task_event(event) for event in events if event.get("Task Metrics")
        ]


def _parse_task_event(event: dict) -> Task:
    metrics = event["Task Metrics"]
    accumulables = event["Task Info"]["Accumulables"]
    return Task(
        sum(
            int(acc["Update"])
            for acc in accumulables
            if acc["Name"] == "number of output rows"
        ),
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Peak Execution Memory"],
    )
