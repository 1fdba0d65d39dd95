"""Helpers for temporarily overriding the shared SparkSession's configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Mimic a cluster: keep small shuffles spread over several tasks and disable auto-broadcast joins.
MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
