"""SparkSession configuration and helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON text compresses so well that even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each job runs dozens of queries. These three settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_MAX_OPEN_FILES = 16


def build_session(
    app_name: str = "launchboard", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return allow_duplicate_json_keys(builder.getOrCreate())


def allow_duplicate_json_keys(spark: SparkSession) -> SparkSession:
    """Keep the last value of a duplicate JSON key instead of rejecting the document as malformed.

    This is the only setting that affects results, so the table readers apply it to every session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def enable_concurrent_writers(spark: SparkSession) -> int:
    """Enable concurrent output file writers, unless the session already configures them.

    Returns the number of open files at which a task falls back to sorting rows by partition.
    The setting is never reset, since that could break a write already planned by another thread.
    """
    if spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(MAX_OPEN_FILES_SETTING, DEFAULT_MAX_OPEN_FILES)
    return int(spark.conf.get(MAX_OPEN_FILES_SETTING))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads to improve cluster utilization.

    Returns results in input order. Exceptions propagate only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
