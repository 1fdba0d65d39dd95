"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from launchboard.storage.files import staging_folder, make_unique_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder. The setting is optional only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        path = tempfile.mkdtemp(prefix="launchboard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return make_unique_path(get_shared_folder(spark), prefix)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back.

    This gives Spark accurate size statistics for join planning, so it can broadcast a small result
    without first shuffling the other side.
    """
    path = make_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the shared folder for the duration of the ``with`` block.

    Unlike a checkpoint, this allows column pruning in downstream reads.
    """
    with staging_folder(spark, get_shared_folder(spark)) as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
