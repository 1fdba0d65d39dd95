"""Directory operations and small text file I/O using Spark's Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """The path as Spark understands it: without a scheme, it lies on ``fs.defaultFS``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path for use on executors."""
    scheme, _, rest = qualify_path(spark, path).partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a UTF-8 file via a temp file, so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    file_system, temp_path = _resolve_hadoop_path(
        spark, make_unique_path(folder, f".{name}")
    )
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode("utf-8"))
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, hadoop.Path(path), options)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents, if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be renamed to {target}.")


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``, named ``<prefix>-<uuid>``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, deleted on success and kept on failure."""
    folder = make_unique_path(parent, "staging")
    yield folder
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
