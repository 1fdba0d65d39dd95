"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from launchboard.schemas import INPUT_TABLES
from launchboard.session import allow_duplicate_json_keys
from launchboard.storage.files import exists
from launchboard.storage.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``data_dir`` may also be a warehouse root, which supplies the snapshot history and run ledger.
    """
    path = f"{data_dir}/{table}.parquet"
    if not exists(spark, path) and exists(spark, f"{data_dir}/raw"):
        if table == "game_snapshots":
            return Warehouse(spark, data_dir).history.read()
        if table == "ingestion_runs":
            return Warehouse(spark, data_dir).runs()
    return (
        allow_duplicate_json_keys(spark).read.schema(INPUT_TABLES[table]).parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    if not exists(spark, f"{data_dir}/{table}.parquet"):
        raise FileNotFoundError(f"There is no table {table} in {data_dir}.")
    reader = allow_duplicate_json_keys(spark).readStream.schema(INPUT_TABLES[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single file path, but accepts a glob that matches it.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    return reader.parquet(f"{escaped_dir}/{{{table}.parquet}}")
