"""Shared input readers and warehouse setup for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.operators import models
from launchboard.session import run_concurrently
from launchboard.sources.tables import read_table
from launchboard.storage.scratch import make_scratch_path
from launchboard.storage.warehouse import Warehouse


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full snapshot history."""
    return read_table(spark, data_dir, "game_snapshots")


def read_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the latest snapshot."""
    return models.get_latest_snapshot(snapshots(spark, data_dir))


def read_current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot as the base games model."""
    return models.base_games(read_current_snapshot(spark, data_dir))


def read_current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the latest snapshot and add release timing columns."""
    return models.build_titles_with_timing(read_current_snapshot(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, make_scratch_path(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with copies of the snapshot history and the run ledger."""
    warehouse = create_empty_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.import_history(snapshots(spark, data_dir)),
        lambda: warehouse.import_ledger(read_table(spark, data_dir, "ingestion_runs")),
    )
    return warehouse
