"""Warehouse tables shared by all jobs, under a single root folder."""

from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.session import allow_duplicate_json_keys
from launchboard.storage.merging import (
    DEFAULT_BUCKETS,
    HashBucketedTable,
    TimeBucketedTable,
)
from launchboard.storage.tables import DatePartitionedTable, FullRefreshTable


class Warehouse:
    """Raw tables and marts. Each table is created on its first write.

    ``buckets`` is the bucket count for new tables keyed by title; about one per GB works well.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = allow_duplicate_json_keys(spark)
        self.root = root
        self.buckets = buckets

        raw_path = f"{root}/raw"
        self.history = DatePartitionedTable(
            spark, raw_path, "game_snapshots", schemas.GAME_SNAPSHOTS
        )
        self.ledger = TimeBucketedTable(
            spark,
            raw_path,
            "ingestion_runs",
            schemas.STORED_LEDGER,
            time="snapshot_date",
            days=1,
            moving_key="run_id",
        )
        self.fetch_attempts = TimeBucketedTable(
            spark,
            raw_path,
            "fetch_attempts",
            schemas.FETCH_ATTEMPTS,
            time="snapshot_date",
            days=1,
        )
        self.catalog = HashBucketedTable(
            spark, raw_path, "title_catalog", schemas.STORED_CATALOG, "game_id", buckets
        )

        marts_path = f"{root}/marts"
        self._keep_marts_in(marts_path)
        self.title_versions = FullRefreshTable(
            spark, marts_path, "title_versions", schemas.TITLE_VERSIONS
        )
        self.calendar_history = DatePartitionedTable(
            spark, marts_path, "calendar_history", schemas.CALENDAR_HISTORY
        )

    def as_of(self, as_of_date: date) -> "Warehouse":
        """Return the warehouse with marts as of a date. The latest date uses the current marts."""
        if as_of_date >= max(self.history.dates(), default=as_of_date):
            return self
        historical = copy(self)
        historical._keep_marts_in(f"{self.root}/marts/as_of/{as_of_date}")
        return historical

    def runs(self) -> DataFrame:
        """Return the current state of every run in the ledger."""
        return self.ledger.read().select(*schemas.INGESTION_RUNS.names)

    def import_history(self, snapshots_df: DataFrame) -> None:
        """Bootstrap the history table from externally stored snapshots."""
        self.history.create(snapshots_df)

    def import_ledger(self, runs_df: DataFrame) -> None:
        """Bootstrap the ledger table from an external ledger."""
        self.ledger.create(runs_df.withColumn("event_id", F.lit(None)))

    def import_catalog(self, catalog_df: DataFrame) -> None:
        """Bootstrap the catalog table from a full export of the service's titles."""
        self.catalog.create(
            catalog_df.withColumns({"update_id": F.lit(None), "action": F.lit("kept")})
        )

    def _keep_marts_in(self, path: str) -> None:
        self.calendar = FullRefreshTable(
            self.spark, path, "release_calendar", schemas.RELEASE_CALENDAR
        )
        self.top_titles = FullRefreshTable(
            self.spark, path, "top_titles", schemas.TOP_TITLES
        )
