"""Streaming job entry points. Each runs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.plans import inputs
from launchboard.schemas import MEASURE_COLUMNS
from launchboard.sources.tables import read_table, stream_table
from launchboard.streaming.edits import ReleaseDateStream, TrendingStream
from launchboard.streaming.job import StreamJob
from launchboard.streaming.monitoring import (
    FetchHealthStream,
    LedgerStream,
    StalledRunStream,
)
from launchboard.streaming.snapshots import CalendarStream, SnapshotIngestStream


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API pages incrementally, producing the same snapshots as the batch load."""
    lineage_columns = ("snapshot_date", "game_id", "run_id", "segment", "page_number")
    snapshots = _run_stream_job(
        SnapshotIngestStream(inputs.create_empty_warehouse(spark)), data_dir
    )
    return snapshots.select(
        *lineage_columns, "slug", "name", "released", "tba", *MEASURE_COLUMNS
    )


def stream_calendar_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest calendar row for each title as snapshot rows arrive."""
    titles = _run_stream_job(
        CalendarStream(inputs.create_empty_warehouse(spark)), data_dir
    )
    return titles.select(
        "game_id",
        "snapshot_date",
        "is_current",
        "game_name",
        "released",
        "release_bucket",
        "days_from_snapshot",
        "primary_platform",
        "genre_names",
        "rating",
        "added",
    )


def stream_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply status events to a copy of the run ledger and report runs by date and status."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.import_ledger(read_table(spark, data_dir, "ingestion_runs"))
    return _run_stream_job(LedgerStream(warehouse), data_dir)


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load attempts that run longer than 30 minutes or never report completion."""
    return _run_stream_job(
        StalledRunStream(inputs.create_empty_warehouse(spark)), data_dir
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor API requests, retries and errors in ten-minute windows."""
    return _run_stream_job(
        FetchHealthStream(inputs.create_empty_warehouse(spark)), data_dir
    )


def stream_release_date_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report release date changes in event-time order, including late-arriving updates."""
    return _run_stream_job(
        ReleaseDateStream(inputs.create_empty_warehouse(spark)), data_dir
    )


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten titles by growth in user interest per seven-day sliding window."""
    return _run_stream_job(
        TrendingStream(inputs.create_empty_warehouse(spark)), data_dir
    )


def _run_stream_job(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(stream_table(job.spark, data_dir, job.input_table))
