"""Queries that run the daily job on the landed API pages, for the latest date or for all dates."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard.jobs import JobFailed
from launchboard.jobs.catch_up import catch_up
from launchboard.jobs.daily import DailyJob
from launchboard.plans import inputs
from launchboard.schemas import CALENDAR_CSV
from launchboard.sinks.calendar_csv import read_calendar
from launchboard.sources.tables import read_table
from launchboard.storage.tables import create_empty_df
from launchboard.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def daily_release_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job and return the published calendar, or no rows if nothing was published."""
    job = _build_daily_job(inputs.create_seeded_warehouse(spark, data_dir), data_dir)
    try:
        return read_calendar(spark, job.run().reports.calendar_path)
    except JobFailed as exc:
        logger.warning("Nothing was published for %s: %s", job.as_of, exc)
        return create_empty_df(spark, CALENDAR_CSV)


def scheduled_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three of the job's six tasks, resume from persisted state, and return the task log."""
    job = _build_daily_job(inputs.create_seeded_warehouse(spark, data_dir), data_dir)
    try:
        job.resume(until="intermediate")
        _build_daily_job(Warehouse(spark, job.warehouse.root), data_dir).resume()
    except JobFailed as exc:
        logger.warning("The tasks of %s stopped: %s", job.as_of, exc)
    return job.task_log()


def catch_up_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and publish every landed date, and return each run with its date's outcome."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    responses = read_table(spark, data_dir, "api_pages")
    return catch_up(warehouse, responses, f"{warehouse.root}/reports").summary()


def _build_daily_job(warehouse: Warehouse, data_dir: str) -> DailyJob:
    responses = read_table(warehouse.spark, data_dir, "api_pages")
    as_of = responses.agg(F.max("snapshot_date")).first()[0] or date.today()
    return DailyJob(warehouse, as_of, responses, f"{warehouse.root}/reports")
