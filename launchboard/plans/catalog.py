"""Queries on the full title catalog and its updates."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard.jobs import LoadRejected
from launchboard.jobs.ingest import ingest_catalog
from launchboard.operators import catalog
from launchboard.plans import inputs
from launchboard.schemas import MEASURE_COLUMNS, WINDOW_COLUMNS
from launchboard.sources.tables import read_table

DEFAULT_AS_OF = date(2024, 3, 4)

logger = logging.getLogger(__name__)


def catalog_segments(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Select the recent and upcoming segments for a date directly from the catalog."""
    segments = catalog.assign_segments(
        read_table(spark, data_dir, "title_catalog"), as_of
    )
    return segments.select(
        *WINDOW_COLUMNS, "segment", "game_id", "name", "released", "days_from_snapshot"
    )


def catalog_segment_cap(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the first three pages of each segment, matching the API's pagination."""
    segments = catalog.assign_segments(
        read_table(spark, data_dir, "title_catalog"), as_of
    )
    return catalog.paginate(segments).select(
        "segment", "place", "page_number", "game_id", "name", "released"
    )


def catalog_snapshot_load(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load a date's full snapshot from the catalog instead of the API, and read it back."""
    warehouse = inputs.create_empty_warehouse(spark)
    titles = read_table(spark, data_dir, "title_catalog")
    try:
        ingest_catalog(warehouse, titles, as_of, run_id=f"catalog-{as_of}")
    except LoadRejected as exc:
        logger.warning("Nothing was loaded for %s: %s", as_of, exc)
    return warehouse.history.read()


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into a copy of the catalog, and return each title with its merge action."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.import_catalog(read_table(spark, data_dir, "title_catalog"))
    warehouse.catalog.merge(
        read_table(spark, data_dir, "title_updates"), catalog.apply_updates
    )
    return warehouse.catalog.read().select(
        "game_id",
        "action",
        "update_id",
        "slug",
        "name",
        "released",
        "tba",
        "updated",
        *MEASURE_COLUMNS,
        F.zeroifnull(F.array_size("platforms")).alias("platform_entries"),
    )


def snapshot_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot rows that were already stale at the start of their snapshot date."""
    updates = read_table(spark, data_dir, "title_updates")
    return catalog.find_stale_rows(inputs.snapshots(spark, data_dir), updates)
