"""Backfill the calendar history mart from past snapshots."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.operators.history import calendar_history
from launchboard.storage.tables import DatePartitionedTable


def backfill_calendar(
    mart: DatePartitionedTable,
    snapshots_df: DataFrame,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Rebuild the given dates (default: all) in one job and return the full mart.

    Each date partition is overwritten, so rerunning after an interruption creates no duplicates.
    """
    if dates is not None:
        snapshots_df = snapshots_df.filter(F.col("snapshot_date").isin(list(dates)))
    mart.replace_dates(calendar_history(snapshots_df))
    return mart.read()
