"""Date expressions for comparing release dates with a snapshot date."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName, as_column

HORIZON_DAYS = 365
SEGMENTS = ("recent", "upcoming")
RELEASE_BUCKETS = ("upcoming", "recent", "tba")


@dataclass(frozen=True)
class DayRange:
    """A named, inclusive range of day offsets from the snapshot date."""

    name: str
    first: int
    last: int

    @property
    def is_past(self) -> bool:
        return self.last <= 0

    def holds(self, day_offset: ColumnOrName = "days_from_snapshot") -> Column:
        """Check whether a day offset is in the range. Undated titles match no range."""
        return as_column(day_offset).between(self.first, self.last)


def snapshot_window(
    as_of: ColumnOrName = "snapshot_date", horizon_days: int = HORIZON_DAYS
) -> dict[str, Column]:
    """Return the bounds of a snapshot's release window, offset in days, not calendar years."""
    return {
        "window_start_date": F.date_sub(as_of, horizon_days),
        "window_end_date": F.date_add(as_of, horizon_days),
    }


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return exact signed seconds between two TIMESTAMP_NTZ values, in any session time zone."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def release_bucket(
    released: ColumnOrName = "released", as_of: ColumnOrName = "snapshot_date"
) -> Column:
    """Classify a release as ``tba`` if undated, ``upcoming`` if after ``as_of``, or ``recent``."""
    released = as_column(released)
    return (
        F.when(released.isNull(), "tba")
        .when(released > as_column(as_of), "upcoming")
        .otherwise("recent")
    )


def is_upcoming() -> Column:
    """Check whether the release date is after the snapshot date; null if undated."""
    return F.col("released") > F.col("snapshot_date")


def date_change_type(old_date: ColumnOrName, new_date: ColumnOrName) -> Column:
    """Classify a release date change as delayed, advanced, dated or undated; null if unchanged."""
    old_date = as_column(old_date)
    new_date = as_column(new_date)
    return (
        F.when(new_date > old_date, "delayed")
        .when(new_date < old_date, "advanced")
        .when(old_date.isNull() & new_date.isNotNull(), "dated")
        .when(old_date.isNotNull() & new_date.isNull(), "undated")
    )
