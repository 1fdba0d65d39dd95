"""Sorted CSV export of the release calendar.

An export is a directory of part files written in parallel. Each file has a header, and reading
the files in name order gives the global sort order.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard.functions.dates import RELEASE_BUCKETS
from launchboard.functions.measures import nan_as_null
from launchboard.operators.ordering import number_rows_in_blocks
from launchboard.schemas import CALENDAR_CSV
from launchboard.storage.scratch import checkpointed

# RFC 4180 quoting. By default Spark would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport:
    """Output path and data row count of a CSV export."""

    path: str
    rows: int


def calendar_order() -> list[Column]:
    """Return sort keys: bucket (upcoming, recent, unannounced), date, rating desc, name and ID."""
    return [
        F.array_position(
            F.lit(list(RELEASE_BUCKETS)), F.col("release_bucket")
        ).asc_nulls_last(),
        F.asc_nulls_last("released"),
        nan_as_null("rating").desc_nulls_last(),
        F.asc_nulls_last("game_name"),
        F.asc("game_id"),
    ]


def export_calendar(calendar: DataFrame, reports_dir: str, as_of: date) -> CsvExport:
    """Write the calendar to a date-stamped path, overwriting any existing export for that date."""
    path = f"{reports_dir}/release_calendar_{as_of}.csv"
    sorted_calendar = calendar.select(*CALENDAR_CSV.names).orderBy(*calendar_order())
    sorted_calendar.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(
        path
    )
    return CsvExport(path, calendar.count())


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read an export. CSV cannot distinguish empty strings from nulls, so both are read as null."""
    reader = spark.read.schema(CALENDAR_CSV).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def read_numbered_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and add a ``row_no`` that runs across the part files in name order."""
    # In multiLine mode each file is read by a single task, so its rows get consecutive IDs.
    rows = read_calendar(spark, path).withColumns(
        {
            "file": F.col("_metadata.file_name"),
            "serial": F.monotonically_increasing_id(),
        }
    )
    numbered = number_rows_in_blocks(checkpointed(rows), [], "file", "serial")
    return numbered.select(F.col("position").alias("row_no"), *CALENDAR_CSV.names)
