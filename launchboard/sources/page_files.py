"""Reader for recorded API pages stored as ``<snapshot date>/<run id>/<segment>_page_<n>.json``.

Spark's file sources skip zero-byte files, which would make a corrupt page look like the end of its
pagination chain, and they hold the full file listing on the driver. Instead, executors list the
date and run directories and read pages by number through PyArrow file systems. The contents of a
run directory are never listed.
"""

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard.functions.dates import SEGMENTS
from launchboard.functions.text import parse_strict_date
from launchboard.operators.pages import HTTP_OK, PAGE_KEY
from launchboard.storage.files import resolve_arrow_path

_PAGES_PER_CHUNK = 64


def read_page_files(
    spark: SparkSession, root: str, as_of: date | None = None
) -> DataFrame:
    """Read the page files under ``root`` as landed responses, optionally for one snapshot date.

    Run IDs may be percent-encoded in directory names. Entries outside the layout are ignored.
    """
    file_system, root_df = _open_folder(spark, root)
    dates = _list_entries(root_df, file_system).withColumn(
        "snapshot_date", parse_strict_date("name")
    )
    date_filter = (
        F.isnotnull("snapshot_date")
        if as_of is None
        else F.col("snapshot_date") == as_of
    )
    runs = _list_entries(_repartition_entries(dates.where(date_filter)), file_system)
    return _read_runs(runs.withColumn("run_id", _percent_decode("name")), file_system)


def read_run_folder(
    spark: SparkSession, folder: str, as_of: date, run_id: str
) -> DataFrame:
    """Read the page files in a single directory as the landed responses of one run."""
    file_system, folder_df = _open_folder(spark, folder)
    run = folder_df.withColumns(
        {"snapshot_date": F.lit(as_of), "run_id": F.lit(run_id)}
    )
    return _read_runs(run, file_system)


def _open_folder(spark: SparkSession, location: str) -> tuple[fs.FileSystem, DataFrame]:
    file_system, path = resolve_arrow_path(spark, location)
    if file_system.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"There is no folder of page files at {location}.")
    single_row = spark.range(1, numPartitions=1)
    return file_system, single_row.select(
        F.lit(path).alias("path"), F.lit(False).alias("is_file")
    )


def _list_entries(folders: DataFrame, file_system: fs.FileSystem) -> DataFrame:
    """Expand each directory into one row per entry, with ``path``, ``name`` and ``is_file``."""

    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            listings = [
                file_system.get_file_info(fs.FileSelector(path))
                for path in batch["path"]
            ]
            entries = [entry for listing in listings for entry in listing]
            if entries:
                parents = batch.loc[
                    batch.index.repeat([len(listing) for listing in listings])
                ]
                yield parents.assign(
                    path=[entry.path for entry in entries],
                    is_file=[entry.is_file for entry in entries],
                )

    folders = folders.where(~F.col("is_file")).drop("name")
    entries = folders.mapInPandas(list_folders, folders.schema)
    return entries.withColumn("name", F.substring_index("path", "/", -1))


def _read_runs(runs: DataFrame, file_system: fs.FileSystem) -> DataFrame:
    """Read each chain up to its first missing page. Some pages after the gap may be included."""

    def is_file(path: str) -> bool:
        return file_system.get_file_info(path).is_file

    @F.pandas_udf("int")
    def find_missing_page(prefixes: pd.Series) -> pd.Series:
        def exponential_search(prefix: str) -> int:
            page = 1
            while is_file(f"{prefix}{page}.json"):
                page *= 2
            return page

        return prefixes.map(exponential_search)

    @F.pandas_udf("binary")
    def read_files(paths: pd.Series) -> pd.Series:
        def read_file(path: str) -> bytes | None:
            if not is_file(path):
                return None
            with file_system.open_input_stream(path) as stream:
                return stream.read()

        return paths.map(read_file)

    first_page = F.col("first_page")
    missing_page = F.col("gap")
    chunks = (
        _repartition_entries(runs.where(~F.col("is_file")))
        .withColumn("segment", F.explode(F.lit(list(SEGMENTS))))
        .withColumn("path", F.format_string("%s/%s_page_", "path", "segment"))
        .withColumn("gap", find_missing_page.asNondeterministic()("path"))
        .withColumn(
            "first_page",
            F.explode(F.sequence(F.lit(1), missing_page, F.lit(_PAGES_PER_CHUNK))),
        )
        .where(first_page < missing_page)
    )
    page_numbers = F.sequence(
        first_page, F.least(first_page + _PAGES_PER_CHUNK, missing_page) - 1
    )
    file_path = F.format_string("%s%d.json", "path", "page_number")
    return (
        _repartition_entries(chunks, "first_page")
        .withColumn("page_number", F.explode(page_numbers))
        .withColumn("content", read_files.asNondeterministic()(file_path))
        .where(F.isnotnull("content"))
        .select(
            *PAGE_KEY,
            F.lit(1).alias("attempt"),
            F.lit(HTTP_OK).alias("http_status"),
            F.try_validate_utf8("content").alias("body"),
        )
    )


def _repartition_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition entries across all cores, since each row is small but expensive to process."""
    return entries.repartition(
        entries.sparkSession.sparkContext.defaultParallelism, "path", *extra_keys
    )


def _percent_decode(column: str) -> Column:
    # Escape plus signs first, or URL decoding would turn them into spaces.
    return F.coalesce(
        F.try_url_decode(F.replace(column, F.lit("+"), F.lit("%2B"))), column
    )
