"""Models that transform raw snapshot rows into the release calendar.

A snapshot has one row per title with its tag lists embedded, so every model here is a narrow
transformation with no shuffle. Each row is evaluated as of its own snapshot date, so the same
models work on a single snapshot or the full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions import with_pushdown_barrier
from launchboard.functions.dates import days_between, release_bucket
from launchboard.functions.tags import (
    GENRES,
    TAG_LIST_COLUMNS,
    PLATFORMS,
    STORES,
    TagList,
    age_rating,
    join_names,
    primary_platform,
)
from launchboard.functions.text import (
    empty_as_null,
    parse_strict_date,
    parse_strict_integer,
    parse_strict_timestamp,
)
from launchboard.schemas import MEASURE_COLUMNS, WINDOW_COLUMNS

TITLE_PAGE_PREFIX = "https://catalog.example/games/"
TITLE_KEY = ("snapshot_date", "game_id")


def latest_date_subquery(snapshots: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery that Spark can push down to a scan."""
    return snapshots.agg(F.max("snapshot_date")).scalar()


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows for the latest snapshot date, regardless of load time or run status."""
    return snapshots.filter(F.col("snapshot_date") == latest_date_subquery(snapshots))


def base_games(snapshot: DataFrame, page_prefix: str = TITLE_PAGE_PREFIX) -> DataFrame:
    """Standardize column names and types, fill defaults, and add the source URL and age rating."""
    return snapshot.select(
        *WINDOW_COLUMNS,
        "run_id",
        "segment",
        "page_number",
        "game_id",
        "slug",
        F.col("name").alias("game_name"),
        F.concat(F.lit(page_prefix), "slug").alias("source_url"),
        "released",
        F.coalesce("tba", F.lit(False)).alias("is_tba"),
        parse_strict_timestamp("updated_at").alias("updated_at"),
        *MEASURE_COLUMNS,
        *(F.coalesce(name, F.lit("[]")).alias(name) for name in TAG_LIST_COLUMNS),
        "esrb_rating_json",
        empty_as_null(age_rating()["name"]).alias("esrb_rating_name"),
        "background_image_url",
    )


def base_runs(runs: DataFrame) -> DataFrame:
    """Select the ledger's public columns for every load attempt."""
    return runs.select(*schemas.INGESTION_RUNS.names)


def platform_bridge(titles: DataFrame) -> DataFrame:
    """Explode each title's platform list into one row per named entry, with its release date."""
    released_at = parse_strict_date("element.released_at").alias("platform_released_at")
    return _build_bridge(titles, PLATFORMS, released_at)


def genre_bridge(titles: DataFrame) -> DataFrame:
    """Explode each title's genre list into one row per named entry."""
    return _build_bridge(titles, GENRES)


def store_bridge(titles: DataFrame) -> DataFrame:
    """Explode each title's storefront list into one row per named entry."""
    return _build_bridge(titles, STORES)


def with_release_timing(titles: DataFrame) -> DataFrame:
    """Add the release month, bucket and day offset from the release date, ignoring the TBA flag."""
    return titles.withColumns(
        {
            "release_month": F.trunc("released", "month"),
            "release_bucket": release_bucket(),
            "days_from_snapshot": days_between("snapshot_date", "released"),
        }
    )


def with_platforms_and_genres(titles: DataFrame) -> DataFrame:
    """Add the primary platform and the sorted platform and genre names."""
    return (
        titles.withColumn("platforms", PLATFORMS.names())
        .withColumns(
            {
                "primary_platform": primary_platform("platforms"),
                "platform_names": join_names("platforms"),
                "genre_names": join_names(GENRES.names()),
            }
        )
        .drop("platforms")
    )


def build_titles_with_timing(snapshot: DataFrame) -> DataFrame:
    """Prepare raw rows for ranking with ``game_name`` and release timing, without parsing JSON."""
    return with_release_timing(snapshot.withColumnRenamed("name", "game_name"))


def release_cohorts(games: DataFrame) -> DataFrame:
    """Classify base games as recent, upcoming or unannounced."""
    return with_release_timing(games).select(
        *WINDOW_COLUMNS,
        "game_id",
        "slug",
        "game_name",
        "source_url",
        "released",
        "release_month",
        "is_tba",
        "release_bucket",
        "days_from_snapshot",
        *MEASURE_COLUMNS,
        "esrb_rating_name",
        "background_image_url",
    )


def platform_summary(titles: DataFrame) -> DataFrame:
    """Return the primary platform and sorted platform names of each title that has platforms."""
    return _get_tag_names_per_title(titles, PLATFORMS).select(
        *TITLE_KEY,
        primary_platform("names").alias("primary_platform"),
        join_names("names").alias("platform_names"),
    )


def genre_summary(titles: DataFrame) -> DataFrame:
    """Return the sorted genre names of each title that has genres."""
    return _get_tag_names_per_title(titles, GENRES).select(
        *TITLE_KEY, join_names("names").alias("genre_names")
    )


def rank_platforms(titles: DataFrame) -> DataFrame:
    """Rank each title's distinct platforms by name; rank 1 is its primary platform."""
    indexed_platforms = F.posexplode(PLATFORMS.names()).alias("index", "platform_name")
    return titles.select(*TITLE_KEY, indexed_platforms).select(
        *TITLE_KEY, (F.col("index") + 1).alias("platform_rank"), "platform_name"
    )


def release_calendar(games: DataFrame) -> DataFrame:
    """Enrich base games with their release bucket, day offset, platforms and genres."""
    return with_platforms_and_genres(with_release_timing(games)).select(
        *schemas.RELEASE_CALENDAR.names
    )


def _build_bridge(
    titles: DataFrame, tags: TagList, *extra_columns: Column
) -> DataFrame:
    tag = tags.tag_of(F.col("element"))
    return (
        titles.select(*TITLE_KEY, F.explode(tags.elements()).alias("element"))
        .filter(tag["name"] != "")
        .select(
            *TITLE_KEY,
            parse_strict_integer(tag["id"]).alias(f"{tags.kind}_id"),
            empty_as_null(tag["slug"]).alias(f"{tags.kind}_slug"),
            tag["name"].alias(f"{tags.kind}_name"),
            *extra_columns,
        )
    )


def _get_tag_names_per_title(titles: DataFrame, tags: TagList) -> DataFrame:
    names = with_pushdown_barrier(tags.names()).alias("names")
    return titles.select(*TITLE_KEY, names).filter(F.size("names") > 0)
