"""Rank titles released in the last 90 days or scheduled for the next 90 days.

Recent titles rank by rating, then critic score. Upcoming titles rank by ``added`` count, then
rating. Remaining ties are broken by the release closest to the snapshot date, then name, then id,
so every ranking is deterministic. Nulls sort last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions.dates import DayRange
from launchboard.functions.measures import nan_as_null
from launchboard.functions.tags import GENRES
from launchboard.operators.groups import top_n_per_group
from launchboard.operators.models import with_platforms_and_genres, with_release_timing
from launchboard.operators.ordering import number_rows

TOP_RATED_RECENT = DayRange("recent_last_90_highest_rated", -90, 0)
MOST_ANTICIPATED = DayRange("upcoming_next_90_most_added", 1, 90)
TITLE_GROUPS = (TOP_RATED_RECENT.name, MOST_ANTICIPATED.name)
TOP_TITLES_PER_GROUP = 10


def filter_near_term_titles(titles_df: DataFrame) -> DataFrame:
    """Keep the titles eligible for ranking and add their ``title_group``."""
    title_group = F.when(TOP_RATED_RECENT.holds(), TOP_RATED_RECENT.name).otherwise(
        MOST_ANTICIPATED.name
    )
    is_eligible = F.col("days_from_snapshot").between(
        TOP_RATED_RECENT.first, MOST_ANTICIPATED.last
    )
    return titles_df.filter(is_eligible).withColumn("title_group", title_group)


def ranking_order() -> list[Column]:
    """Return a sort order shared by both title groups, so that they are ranked in a single pass."""
    days_from_snapshot = F.col("days_from_snapshot")
    rating = nan_as_null("rating")
    is_recent = days_from_snapshot <= 0
    return [
        F.when(is_recent, rating).otherwise(F.col("added")).desc_nulls_last(),
        F.when(is_recent, F.col("metacritic")).otherwise(rating).desc_nulls_last(),
        F.abs(days_from_snapshot).asc(),
        F.asc_nulls_last("game_name"),
        F.asc("game_id"),
    ]


def get_top_titles(
    eligible_df: DataFrame, per: Sequence[str] = (), limit: int = TOP_TITLES_PER_GROUP
) -> DataFrame:
    """Return the top :func:`filter_near_term_titles` rows by title group and ``per`` columns."""
    top_df = top_n_per_group(
        eligible_df, [*per, "title_group"], ranking_order(), limit, "place"
    )
    return top_df.withColumn("rank_in_group", F.col("place").cast("bigint")).drop(
        "place"
    )


def top_titles(games_df: DataFrame, limit: int = TOP_TITLES_PER_GROUP) -> DataFrame:
    """Return the top-rated recent and most anticipated upcoming titles in one date's base games.

    Titles are ranked first, so that platform and genre lists are parsed only for the top rows.
    """
    top_df = get_top_titles(
        filter_near_term_titles(with_release_timing(games_df)), limit=limit
    )
    return with_platforms_and_genres(top_df).select(*schemas.TOP_TITLES.names)


def rank_all_titles(titles_df: DataFrame) -> DataFrame:
    """Return the rank and group size of every eligible title for one snapshot date."""
    detail_cols = ("game_id", "game_name", "released", "rating", "metacritic", "added")
    eligible_df = filter_near_term_titles(titles_df).select(
        "title_group", "days_from_snapshot", *detail_cols
    )
    return number_rows(eligible_df, ["title_group"], ranking_order()).select(
        "title_group",
        F.col("position").alias("rank_in_group"),
        "group_size",
        *detail_cols
    )


def genre_leaders(titles_df: DataFrame, limit: int = TOP_TITLES_PER_GROUP) -> DataFrame:
    """Return both rankings for each genre. A title is ranked once in each of its genres."""
    eligible_df = filter_near_term_titles(titles_df).withColumn(
        "genre", F.explode(GENRES.names())
    )
    detail_cols = ("game_id", "game_name", "released", "rating", "added")
    return get_top_titles(eligible_df, ["genre"], limit).select(
        "genre", "title_group", "rank_in_group", *detail_cols
    )
