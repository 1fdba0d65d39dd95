"""Queries for the published reports, their sections, and rankings of the latest snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard.operators import briefing, models, rankings
from launchboard.plans import inputs
from launchboard.schemas import CALENDAR_CSV
from launchboard.sinks.calendar_csv import export_calendar, read_numbered_calendar
from launchboard.sinks.digest import export_digest
from launchboard.storage.scratch import checkpointed, make_scratch_path


def calendar_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the calendar as sorted CSV, and read it back with row numbers."""
    as_of, games = _read_latest_date_and_games(spark, data_dir)
    # Checkpoint because a global sort reads its input twice, once to sample range partition bounds.
    calendar = checkpointed(models.release_calendar(games).select(*CALENDAR_CSV.names))
    export = export_calendar(calendar, make_scratch_path(spark, "reports"), as_of)
    return read_numbered_calendar(spark, export.path)


def release_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Markdown briefing, and return the rows of its five tables."""
    as_of, games = _read_latest_date_and_games(spark, data_dir)
    calendar = models.release_calendar(games)
    top_titles = rankings.top_titles(games)
    return export_digest(
        calendar, top_titles, make_scratch_path(spark, "reports"), as_of
    ).table_rows


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize five release windows by title count, rated count, mean rating and top title."""
    return briefing.window_summary(inputs.read_current_titles(spark, data_dir))


def window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual titles in each release window of the window summary."""
    return briefing.explode_by_range(
        inputs.read_current_titles(spark, data_dir)
    ).select(
        "window_name",
        "game_id",
        "game_name",
        "released",
        "days_from_snapshot",
        "rating",
        "added",
    )


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the briefing's coverage dates, six headline counts and two headline titles."""
    return briefing.headline_metrics(inputs.read_current_titles(spark, data_dir))


def highlight_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the briefing's two top-five tables, with one row per display cell."""
    return briefing.build_highlight_cells(
        rankings.top_titles(inputs.read_current_games(spark, data_dir))
    )


def platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent primary platforms among releases in the next 90 days."""
    return briefing.platform_mix(
        models.with_platforms_and_genres(inputs.read_current_titles(spark, data_dir))
    )


def genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent genres among releases in the next 90 days."""
    return briefing.genre_mix(
        models.with_platforms_and_genres(inputs.read_current_titles(spark, data_dir))
    )


def calendar_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every current title's values as display strings for reports."""
    return briefing.calendar_display(inputs.read_current_games(spark, data_dir))


def near_term_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles in the previous and next 90 days, without the top-ten limit."""
    return rankings.rank_all_titles(inputs.read_current_titles(spark, data_dir))


def genre_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recent and top ten upcoming titles for each genre."""
    return rankings.genre_leaders(inputs.read_current_titles(spark, data_dir))


def _read_latest_date_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[date, DataFrame]:
    """Return the latest snapshot date, used in report file names, and its base games model."""
    snapshots = inputs.snapshots(spark, data_dir)
    as_of = snapshots.agg(F.max("snapshot_date")).first()[0] or date.today()
    return as_of, models.base_games(snapshots.filter(F.col("snapshot_date") == as_of))
