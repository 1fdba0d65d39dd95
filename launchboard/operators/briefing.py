"""Metrics and tables for the release briefing, each computed in a single pass over the calendar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions.dates import DayRange
from launchboard.functions.display import (
    MISSING_VALUE_TEXT,
    format_value,
    format_columns,
    format_value_or_null,
    format_two_decimals,
)
from launchboard.functions.measures import nan_as_null, positive_count, positive_mean
from launchboard.functions.text import split_comma_separated
from launchboard.operators.groups import top_n_per_group
from launchboard.operators.models import with_release_timing
from launchboard.operators.rankings import TOP_RATED_RECENT

LAST_30 = DayRange("Last 30 days", -30, 0)
LAST_90 = DayRange("Last 90 days", -90, 0)
NEXT_30 = DayRange("Next 30 days", 1, 30)
NEXT_90 = DayRange("Next 90 days", 1, 90)
LATER = DayRange("Days 91-365 ahead", 91, 365)
RELEASE_RANGES = (LAST_30, LAST_90, NEXT_30, NEXT_90, LATER)

TABLE_ROWS = 5


def explode_by_range(
    titles: DataFrame, ranges: Sequence[DayRange] = RELEASE_RANGES
) -> DataFrame:
    """Return one row per title and matching range, with the range name in ``window_name``."""
    range_names = F.array(
        *(F.when(day_range.holds(), day_range.name) for day_range in ranges)
    )
    return titles.withColumn("window_name", F.explode(range_names)).filter(
        F.isnotnull("window_name")
    )


def aggregate_range_metrics(
    titles: DataFrame,
    per: Sequence[str] = (),
    ranges: Sequence[DayRange] = RELEASE_RANGES,
) -> DataFrame:
    """Compute the title count, rated title count, mean rating and ``standout`` title per range.

    Empty ranges are included, and ranges may overlap. Each range uses its own conditional
    aggregates, so input rows are not duplicated.
    """
    return _aggregate_by_range(titles, ranges, per).select(*per, F.inline("ranges"))


def window_summary(
    titles: DataFrame, ranges: Sequence[DayRange] = RELEASE_RANGES
) -> DataFrame:
    """Build the briefing's range summary for one snapshot date, with the mean rating rounded."""
    return aggregate_range_metrics(titles, ranges=ranges).select(*_summary_columns())


def headline_metrics(titles: DataFrame) -> DataFrame:
    """Aggregate one snapshot into a single row: date bounds, six counts and two headline titles."""
    return titles.agg(*_headline_aggregates())


def build_summary_with_headline(titles: DataFrame) -> DataFrame:
    """Return the :func:`window_summary` rows, each with a ``headline`` struct.

    The struct contains the result of :func:`headline_metrics`.
    """
    headline = F.struct(*_headline_aggregates()).alias("headline")
    metrics = _aggregate_by_range(titles, RELEASE_RANGES, (), headline).select(
        "headline", F.inline("ranges")
    )
    return metrics.select(*_summary_columns(), "headline")


def build_highlight_cells(top_titles: DataFrame, limit: int = TABLE_ROWS) -> DataFrame:
    """Unpivot the top ``limit`` titles of each group into one row per formatted table cell.

    Columns with no values in any row are dropped from the recent table.
    """
    is_recent = F.col("title_group") == TOP_RATED_RECENT.name

    def choose_by_group(recent: Column | str, upcoming: Column | str) -> Column:
        return F.when(is_recent, recent).otherwise(upcoming)

    def format_cell(name: str) -> Column:
        return format_value_or_null(name, schemas.TOP_TITLES[name].dataType)

    column_specs = [
        (F.lit("rank"), format_cell("rank_in_group")),
        (F.lit("title"), format_cell("game_name")),
        (F.lit("release_date"), format_cell("released")),
        (
            choose_by_group("days_since_release", "days_until_release"),
            format_cell("days_from_snapshot"),
        ),
        (F.lit("platform"), format_cell("primary_platform")),
        (F.lit("genres"), format_cell("genre_names")),
        (
            choose_by_group("rating", "added"),
            choose_by_group(format_cell("rating"), format_cell("added")),
        ),
    ]
    cells = F.array(
        *(
            F.struct(name.alias("name"), cell.alias("text"))
            for name, cell in column_specs
        )
    )
    table_window = Window.partitionBy("table_name")
    non_null_positions = F.collect_set(
        F.when(F.isnotnull("cell.text"), F.col("slot"))
    ).over(table_window)
    return (
        top_titles.filter(F.col("rank_in_group") <= limit)
        .withColumn("days_from_snapshot", F.abs("days_from_snapshot"))
        .select(
            choose_by_group("recent", "upcoming").alias("table_name"),
            F.col("rank_in_group").cast("int").alias("row_no"),
            F.posexplode(cells).alias("slot", "cell"),
        )
        .withColumn("is_filled", F.array_contains(non_null_positions, F.col("slot")))
        .filter(F.col("is_filled") | (F.col("table_name") == "upcoming"))
        .select(
            "table_name",
            "row_no",
            F.dense_rank().over(table_window.orderBy("slot")).alias("column_no"),
            F.col("cell.name").alias("column_name"),
            F.coalesce("cell.text", F.lit(MISSING_VALUE_TEXT)).alias("cell"),
        )
    )


def platform_mix(calendar: DataFrame, limit: int = TABLE_ROWS) -> DataFrame:
    """Return the most frequent primary platforms among releases in the next 90 days."""
    return compute_upcoming_mixes(calendar, ["platform"], limit).select(
        "place", F.col("name").alias("platform"), "titles"
    )


def genre_mix(calendar: DataFrame, limit: int = TABLE_ROWS) -> DataFrame:
    """Return the most frequent genres among releases in the next 90 days.

    Genres are parsed from the calendar's comma-separated string, so every comma is a delimiter,
    even one inside a genre name.
    """
    return compute_upcoming_mixes(calendar, ["genre"], limit).select(
        "place", F.col("name").alias("genre"), "titles"
    )


def compute_upcoming_mixes(
    calendar: DataFrame,
    dimensions: Sequence[str] = ("platform", "genre"),
    limit: int = TABLE_ROWS,
) -> DataFrame:
    """Return the most frequent values of each dimension among releases in the next 90 days.

    The output columns are ``kind`` (dimension), ``name`` (value), ``titles`` (count) and ``place``
    (rank within the dimension).
    """
    dimension_values = {
        "platform": F.array("primary_platform"),
        "genre": split_comma_separated("genre_names"),
    }
    dimension_structs = (
        F.struct(F.lit(dim).alias("kind"), dimension_values[dim].alias("names"))
        for dim in dimensions
    )
    counts = (
        calendar.filter(NEXT_90.holds())
        .select(F.inline(F.array(*dimension_structs)))
        .select("kind", F.explode("names").alias("name"))
        .groupBy("kind", "name")
        .agg(F.count("*").alias("titles"))
    )
    # With a single dimension, use a global top-N to avoid a shuffle by kind.
    partition_keys = ["kind"] if len(dimensions) > 1 else []
    return top_n_per_group(
        counts, partition_keys, [F.desc("titles"), "name"], limit, "place"
    )


def calendar_display(games: DataFrame) -> DataFrame:
    """Format each base game's values as display strings for the report."""
    games_with_timing = with_release_timing(games)
    display_cols = (
        "game_name",
        "released",
        "days_from_snapshot",
        "is_tba",
        "updated_at",
    )
    return games_with_timing.select(
        "game_id",
        *format_columns(games_with_timing, *display_cols, *schemas.MEASURE_COLUMNS)
    )


def _ranking_key(measure_col: str, tiebreaker_col: str | None = None) -> Column:
    """Build a struct key that orders the best title first, so ``min`` finds it without a sort."""
    value = nan_as_null(measure_col)
    tiebreaker = nan_as_null(tiebreaker_col) if tiebreaker_col else F.lit(0.0)
    return F.struct(
        value.isNull().alias("lacks_value"),
        (-value).alias("negated_value"),
        tiebreaker.isNull().alias("lacks_second"),
        (-tiebreaker).alias("negated_second"),
        F.abs("days_from_snapshot").alias("days_away"),
        F.isnull("game_name").alias("lacks_name"),
        "game_name",
        "game_id",
        value.alias("value"),
    )


def _aggregate_by_range(
    titles: DataFrame,
    ranges: Sequence[DayRange],
    per: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return one row per group, with an array of per-range metrics and any extra aggregates."""
    rating_key = _ranking_key("rating")
    interest_key = _ranking_key("added", "rating")
    ranking_key = F.when(F.col("days_from_snapshot") <= 0, rating_key).otherwise(
        interest_key
    )

    def build_metrics(window_no: int, day_range: DayRange) -> Column:
        in_range = day_range.holds()
        rating = F.when(in_range, F.col("rating"))
        return F.struct(
            F.lit(window_no).alias("window_no"),
            F.lit(day_range.name).alias("window_name"),
            F.lit("rating" if day_range.is_past else "added").alias("measure"),
            F.count_if(in_range).alias("titles"),
            positive_count(rating).alias("rated_titles"),
            positive_mean(rating).alias("avg_rating"),
            F.min(F.when(in_range, F.col("merit"))).alias("standout"),
        )

    range_metrics = F.array(
        *(build_metrics(i, day_range) for i, day_range in enumerate(ranges, start=1))
    )
    return (
        titles.withColumn("merit", ranking_key)
        .groupBy(*per)
        .agg(range_metrics.alias("ranges"), *extra_aggs)
    )


def _summary_columns() -> list[Column | str]:
    is_empty = F.col("titles") == 0
    metric = F.concat_ws(" ", "measure", format_value("standout.value", schemas.DOUBLE))
    return [
        "window_no",
        "window_name",
        "titles",
        "rated_titles",
        format_two_decimals("avg_rating").cast("double").alias("avg_rating"),
        F.when(is_empty, MISSING_VALUE_TEXT)
        .otherwise(F.col("standout.game_name"))
        .alias("standout"),
        F.when(is_empty, MISSING_VALUE_TEXT).otherwise(metric).alias("standout_metric"),
    ]


def _headline_aggregates() -> list[Column]:
    in_last_90 = LAST_90.holds()
    in_next_90 = NEXT_90.holds()
    as_of = F.max("snapshot_date")
    best_recent = F.min(F.when(in_last_90, _ranking_key("rating", "metacritic")))
    most_awaited = F.min(F.when(in_next_90, _ranking_key("added", "rating")))
    return [
        as_of.alias("snapshot_date"),
        F.min("window_start_date").alias("recent_start"),
        F.date_add(as_of, 1).alias("upcoming_start"),
        F.max("window_end_date").alias("upcoming_end"),
        F.count("*").alias("titles"),
        F.count_if(LAST_30.holds()).alias("last_30"),
        F.count_if(in_last_90).alias("last_90"),
        F.count_if(NEXT_30.holds()).alias("next_30"),
        F.count_if(in_next_90).alias("next_90"),
        positive_count(F.when(in_last_90, F.col("rating"))).alias("rated_last_90"),
        best_recent["game_name"].alias("best_recent_name"),
        best_recent["value"].alias("best_recent_rating"),
        most_awaited["game_name"].alias("most_awaited_name"),
        most_awaited["value"].cast("int").alias("most_awaited_added"),
    ]
