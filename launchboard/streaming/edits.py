"""Streaming jobs over the service's title edits, which can be heavily skewed toward one title."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.functions.dates import date_change_type
from launchboard.functions.text import parse_strict_date
from launchboard.operators.groups import (
    top_n_per_group,
    get_max_row_per_key,
    join_skewed,
)
from launchboard.operators.ordering import with_previous_row
from launchboard.schemas import BOOLEAN, DATE, INT, LONG, TIMESTAMP, struct_of
from launchboard.storage.merging import TimeBucketedTable
from launchboard.storage.scratch import checkpointed
from launchboard.storage.warehouse import Warehouse
from launchboard.streaming.job import StreamJob

TREND_DAYS = 7
TRENDING_TITLES = 10

_EDIT_ORDER = ("updated", "update_id")


class ReleaseDateStream(StreamJob):
    """Reports the edits that changed a title's release date, in event-time order.

    A late edit can fall between two stored edits and change the later one's previous date. Each
    edit is therefore stored with its previous release date, and a batch is compared only with its
    neighbours: the stored edits within its time range, plus the next one. The release date before
    the batch comes from the first neighbour, or from the title's latest edit if there is none, so
    earlier weekly buckets are never read.
    """

    name = "release_date_changes"
    input_table = "title_updates"

    _EDIT = struct_of(
        update_id=LONG, game_id=LONG, updated=TIMESTAMP, new_released=DATE
    )
    _COMPARED = struct_of(_EDIT, is_first=BOOLEAN, old_released=DATE)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        key_cols = ["game_id", *_EDIT_ORDER]
        self.edits = self.table_by_period(
            "edits", self._COMPARED, key_cols, "updated", days=7
        )
        self.latest = self.table_by_title("latest_edits", self._EDIT)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "new_released", parse_strict_date("released")
        ).select(*self._EDIT.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks = self.edits.folded.buckets_of(batch_df)
        if not weeks:
            return
        latest_df = self.latest.read(
            batch_id,
            self.latest.folded.buckets_of(batch_df),
            batch_df.select("game_id"),
        )
        self.edits.put(
            self._compared(batch_df, latest_df, min(weeks), batch_id), batch_id
        )
        self.latest.put(
            get_max_row_per_key(latest_df.union(batch_df), ["game_id"], _EDIT_ORDER),
            batch_id,
        )

    def result(self) -> DataFrame:
        change_type = F.when(
            ~F.col("is_first"), date_change_type("old_released", "new_released")
        )
        return (
            self.edits.read()
            .select(
                "update_id",
                "game_id",
                "updated",
                "old_released",
                "new_released",
                "is_first",
            )
            .withColumn("kind", change_type)
            .filter(F.isnotnull("kind"))
            .drop("is_first")
        )

    def _compared(
        self, batch_df: DataFrame, latest_df: DataFrame, first_week: str, batch_id: int
    ) -> DataFrame:
        """Return new edits, plus stored edits whose ``is_first`` or ``old_released`` changed."""
        prior_state = F.struct("is_first", "old_released")
        neighbours_df = checkpointed(
            self._neighbours(batch_df, first_week, batch_id)
        ).select(*self._EDIT.names, prior_state.alias("stored"))
        fallback_state = F.struct(F.lit(False), "new_released").alias("stored")
        initial_state_df = (
            neighbours_df.select(
                "game_id", "stored", F.lit(False).alias("is_fallback"), *_EDIT_ORDER
            )
            .union(
                latest_df.select("game_id", fallback_state, F.lit(True), *_EDIT_ORDER)
            )
            .groupBy("game_id")
            .agg(
                F.min_by("stored", F.struct("is_fallback", *_EDIT_ORDER)).alias(
                    "opening"
                )
            )
        )
        # Deduplicate redelivered edits, preferring the stored copy.
        combined_df = neighbours_df.unionByName(batch_df, allowMissingColumns=True)
        edits_df = get_max_row_per_key(combined_df, ["update_id"], ["stored"])
        lagged_df = with_previous_row(
            edits_df, ["game_id"], _EDIT_ORDER, ["new_released"]
        )
        is_first_in_range = F.isnull("previous")
        previous_released = F.col("previous.new_released")
        old_released = F.when(
            is_first_in_range, F.col("opening.old_released")
        ).otherwise(previous_released)
        return (
            join_skewed(lagged_df, initial_state_df, ["game_id"], "left")
            .withColumn(
                "is_first",
                is_first_in_range & F.coalesce("opening.is_first", F.lit(True)),
            )
            .withColumn("old_released", old_released)
            .filter(~F.equal_null("stored", prior_state))
        )

    def _neighbours(
        self, batch_df: DataFrame, first_week: str, batch_id: int
    ) -> DataFrame:
        """Return each title's stored edits within the batch's time range, plus the next edit."""
        sort_key = F.struct(*_EDIT_ORDER)
        bound_exprs = F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
        bounds_df = batch_df.groupBy("game_id").agg(*bound_exprs)
        weeks = [
            week for week in self.edits.folded.stored_buckets() if week >= first_week
        ]
        existing_df = self.edits.read(batch_id, weeks, batch_df.select("game_id"))
        recent_df = existing_df.filter(
            F.col("updated") >= F.lit(first_week).cast("timestamp_ntz")
        )
        return (
            join_skewed(recent_df, bounds_df, ["game_id"])
            .filter(sort_key >= F.col("low"))
            .groupBy("game_id", F.when(sort_key <= F.col("high"), F.col("update_id")))
            .agg(F.min_by(F.struct(*existing_df.columns), sort_key).alias("edit"))
            .select("edit.*")
        )


class TrendingStream(StreamJob):
    """Ranks the titles that gained the most interest in seven-day windows that slide daily.

    Any edit can be redelivered at any time, so deduplication needs every ID seen so far. The IDs
    are kept in a table rather than in the state store. New edits update one summary per title and
    day, and the affected windows are re-ranked from those summaries.
    """

    name = "trending_titles"
    input_table = "title_updates"

    _READING = struct_of(updated=TIMESTAMP, update_id=LONG, added=INT)
    _SEEN = struct_of(day=DATE, update_id=LONG)
    _DAYS = struct_of(day=DATE, game_id=LONG, first=_READING, last=_READING, edits=LONG)
    _CHARTS = struct_of(
        window_start=DATE, place=INT, game_id=LONG, gain=LONG, updates=LONG
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.seen = self.table_by_period("seen", self._SEEN, self._SEEN.names, "day")
        self.days = self.table_by_period("days", self._DAYS, ["day", "game_id"], "day")
        self.charts = TimeBucketedTable(
            self.spark, self.folder, "charts", self._CHARTS, "window_start", days=364
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        day = F.col("updated").cast("date").alias("day")
        return stream_df.filter(F.isnotnull("added")).select(
            day, "game_id", *self._READING.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_days = batch_df.agg(F.collect_set("day")).first()[0]
        if not changed_days:
            return
        buckets = [str(day) for day in changed_days]
        seen_df = self.seen.read(batch_id, buckets, batch_df.select(*self._SEEN.names))
        new_edits_df = checkpointed(
            batch_df.distinct().join(seen_df, self._SEEN.names, "left_anti")
        )
        observation = F.struct(*self._READING.names)
        summaries_df = self.days.read(
            batch_id, buckets, new_edits_df.select("day", "game_id")
        ).union(
            new_edits_df.select("day", "game_id", observation, observation, F.lit(1))
        )
        self.seen.put(new_edits_df, batch_id)
        self.days.put(_merge_summaries(summaries_df, "day"), batch_id)

        offsets = [timedelta(days) for days in range(TREND_DAYS)]
        window_starts = sorted(
            {day - offset for day in changed_days for offset in offsets}
        )
        required_days = sorted(
            {start + offset for start in window_starts for offset in offsets}
        )
        is_affected = F.col("window_start").isin(window_starts)
        daily_df = self.days.read(buckets=map(str, required_days)).filter(
            F.col("day").isin(required_days)
        )
        rankings_df = _rank_top_gainers(daily_df).filter(is_affected)
        windows_df = self.spark.range(1).select(
            F.explode(F.lit(window_starts)).alias("window_start")
        )
        self.charts.merge(
            windows_df,
            lambda existing_df, _: existing_df.filter(~is_affected).unionByName(
                rankings_df
            ),
        )

    def result(self) -> DataFrame:
        return self.charts.read()


def _merge_summaries(summaries_df: DataFrame, period_col: str) -> DataFrame:
    return summaries_df.groupBy(period_col, "game_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("edits").alias("edits"),
    )


def _rank_top_gainers(daily_df: DataFrame) -> DataFrame:
    """Rank the top gainers in every window that overlaps the daily summaries."""
    window_starts = F.sequence(F.date_sub("day", TREND_DAYS - 1), "day")
    gain = F.col("last.added").cast("bigint") - F.col("first.added")
    gainers_df = (
        _merge_summaries(
            daily_df.withColumn("window_start", F.explode(window_starts)),
            "window_start",
        )
        .select(
            "window_start",
            "game_id",
            gain.alias("gain"),
            F.col("edits").alias("updates"),
        )
        .filter(F.col("gain") > 0)
    )
    order_by = [F.desc("gain"), "game_id"]
    return top_n_per_group(
        gainers_df, ["window_start"], order_by, TRENDING_TITLES, "place"
    )
