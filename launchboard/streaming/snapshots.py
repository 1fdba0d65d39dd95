"""Streaming jobs that incrementally update snapshots and the release calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.operators import loads
from launchboard.operators.groups import get_max_row_per_key, join_skewed
from launchboard.operators.history import calendar_history
from launchboard.operators.models import TITLE_KEY, latest_date_subquery
from launchboard.operators.pages import PAGE_KEY, RUN_KEY
from launchboard.schemas import (
    BOOLEAN,
    CALENDAR_HISTORY,
    GAME_SNAPSHOTS,
    LONG,
    MEASURE_COLUMNS,
    struct_of,
)
from launchboard.storage.scratch import checkpointed
from launchboard.storage.tables import BatchPartitionedTable
from launchboard.storage.warehouse import Warehouse
from launchboard.streaming.job import StreamJob


class SnapshotIngestStream(StreamJob):
    """Ingests pages as they arrive, matching the batch load's output after every micro-batch.

    A late page can complete a pagination chain, or fail a previously valid run along with any other
    run that lists the same title. The runs in a micro-batch and those that conflict with them are
    therefore revalidated, using only page numbers and IDs. Each page is parsed once, and a
    micro-batch writes only upserts and tombstones.
    """

    name = "snapshot_ingest"
    input_table = "api_pages"

    _ROW_KEY = (*RUN_KEY, "game_id")
    _ROWS = struct_of(GAME_SNAPSHOTS, landed_in=LONG, is_withdrawn=BOOLEAN)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.candidates = BatchPartitionedTable(
            self.spark,
            self.folder,
            "candidates",
            struct_of(loads.CANDIDATE_SCHEMA, batch=LONG),
        )
        self.snapshots = self.table_by_period(
            "game_snapshots", self._ROWS, self._ROW_KEY, "snapshot_date"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_dates = batch_df.agg(F.collect_set("snapshot_date")).first()[0]
        incoming_df = loads.build_candidate_rows(batch_df).withColumn(
            "batch", F.lit(batch_id)
        )
        self.candidates.replace_slices(incoming_df)
        # Older partitions have a single reading per page and no reading_no.
        candidates_df = self.candidates.read_dates(snapshot_dates).fillna(
            0, "reading_no"
        )

        batch_runs_df = (
            candidates_df.filter(F.col("batch") == batch_id).select(*RUN_KEY).distinct()
        )
        affected_runs_df = _include_conflicting_runs(batch_runs_df, candidates_df)
        # Include second-degree conflicts, since a third run can fail a conflicting run.
        related_df = _filter_to_runs(
            candidates_df, _include_conflicting_runs(affected_runs_df, candidates_df)
        )
        accepted_df = _filter_to_runs(
            loads.finalize_runs(_deduplicate_pages_across_batches(related_df))[1],
            affected_runs_df,
        )
        accepted_df = accepted_df.withColumnRenamed("batch", "landed_in")

        existing_df = self.snapshots.read(
            batch_id, map(str, snapshot_dates), affected_runs_df
        ).filter("NOT is_withdrawn")
        upserts_df = accepted_df.join(
            existing_df, [*PAGE_KEY, "landed_in", "game_id"], "left_anti"
        )
        deletes_df = existing_df.join(accepted_df, list(self._ROW_KEY), "left_anti")
        changes_df = upserts_df.withColumn("is_withdrawn", F.lit(False)).unionByName(
            deletes_df.select(*self._ROW_KEY, F.lit(True).alias("is_withdrawn")),
            allowMissingColumns=True,
        )
        self.snapshots.put(changes_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.snapshots.read()
            .filter("NOT is_withdrawn")
            .select(*GAME_SNAPSHOTS.names)
        )


class CalendarStream(StreamJob):
    """Maintains each title's calendar row from its latest snapshot, regardless of arrival order."""

    name = "calendar_refresh"
    input_table = "game_snapshots"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.titles = self.table_by_title("titles", CALENDAR_HISTORY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        json_cols = ("platforms_json", "genres_json")
        return stream_df.select(
            *TITLE_KEY, "name", "released", *MEASURE_COLUMNS, *json_cols
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.titles.read(
            batch_id,
            self.titles.folded.buckets_of(batch_df),
            batch_df.select("game_id"),
        )
        # Deduplicate and drop stale rows first, so JSON arrays are parsed only for rows we write.
        updates_df = (
            get_max_row_per_key(batch_df, ["game_id"], ["snapshot_date"])
            .join(
                existing_df.select("game_id", F.col("snapshot_date").alias("known")),
                "game_id",
                "left",
            )
            .filter(F.isnull("known") | (F.col("snapshot_date") > F.col("known")))
        )
        self.titles.put(calendar_history(updates_df), batch_id)

    def result(self) -> DataFrame:
        """Return every title seen so far; ``is_current`` flags those in the latest snapshot."""
        titles_df = self.titles.read()
        return titles_df.withColumn(
            "is_current", F.col("snapshot_date") == latest_date_subquery(titles_df)
        )


def _filter_to_runs(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    return join_skewed(df, runs_df, RUN_KEY, "left_semi")


def _include_conflicting_runs(
    runs_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return the given runs plus any run that shares a title with them on the same date."""
    run_titles_df = candidates_df.filter(F.isnotnull("game_id")).select(
        *RUN_KEY, "game_id"
    )
    titles_df = _filter_to_runs(run_titles_df, runs_df).select(*TITLE_KEY).distinct()
    conflicting_runs_df = join_skewed(
        run_titles_df, titles_df, TITLE_KEY, "left_semi"
    ).select(*RUN_KEY)
    return checkpointed(runs_df.union(conflicting_runs_df).distinct())


def _deduplicate_pages_across_batches(candidates_df: DataFrame) -> DataFrame:
    """Keep one batch per page: the one with its first usable attempt, else one that received it."""
    sort_key = F.struct(
        F.isnull("attempt"), "attempt", F.col("outcome") == "missing", "batch"
    )
    selected_batches_df = (
        loads.deduplicate_by_reading(candidates_df)
        .groupBy(*PAGE_KEY)
        .agg(F.min_by("batch", sort_key).alias("batch"))
    )
    return candidates_df.join(
        checkpointed(selected_batches_df), [*PAGE_KEY, "batch"], "left_semi"
    )
