"""Streaming jobs that monitor ingestion: the run ledger, stalled runs and API response health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions.dates import seconds_between
from launchboard.operators import ledger
from launchboard.operators.groups import make_upsert
from launchboard.operators.pages import HTTP_OK, parse_page_body
from launchboard.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, struct_of
from launchboard.storage.merging import TimeBucketedTable
from launchboard.storage.warehouse import Warehouse
from launchboard.streaming.job import StreamJob

STALL_THRESHOLD_SECONDS = 30 * 60
HEALTH_WINDOW = "10 minutes"


class LedgerStream(StreamJob):
    """Applies run status events to the warehouse's ledger."""

    name = "run_ledger"
    input_table = "run_events"

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.ledger.merge(batch_df, ledger.apply_events)

    def result(self) -> DataFrame:
        """Return run, row and page counts per snapshot date and current status."""
        return ledger.summarize_runs_by_status(self.warehouse.runs())


class StalledRunStream(StreamJob):
    """Flags attempts that finished late (``slow``) or are overdue and unfinished (``open``).

    A stateful aggregation matches start and end events in any arrival order. The table tracks only
    potential stalls: attempts that finished on time are pruned when their week is rewritten.
    """

    name = "stalled_runs"
    input_table = "run_events"
    is_stateful = True

    _KEY = ("run_id", "started_at")
    _SCHEMA = struct_of(
        run_id=STRING,
        started_at=TIMESTAMP,
        has_started=BOOLEAN,
        ended_at=TIMESTAMP,
        last_heard=TIMESTAMP,
    )

    def __init__(
        self, warehouse: Warehouse, stall_seconds: int = STALL_THRESHOLD_SECONDS
    ):
        super().__init__(warehouse)
        self.stall_seconds = stall_seconds
        self.attempts = TimeBucketedTable(
            self.spark, self.folder, "attempts", self._SCHEMA, "started_at", days=7
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(*self._KEY).agg(
            F.bool_or(F.col("status") == "running").alias("has_started"),
            F.min("completed_at").alias("ended_at"),
            F.max("received_at").alias("last_heard"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def prune_and_upsert(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            is_slow = seconds_between("started_at", "ended_at") > self.stall_seconds
            is_open_or_slow = F.col("has_started") & (F.isnull("ended_at") | is_slow)
            has_latest_event = F.col("last_heard") == self._clock(existing_df)
            return make_upsert(*self._KEY)(
                existing_df.filter(is_open_or_slow | has_latest_event), updates_df
            )

        self.attempts.merge(batch_df, prune_and_upsert)

    def result(self) -> DataFrame:
        attempts_df = self.attempts.read()
        elapsed = seconds_between(
            "started_at", F.coalesce("ended_at", self._clock(attempts_df))
        )
        return attempts_df.filter(
            F.col("has_started") & (elapsed > self.stall_seconds)
        ).select(
            *self._KEY,
            "ended_at",
            F.when(F.isnull("ended_at"), "open").otherwise("slow").alias("verdict"),
            F.floor(elapsed).cast("bigint").alias("elapsed_seconds"),
        )

    @staticmethod
    def _clock(attempts_df: DataFrame) -> Column:
        """Return the latest event arrival time. Unlike wall-clock time, it is stable on replay."""
        return attempts_df.agg(F.max("last_heard")).scalar()


class FetchHealthStream(StreamJob):
    """Counts requests, retries and errors per segment in ten-minute tumbling windows."""

    name = "fetch_health"
    input_table = "api_pages"
    is_stateful = True

    _KEY = ("window_start", "segment")
    _COUNTS = (
        "requests",
        "retries",
        "timeouts",
        "http_errors",
        "bad_bodies",
        "body_bytes",
    )
    _SCHEMA = struct_of(
        window_start=TIMESTAMP, segment=STRING, **dict.fromkeys(_COUNTS, LONG)
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.windows = TimeBucketedTable(
            self.spark, self.folder, "windows", self._SCHEMA, "window_start", days=28
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        request_key = ["run_id", "segment", "page_number", "attempt"]
        status = F.col("http_status")
        # Compute body metrics and drop the body first to keep it out of shuffles and state.
        return (
            stream_df.select(
                *request_key,
                "fetched_at",
                status,
                parse_page_body().isNull().alias("is_unreadable"),
                F.zeroifnull(F.octet_length("body")).alias("size"),
            )
            .dropDuplicates(request_key)
            .groupBy(F.window("fetched_at", HEALTH_WINDOW), "segment")
            .agg(
                F.count("*").alias("requests"),
                F.count_if(F.col("attempt") > 1).alias("retries"),
                F.count_if(status.isNull()).alias("timeouts"),
                F.count_if(status != HTTP_OK).alias("http_errors"),
                F.count_if((status == HTTP_OK) & F.col("is_unreadable")).alias(
                    "bad_bodies"
                ),
                F.sum("size").alias("body_bytes"),
            )
            .select(
                F.col("window.start").alias("window_start"), "segment", *self._COUNTS
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.merge(batch_df, make_upsert(*self._KEY))

    def result(self) -> DataFrame:
        return self.windows.read()
