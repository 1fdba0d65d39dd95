"""Build the run ledger (one row per load attempt) and derive load health metrics from it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions.dates import seconds_between, snapshot_window
from launchboard.operators.groups import get_max_row_per_key
from launchboard.operators.loads import FAILURE_MESSAGES
from launchboard.operators.ordering import compute_exact_percentiles

STATUSES = ("running", "succeeded", "failed")
COUNTERS = ("pages_fetched", "segments_fetched", "rows_loaded")


def build_started_entries(runs: DataFrame, started_at: datetime) -> DataFrame:
    """Build ledger rows for started runs. ``runs`` must have ``run_id`` and ``snapshot_date``."""
    return _build_entries(
        _with_status_and_zero_counts(runs, "running"), started_at, None, F.lit(None)
    )


def build_completed_entries(
    validated_runs: DataFrame, started_at: datetime, completed_at: datetime
) -> DataFrame:
    """Build ledger rows for validated runs, with their counters or failure message.

    A run's own ``error_message``, if present, takes precedence over the default for its failure.
    """
    default_messages = F.create_map(
        *(F.lit(text) for pair in FAILURE_MESSAGES.items() for text in pair)
    )
    run_message = (
        F.col("error_message")
        if "error_message" in validated_runs.columns
        else F.lit(None)
    )
    return _build_entries(
        validated_runs,
        started_at,
        completed_at,
        F.coalesce(run_message, default_messages[F.col("failure")]),
    )


def build_aborted_entries(
    runs: DataFrame, started_at: datetime, completed_at: datetime, message: str | Column
) -> DataFrame:
    """Build ledger rows for runs whose load was aborted by an error."""
    return _build_entries(
        _with_status_and_zero_counts(runs, "failed"),
        started_at,
        completed_at,
        F.lit(message),
    )


def version_timestamp() -> Column:
    """Return a ledger row's write time: ``completed_at``, falling back to ``started_at``."""
    return F.coalesce("completed_at", "started_at")


def apply_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert logged events into the ledger, keeping the latest version of each run.

    Timestamp ties are broken by the highest ``event_id``, with nulls ranking lowest. The merge is
    therefore idempotent and independent of event order and batching.
    """
    versions = ledger.unionByName(events.select(*ledger.columns))
    return get_max_row_per_key(versions, ["run_id"], [version_timestamp(), "event_id"])


def summarize_runs_by_status(ledger: DataFrame) -> DataFrame:
    """Aggregate run, row and page counts and the last update time per snapshot date and status."""
    return ledger.groupBy("snapshot_date", "status").agg(
        F.count("*").alias("runs"),
        F.sum(F.zeroifnull("rows_loaded")).alias("rows_loaded"),
        F.sum(F.zeroifnull("pages_fetched")).alias("pages_fetched"),
        F.max(version_timestamp()).alias("last_change"),
    )


def reconcile_row_counts(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each run's reported row count with the rows stored in the snapshot history."""
    stored_counts = snapshots.groupBy("run_id").agg(F.count("*").alias("stored"))
    has_rows = F.isnotnull("stored")
    succeeded = F.col("status") == "succeeded"
    finding = (
        F.when(F.isnull("is_recorded"), "unrecorded")
        .when(~succeeded & has_rows, "stray_rows")
        .when(~succeeded, "not_loaded")
        .when(~has_rows, "replaced")
        .when(F.col("rows_loaded") == F.col("stored"), "ok")
        .otherwise("miscounted")
    )
    return (
        ledger.withColumn("is_recorded", F.lit(True))
        .join(stored_counts, "run_id", "full")
        .select(
            "run_id",
            "status",
            "rows_loaded",
            F.zeroifnull("stored").alias("rows_stored"),
            finding.alias("finding"),
        )
    )


def compute_daily_health(ledger: DataFrame) -> DataFrame:
    """Compute daily run counts, durations and most frequent error, including days with no runs."""
    date_key = ["snapshot_date"]
    status = F.col("status")
    counts = {
        "runs": F.count("*"),
        **{
            name: F.count_if(status == name)
            for name in ("succeeded", "failed", "running")
        },
        "rows_loaded": F.sum(F.when(status == "succeeded", F.col("rows_loaded"))),
    }
    totals = ledger.groupBy(*date_key).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    date_spine = F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias(
        "days"
    )
    return (
        ledger.agg(date_spine)
        .select(F.explode("days").alias("snapshot_date"))
        .join(totals, date_key, "left")
        .join(_compute_daily_durations(ledger), date_key, "left")
        .join(_find_daily_top_error(ledger), date_key, "left")
        .fillna(0, list(counts))
    )


def _compute_daily_durations(ledger: DataFrame) -> DataFrame:
    duration_seconds = seconds_between("started_at", "completed_at")
    histogram = (
        ledger.filter((F.col("status") == "succeeded") & (duration_seconds >= 0))
        .groupBy("snapshot_date", duration_seconds.alias("seconds"))
        .count()
    )
    percentiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    return compute_exact_percentiles(
        histogram, ["snapshot_date"], "seconds", percentiles
    )


def _find_daily_top_error(ledger: DataFrame) -> DataFrame:
    first_line = F.substring_index("error_message", "\n", 1).alias("error")
    return (
        ledger.filter((F.col("status") == "failed") & F.isnotnull("error_message"))
        .groupBy("snapshot_date", first_line)
        .count()
        .groupBy("snapshot_date")
        .agg(F.min_by("error", F.struct(-F.col("count"), "error")).alias("top_error"))
    )


def _with_status_and_zero_counts(runs: DataFrame, status: str) -> DataFrame:
    return runs.withColumns(
        {"status": F.lit(status), **dict.fromkeys(COUNTERS, F.lit(0))}
    )


def _build_entries(
    runs: DataFrame,
    started_at: datetime,
    completed_at: datetime | None,
    message: Column,
) -> DataFrame:
    def to_ntz_literal(timestamp: datetime | None) -> Column:
        # Cast from a string, since a datetime literal would be shifted by the system time zone.
        return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")

    return runs.withColumns(
        {
            "started_at": to_ntz_literal(started_at),
            "completed_at": to_ntz_literal(completed_at),
            **snapshot_window(),
            "error_message": message,
            "event_id": F.lit(None),
        }
    ).to(schemas.STORED_LEDGER)
