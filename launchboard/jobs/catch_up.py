"""Load missed and refetched dates, validating and publishing each from its own snapshot."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.jobs import QualityGateFailed, ingest, layers, publish
from launchboard.operators.ledger import COUNTERS
from launchboard.operators.models import TITLE_PAGE_PREFIX, base_games
from launchboard.operators.pages import RUN_KEY
from launchboard.schemas import LONG, STRING, struct_of
from launchboard.sinks.digest import DEFAULT_SOURCE
from launchboard.storage.warehouse import Warehouse


@dataclass(frozen=True)
class DayOutcome:
    """The outcome of processing one date: ``load_failed``, ``gate_failed`` or ``published``."""

    outcome: str
    gate_failures: int | None = None
    reports: publish.PublishedReports | None = None


@dataclass(frozen=True)
class CatchUpResult:
    """The status of each ingestion run and the outcome of each date."""

    verdicts: DataFrame
    days: dict[date, DayOutcome]

    def unpublished(self) -> list[date]:
        """Return the dates for which no reports were published."""
        return [
            day for day, day_result in self.days.items() if day_result.reports is None
        ]

    def summary(self) -> DataFrame:
        """Return one row per run with its status, counters and the outcome of its date."""
        outcome_col = F.lit(None).cast(
            struct_of(outcome=STRING, gate_failures=LONG, rows_exported=LONG)
        )
        for day, day_result in self.days.items():
            outcome_struct = F.struct(
                F.lit(day_result.outcome).alias("outcome"),
                F.lit(day_result.gate_failures).alias("gate_failures"),
                F.lit(day_result.reports and day_result.reports.calendar_rows).alias(
                    "rows_exported"
                ),
            )
            outcome_col = F.when(
                F.col("snapshot_date") == day, outcome_struct
            ).otherwise(outcome_col)
        runs_df = self.verdicts.withColumn("day", outcome_col)
        return runs_df.select(*RUN_KEY, "status", *COUNTERS, "day.*")


def catch_up(
    warehouse: Warehouse,
    responses_df: DataFrame,
    reports_dir: str,
    dates: Collection[date] | None = None,
    page_prefix: str = TITLE_PAGE_PREFIX,
    source_line: str = DEFAULT_SOURCE,
) -> CatchUpResult:
    """Load landed runs for ``dates`` (default: all) in one batch, then validate and publish each.

    A failed date publishes nothing and does not block other dates. A date that fails the quality
    gate stays loaded. Only the latest stored date updates the current marts; earlier dates are
    written to separate marts.
    """
    if dates is not None:
        responses_df = responses_df.filter(F.col("snapshot_date").isin(list(dates)))
    verdicts_df = ingest.ingest_pages(warehouse, responses_df)
    load_status_df = verdicts_df.groupBy("snapshot_date").agg(
        F.bool_or(F.col("status") == "succeeded")
    )
    is_loaded_by_date = dict.fromkeys(dates or (), False) | dict(
        load_status_df.collect()
    )

    def process_date(day: date) -> DayOutcome:
        if not is_loaded_by_date[day]:
            return DayOutcome("load_failed")
        as_of_warehouse = warehouse.as_of(day)
        games_df = base_games(warehouse.history.read_dates([day]), page_prefix)
        layers.rebuild_marts(as_of_warehouse, games_df)
        try:
            publish.enforce_gate(as_of_warehouse, games_df)
        except QualityGateFailed as error:
            return DayOutcome("gate_failed", error.row_count)
        reports = publish.export_reports(as_of_warehouse, reports_dir, day, source_line)
        return DayOutcome("published", 0, reports)

    return CatchUpResult(
        verdicts_df, {day: process_date(day) for day in sorted(is_loaded_by_date)}
    )
