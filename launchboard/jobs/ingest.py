"""Load snapshots into the history table and record every run in the ledger."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.jobs import LoadRejected
from launchboard.operators import catalog as catalog_ops
from launchboard.operators import ledger, loads, quality
from launchboard.operators.groups import join_skewed, make_upsert
from launchboard.operators.pages import MAX_ATTEMPTS, RUN_KEY
from launchboard.operators.rules import LOAD_RULES
from launchboard.sources.page_files import read_page_files
from launchboard.sources.service import (
    CatalogService,
    to_landed_responses,
    find_fetch_failures,
)
from launchboard.storage.scratch import checkpointed, staged
from launchboard.storage.tables import DatePartitionedTable, FullRefreshTable
from launchboard.storage.warehouse import Warehouse

PAGE_RESULTS_SCHEMA = schemas.struct_of(
    schemas.GAME_SNAPSHOTS, result_no=schemas.INT, is_malformed=schemas.BOOLEAN
)
UNREADABLE_PAGES_SCHEMA = schemas.struct_of(
    snapshot_date=schemas.DATE,
    run_id=schemas.STRING,
    segment=schemas.STRING,
    page_number=schemas.INT,
)


@dataclass(frozen=True)
class LandingResult:
    """Page results from the valid folders, and the failing page of each failed folder."""

    results: DataFrame
    failed_folders: DataFrame


def load_pages(
    history: DatePartitionedTable,
    responses_df: DataFrame,
    max_pages: int | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Validate the landed runs and overwrite each date partition that has a valid run.

    Dates whose runs all failed keep their existing rows. Returns the outcome of each run.
    """
    with staged(
        history.spark, loads.build_candidate_rows(responses_df, max_attempts)
    ) as candidates_df:
        outcomes_df, accepted_df = loads.finalize_runs(candidates_df, max_pages)
        history.replace_dates(accepted_df)
    return outcomes_df


def load_rows(history: DatePartitionedTable, snapshot_df: DataFrame) -> None:
    """Overwrite date partitions with snapshot rows, rejecting empty loads and duplicate titles."""
    failed_rules = (
        quality.evaluate_rules(LOAD_RULES, {"load": snapshot_df})
        .filter(F.col("failures") > 0)
        .collect()
    )
    if failed_rules:
        raise LoadRejected(f"The load breaks {quality.format_failures(failed_rules)}.")
    history.replace_dates(snapshot_df)


def ingest_pages(
    warehouse: Warehouse, responses_df: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Load landed responses for any number of runs and dates, and return one outcome per run."""
    runs_df = checkpointed(responses_df.select(*RUN_KEY).distinct())
    return _load_with_ledger(
        warehouse,
        runs_df,
        lambda: load_pages(warehouse.history, responses_df, max_pages),
    )


def ingest_from_service(
    warehouse: Warehouse,
    service: CatalogService,
    as_of: date,
    run_id: str | None = None,
) -> DataFrame:
    """Fetch and load both segments for a date as a single run, and return the run's outcome.

    Every fetch attempt is stored. If a page cannot be fetched, the ledger records the error.
    """
    run_df = _build_single_run_df(warehouse.spark, as_of, run_id or str(uuid.uuid4()))
    policy = service.policy

    def fetch_and_load() -> DataFrame:
        attempts_df = _fetch_and_log_attempts(warehouse, service, run_df)
        responses_df = to_landed_responses(attempts_df)
        outcome_df = load_pages(
            warehouse.history, responses_df, policy.max_pages, policy.attempts
        )
        errors_df = find_fetch_failures(attempts_df).select(*RUN_KEY, "error_message")
        return checkpointed(outcome_df.join(errors_df, list(RUN_KEY), "left"))

    return _load_with_ledger(warehouse, run_df, fetch_and_load)


def record_fetch_failures(
    warehouse: Warehouse, service: CatalogService, runs_df: DataFrame
) -> DataFrame:
    """Fetch runs without loading them, upsert the failures into the ledger, and return them."""
    started_at = _utc_now()
    failures_df = checkpointed(
        find_fetch_failures(_fetch_and_log_attempts(warehouse, service, runs_df))
    )
    entries_df = ledger.build_aborted_entries(
        failures_df, started_at, _utc_now(), F.col("error_message")
    )
    warehouse.ledger.merge(entries_df, make_upsert("run_id"))
    return failures_df


def ingest_catalog(
    warehouse: Warehouse,
    catalog_df: DataFrame,
    as_of: date,
    max_pages: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract a date's snapshot from a full catalog, load it as one run, and return the outcome."""
    run_id = run_id or str(uuid.uuid4())

    def extract_and_load() -> DataFrame:
        titles_df = catalog_ops.paginate(
            catalog_ops.assign_segments(catalog_df, as_of), max_pages=max_pages
        )
        load_rows(warehouse.history, catalog_ops.to_snapshot_rows(titles_df, run_id))
        return checkpointed(
            loads.count_loaded_runs(warehouse.history.read_dates([as_of]))
        )

    return _load_with_ledger(
        warehouse,
        _build_single_run_df(warehouse.spark, as_of, run_id),
        extract_and_load,
    )


def land_page_files(
    spark: SparkSession, pages_dir: str, output_dir: str
) -> LandingResult:
    """Write the results in recorded page files to a table for inspection before loading.

    Malformed and duplicate results are kept. A folder is excluded if its pagination reaches an
    unreadable file.
    """
    results_table = FullRefreshTable(
        spark, output_dir, "page_results", PAGE_RESULTS_SCHEMA
    )
    failures_table = FullRefreshTable(
        spark, output_dir, "failed_folders", UNREADABLE_PAGES_SCHEMA
    )
    with staged(
        spark, loads.build_candidate_rows(read_page_files(spark, pages_dir))
    ) as candidates_df:
        pages_df = loads.get_reachable_pages(candidates_df)
        failed_folders_df = failures_table.rebuild(
            pages_df.filter(F.col("outcome") == "failed")
        )
        valid_pages_df = pages_df.join(failed_folders_df, list(RUN_KEY), "left_anti")
        return LandingResult(
            results_table.rebuild(
                loads.get_page_results(candidates_df, valid_pages_df)
            ),
            failed_folders_df,
        )


def _fetch_and_log_attempts(
    warehouse: Warehouse, service: CatalogService, runs_df: DataFrame
) -> DataFrame:
    """Fetch the runs and overwrite their stored attempts. Response bodies are not stored."""

    def replace_runs(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return join_skewed(existing_df, runs_df, RUN_KEY, "left_anti").unionByName(
            new_df
        )

    attempts_df = service.fetch_runs(runs_df)
    warehouse.fetch_attempts.merge(attempts_df.drop("body"), replace_runs)
    return attempts_df


def _load_with_ledger(
    warehouse: Warehouse, runs_df: DataFrame, load_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Mark the runs as started in the ledger, load them, then mark them completed or aborted."""

    def record_final_status(entries_df: DataFrame) -> None:
        warehouse.ledger.merge(entries_df, make_upsert("run_id"), moves_rows=False)

    started_at = _utc_now()
    warehouse.ledger.merge(
        ledger.build_started_entries(runs_df, started_at), make_upsert("run_id")
    )
    try:
        outcomes_df = load_fn()
    except Exception as error:
        record_final_status(
            ledger.build_aborted_entries(
                runs_df, started_at, _utc_now(), f"{type(error).__name__}: {error}"
            )
        )
        raise
    record_final_status(
        ledger.build_completed_entries(outcomes_df, started_at, _utc_now())
    )
    return outcomes_df


def _build_single_run_df(spark: SparkSession, as_of: date, run_id: str) -> DataFrame:
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.lit(as_of).alias("snapshot_date"), F.lit(run_id).alias("run_id")
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
