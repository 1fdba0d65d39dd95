"""Queries for ingesting landed API pages into the snapshot history and the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.jobs import ingest
from launchboard.operators import ledger, pages, records
from launchboard.plans import inputs
from launchboard.sources.service import CatalogService, summarize_page_attempts
from launchboard.sources.tables import read_table
from launchboard.sources.transport import RecordedTransport


def api_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded pagination chain with retries, and summarize the attempts per page."""
    responses = read_table(spark, data_dir, "api_pages")
    chains = responses.select(*pages.CHAIN_KEY).distinct()
    return summarize_page_attempts(
        CatalogService(RecordedTransport(responses)).fetch(chains)
    )


def fetch_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded run, store its fetch attempts, and record each failed run's cause."""
    responses = read_table(spark, data_dir, "api_pages")
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.import_ledger(read_table(spark, data_dir, "ingestion_runs"))
    service = CatalogService(RecordedTransport(responses))
    runs = responses.select(*pages.RUN_KEY)
    return ingest.record_fetch_failures(warehouse, service, runs.distinct())


def page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pagination chain's reachable pages, stop reason and unreachable pages."""
    return pages.summarize_page_chains(read_table(spark, data_dir, "api_pages"))


def shape_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid landed records into typed raw rows with lineage, defaults and canonical JSON."""
    return records.shape_records(read_table(spark, data_dir, "api_pages"))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records that cannot be loaded, with the invalid field and value."""
    return records.malformed_records(read_table(spark, data_dir, "api_pages"))


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles duplicated within a date, which would violate the history's unique key."""
    return records.find_key_conflicts(read_table(spark, data_dir, "api_pages"))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of the API results per date to detect schema drift."""
    return records.profile_schema_drift(read_table(spark, data_dir, "api_pages"))


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and record every landed run, load the valid ones, and return one row per run."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    return ingest.ingest_pages(warehouse, read_table(spark, data_dir, "api_pages"))


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite date partitions in a copy of the history with the landed runs, and read it back."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.import_history(inputs.snapshots(spark, data_dir))
    ingest.load_pages(warehouse.history, read_table(spark, data_dir, "api_pages"))
    return warehouse.history.read()


def run_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the run status events into a copy of the ledger, and return every run's state."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.import_ledger(read_table(spark, data_dir, "ingestion_runs"))
    warehouse.ledger.merge(
        read_table(spark, data_dir, "run_events"), ledger.apply_events
    )
    return warehouse.runs()


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and stored row counts per run to find incomplete and unrecorded loads."""
    runs = read_table(spark, data_dir, "ingestion_runs")
    return ledger.reconcile_row_counts(runs, inputs.snapshots(spark, data_dir))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load attempts, failures and durations per day, including days with no runs."""
    return ledger.compute_daily_health(read_table(spark, data_dir, "ingestion_runs"))
