"""Data quality tests and profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.jobs import audit, ingest, layers, publish
from launchboard.operators import profiling, quality
from launchboard.operators.rules import MODEL_RULES, SOURCE_RULES
from launchboard.plans import inputs
from launchboard.sources.tables import read_table


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and run the pre-publish quality checks, returning one row per rule."""
    warehouse = inputs.create_empty_warehouse(spark)
    games = inputs.read_current_games(spark, data_dir)
    layers.rebuild_marts(warehouse, games)
    return publish.build_gate_report(warehouse, games)


def source_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the source data tests on the full history and the ledger, returning one row per rule."""
    return quality.evaluate_rules(SOURCE_RULES, _read_raw_tables(spark, data_dir))


def model_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model data tests not covered by the quality gate, returning one row per rule."""
    return quality.evaluate_rules(
        MODEL_RULES, _build_model_views(spark, data_dir)
    ).drop("rows_affected")


def warehouse_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed dates into a warehouse, rebuild its marts, and run every rule on it."""
    warehouse = inputs.create_seeded_warehouse(spark, data_dir)
    ingest.ingest_pages(warehouse, read_table(spark, data_dir, "api_pages"))
    layers.rebuild_marts(warehouse, layers.read_latest_games(warehouse))
    return audit.audit_warehouse(warehouse)


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the source and model data tests, for troubleshooting."""
    relations = _read_raw_tables(spark, data_dir) | _build_model_views(spark, data_dir)
    return quality.find_failing_values([*SOURCE_RULES, *MODEL_RULES], relations)


def typed_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date and timestamp strings in the history and the catalog that fail a strict cast."""
    titles = read_table(spark, data_dir, "title_catalog")
    return profiling.audit_failed_casts(inputs.snapshots(spark, data_dir), titles)


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload column completeness per date and release bucket, flagging empty columns."""
    return profiling.profile_column_completeness(inputs.snapshots(spark, data_dir))


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_names = ("game_snapshots", "ingestion_runs")
    return {name: read_table(spark, data_dir, name) for name in table_names}


def _build_model_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    games = inputs.read_current_games(spark, data_dir)
    runs = read_table(spark, data_dir, "ingestion_runs")
    return layers.build_base_models(games, runs) | layers.build_intermediate_models(
        games
    )
