"""Queries for the data models of the latest snapshot, from base views to marts."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.jobs import layers
from launchboard.operators import models, rankings
from launchboard.plans import inputs
from launchboard.sources.tables import read_table


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified raw rows of the latest snapshot date."""
    return inputs.read_current_snapshot(spark, data_dir)


def base_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current titles with standardized names and types, defaults, URL and age rating."""
    return inputs.read_current_games(spark, data_dir)


def base_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingestion run in the ledger."""
    return models.base_runs(read_table(spark, data_dir, "ingestion_runs"))


def platform_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each current title's platform list into one row per entry."""
    return models.platform_bridge(inputs.read_current_snapshot(spark, data_dir))


def genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each current title's genre list into one row per entry."""
    return models.genre_bridge(inputs.read_current_snapshot(spark, data_dir))


def store_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each current title's store list into one row per entry."""
    return models.store_bridge(inputs.read_current_snapshot(spark, data_dir))


def release_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify current titles as recent, upcoming or unannounced, with month and day offset."""
    return models.release_cohorts(inputs.read_current_games(spark, data_dir))


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current title's primary platform and sorted platform list."""
    return models.platform_summary(inputs.read_current_snapshot(spark, data_dir))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current title's sorted genre list."""
    return models.genre_summary(inputs.read_current_snapshot(spark, data_dir))


def platform_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each current title's platforms by name, showing how its primary platform is chosen."""
    return models.rank_platforms(inputs.read_current_snapshot(spark, data_dir))


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar mart: each current title with its bucket, offset, platforms and genres."""
    calendar = models.release_calendar(inputs.read_current_games(spark, data_dir))
    return inputs.create_empty_warehouse(spark).calendar.rebuild(calendar)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of the ten top-rated recent and ten most anticipated upcoming releases."""
    ranked_titles = rankings.top_titles(inputs.read_current_games(spark, data_dir))
    return inputs.create_empty_warehouse(spark).top_titles.rebuild(ranked_titles)


def build_model_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base, intermediate and mart layers, and return row counts for all ten models."""
    warehouse = inputs.create_empty_warehouse(spark)
    games = inputs.read_current_games(spark, data_dir)
    runs = read_table(spark, data_dir, "ingestion_runs")
    return layers.compute_model_counts(
        {
            layer: layers.build_layer(warehouse, layer, games, runs)
            for layer in layers.LAYERS
        }
    )
