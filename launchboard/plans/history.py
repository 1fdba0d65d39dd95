"""Queries across all snapshot dates."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.jobs.backfill import backfill_calendar
from launchboard.operators import history, relisting, sketches
from launchboard.plans import inputs


def calendar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the release calendar for every snapshot date into one mart, and read it back."""
    mart = inputs.create_empty_warehouse(spark).calendar_history
    return backfill_calendar(mart, inputs.snapshots(spark, data_dir))


def title_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a table of title versions with validity periods (SCD Type 2)."""
    versions = history.title_versions(inputs.snapshots(spark, data_dir))
    return inputs.create_empty_warehouse(spark).title_versions.rebuild(versions)


def window_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the briefing's five release windows for every snapshot date."""
    return history.build_range_history(inputs.snapshots(spark, data_dir))


def top_title_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track both top-ten rankings over time, with each title's previous rank and streak length."""
    return history.top_title_movement(inputs.snapshots(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added, removed or changed between consecutive snapshots."""
    return history.snapshot_diff(inputs.snapshots(spark, data_dir))


def release_date_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every release date that was delayed, moved earlier, announced or withdrawn."""
    return history.release_date_moves(inputs.snapshots(spark, data_dir))


def slip_rate_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and by how much announced release dates slip on each platform."""
    return history.compute_slip_rates(inputs.snapshots(spark, data_dir))


def bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions among unannounced, upcoming, recent and absent between snapshot dates."""
    return history.bucket_transitions(inputs.snapshots(spark, data_dir))


def interest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upcoming title's interest growth against a baseline at least a week earlier."""
    return history.interest_momentum(inputs.snapshots(spark, data_dir))


def launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interest and ratings by genre and week relative to release."""
    return history.launch_curve(inputs.snapshots(spark, data_dir))


def tag_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build platform, genre, store and age-rating dimensions, showing ids with multiple names."""
    return history.tag_dimensions(inputs.snapshots(spark, data_dir))


def relisted_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids under which the same title was relisted, so that it can be deduplicated."""
    return relisting.find_relisted_groups(inputs.snapshots(spark, data_dir))


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles on each platform, per month and overall."""
    return sketches.estimate_distinct_titles(inputs.snapshots(spark, data_dir))


def approx_interest_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of interest per snapshot date and release bucket."""
    return sketches.estimate_interest_quantiles(inputs.snapshots(spark, data_dir))


def approx_common_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent platform and genre combinations, with approximate counts."""
    return sketches.estimate_frequent_lineups(inputs.snapshots(spark, data_dir))
