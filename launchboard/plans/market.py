"""Market analysis queries on release timing, platform and store coverage, and competition."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.operators import competition, market, similarity
from launchboard.plans import inputs


def monthly_release_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up release counts and ratings by month and primary platform, with subtotals."""
    return market.build_monthly_rollup(inputs.read_current_snapshot(spark, data_dir))


def store_platform_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each platform's titles that each store lists, and lists exclusively."""
    return market.compute_store_coverage(inputs.read_current_snapshot(spark, data_dir))


def genre_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure genre pair co-occurrence relative to chance, with the ratings of those titles."""
    return market.compute_genre_affinity(inputs.read_current_snapshot(spark, data_dir))


def platform_port_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's release lag for titles first released on another platform."""
    return market.compute_port_lag(inputs.read_current_snapshot(spark, data_dir))


def daily_release_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily releases per platform, including zero-count days and a rolling weekly total."""
    return market.compute_daily_release_counts(
        inputs.read_current_snapshot(spark, data_dir)
    )


def critic_user_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between critic scores and user ratings within each genre."""
    return market.compute_critic_agreement(inputs.snapshots(spark, data_dir))


def frequent_platform_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of platforms on which titles frequently ship together (frequent itemsets)."""
    return market.find_platform_bundles(inputs.snapshots(spark, data_dir))


def release_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upcoming titles' competitors: same primary platform, shared genre, due within a week."""
    return competition.release_competition(
        inputs.read_current_snapshot(spark, data_dir)
    )


def comparable_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five rated releases most similar to each upcoming title, to gauge its reception."""
    return similarity.find_comparable_titles(
        inputs.read_current_snapshot(spark, data_dir)
    )
