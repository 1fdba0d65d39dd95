"""Queries that fit and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from launchboard.learning.critic_score import predict_critic_scores
from launchboard.learning.genre_suggestion import suggest_genres
from launchboard.learning.interest_forecast import backtest_interest
from launchboard.learning.release_slip import predict_slips
from launchboard.learning.segments import segment_titles
from launchboard.learning.tag_effects import compute_adjusted_ratings
from launchboard.plans import inputs


def adjusted_tag_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's and platform's effect on ratings, controlling for co-occurring tags."""
    return compute_adjusted_ratings(inputs.snapshots(spark, data_dir))


def critic_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a critic score for every current title."""
    return predict_critic_scores(inputs.read_current_snapshot(spark, data_dir))


def release_slip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each announced release slips, as of its first appearance."""
    return predict_slips(inputs.snapshots(spark, data_dir))


def interest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each title's multi-week interest forecast against the latest snapshot."""
    return backtest_interest(inputs.snapshots(spark, data_dir))


def genre_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every current title from its name, platforms and stores."""
    return suggest_genres(inputs.read_current_snapshot(spark, data_dir))


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current rated titles by reception, interest and platform count."""
    return segment_titles(inputs.read_current_snapshot(spark, data_dir))
