"""Predict the critic score, which is missing for most titles."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions.measures import log1p_count, positive_or_null
from launchboard.functions.tags import GENRES, PLATFORMS, qualified_names
from launchboard.learning import features
from launchboard.storage.scratch import checkpointed

DEFAULT_SCORE = 50.0
MAX_RATING = 5.0

# Vote count at which a rating gets half of the maximum confidence weight.
_HALF_CONFIDENCE_VOTES = 5
# Divided by the training row count, so regularization weakens as the data grows. It applies to
# unstandardized coefficients, which keeps those of rare tags near zero.
_L2_PENALTY = 50.0


def predict_critic_scores(snapshot_df: DataFrame) -> DataFrame:
    """Predict each title's critic score using ridge regression on ratings, interest and tags."""
    numeric_features = _numeric_features()
    titles_df = checkpointed(
        features.repartition_evenly(snapshot_df).select(
            "game_id",
            features.assign_split(F.isnotnull("metacritic")).alias("split"),
            "metacritic",
            qualified_names(GENRES, PLATFORMS).alias("tokens"),
            *(value.alias(name) for name, value in numeric_features.items()),
        )
    )
    train_df = features.filter_training_rows(titles_df)
    train_count, min_score, max_score = train_df.agg(
        F.count("*"), F.min("metacritic"), F.max("metacritic")
    ).first()
    if min_score == max_score:
        scored_df = titles_df.withColumn(
            "prediction", F.lit(float(min_score) if train_count else DEFAULT_SCORE)
        )
    else:
        titles_df = features.with_features(titles_df, numeric_features)
        regression = LinearRegression(
            labelCol="metacritic",
            regParam=_L2_PENALTY / train_count,
            standardization=False,
        )
        scored_df = regression.fit(features.filter_training_rows(titles_df)).transform(
            titles_df
        )
    clamped_score = F.greatest(F.lit(0.0), F.least("prediction", F.lit(100.0)))
    return scored_df.select(
        "game_id",
        "split",
        "metacritic",
        F.round(clamped_score, features.ROUNDING_DECIMALS).alias("predicted_score"),
    )


def _numeric_features() -> dict[str, Column]:
    is_rated = F.isnotnull(positive_or_null("rating"))
    rating_gap = F.greatest(MAX_RATING - positive_or_null("rating"), F.lit(0.0))
    votes = F.when(is_rated, F.greatest("ratings_count", F.lit(0.0))).otherwise(0.0)
    confidence = votes / (votes + _HALF_CONFIDENCE_VOTES)
    return {
        "is_rated": is_rated.cast("double"),
        "shortfall": rating_gap,
        "trust": confidence,
        "trusted_shortfall": confidence * rating_gap,
        "log_added": log1p_count("added"),
    }
