"""Cluster rated titles by rating, interest, vote count and platform count using k-means."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions.measures import log1p_count, positive_or_null
from launchboard.functions.tags import PLATFORMS
from launchboard.learning.features import ROUNDING_DECIMALS, repartition_evenly
from launchboard.storage.scratch import checkpointed

NUM_SEGMENTS = 6
SEED = 7

_FEATURES = ("rating", "log_added", "log_votes", "log_platforms")
_MAX_ITERATIONS = 200
# K-means has converged when at most this fraction of titles is closer to another centroid.
_REASSIGNMENT_TOLERANCE = 0.01


def segment_titles(
    snapshot_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each rated title's k-means segment, ranked by size, and its distance to the centroid.

    Features are standardized to zero mean and unit variance so that they carry equal weight.
    """
    titles_df = checkpointed(
        repartition_evenly(
            snapshot_df.filter(F.isnotnull(positive_or_null("rating")))
        ).select(
            "game_id",
            "rating",
            log1p_count("added").alias("log_added"),
            log1p_count("ratings_count").alias("log_votes"),
            log1p_count(F.size(PLATFORMS.names())).alias("log_platforms"),
        )
    )
    scaled_df, row_count = _standardize_features(titles_df)
    if row_count == 0:
        return _rank_segments_with_distances(
            scaled_df.withColumn("prediction", F.lit(0))
        )
    return _rank_segments_with_distances(
        _run_lloyd_iterations(
            scaled_df, _init_centroids(scaled_df, num_segments), row_count
        )
    )


def _squared_distance_sql(centre: tuple[float, ...]) -> str:
    diffs = (
        f"({name} - {value!r}D)" for name, value in zip(_FEATURES, centre, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _centroid_distances(centroids: list[tuple]) -> Column:
    return F.expr(f"array({', '.join(map(_squared_distance_sql, centroids))})")


def _nearest_centroid(centroids: list[tuple]) -> Column:
    distances = _centroid_distances(centroids)
    return F.array_position(distances, F.array_min(distances))


def _init_centroids(titles_df: DataFrame, num_segments: int) -> list[tuple]:
    """Initialize centroids with k-means++, sampling by id hash so partitioning has no effect."""
    centroids = []
    for draw in range(num_segments):
        uniform_sample = (
            F.hash("game_id", F.lit(SEED), F.lit(draw)) + 2**31 + 0.5
        ) / 2**32
        weight = F.array_min(_centroid_distances(centroids)) if centroids else F.lit(1)
        priority = F.struct(weight / -F.log(uniform_sample), "game_id")
        centroids.append(
            tuple(titles_df.agg(F.max_by(F.array(*_FEATURES), priority)).first()[0])
        )
    return centroids


def _run_lloyd_iterations(
    titles_df: DataFrame, centroids: list[tuple], row_count: int
) -> DataFrame:
    """Add each title's segment as ``prediction``, running one aggregation per Lloyd iteration."""
    means = [F.round(F.avg(name), ROUNDING_DECIMALS) for name in _FEATURES]
    previous_assignment = F.lit(0)
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        assigned_df = titles_df.withColumns(
            {"prediction": previous_assignment, "nearest": nearest}
        )
        reassigned_count = F.count_if(F.col("prediction") != F.col("nearest"))
        segment_stats = sorted(
            assigned_df.groupBy("nearest").agg(reassigned_count, *means).collect()
        )
        if sum(row[1] for row in segment_stats) <= _REASSIGNMENT_TOLERANCE * row_count:
            return assigned_df
        centroids = [row[2:] for row in segment_stats]
        previous_assignment = nearest
    raise ArithmeticError(
        f"The segments did not settle in {_MAX_ITERATIONS} iterations."
    )


def _standardize_features(titles_df: DataFrame) -> tuple[DataFrame, int]:
    def summarize_feature(name: str) -> Column:
        return F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))

    row_count, *feature_stats = titles_df.agg(
        F.count("*"), *map(summarize_feature, _FEATURES)
    ).first()
    scaled_cols = {
        name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            _FEATURES, feature_stats, strict=True
        )
    }
    return titles_df.withColumns(scaled_cols), row_count


def _rank_segments_with_distances(assigned_df: DataFrame) -> DataFrame:
    centroid = F.struct(*(F.avg(name).alias(name) for name in _FEATURES))
    sort_key = F.struct(-F.col("size"), "least_id", "prediction", "mean")
    # One row per segment.
    segments_df = (
        assigned_df.groupBy("prediction")
        .agg(
            F.count("*").alias("size"),
            F.min("game_id").alias("least_id"),
            centroid.alias("mean"),
        )
        .agg(F.sort_array(F.collect_list(sort_key)).alias("segments"))
        .select(F.posexplode("segments").alias("index", "segment"))
        .select(
            "segment.prediction",
            "segment.mean",
            (F.col("index") + 1).alias("segment_no"),
        )
    )
    squared_diffs = ((F.col(name) - F.col(f"mean.{name}")) ** 2 for name in _FEATURES)
    return assigned_df.join(F.broadcast(segments_df), "prediction").select(
        "game_id", "segment_no", F.sqrt(reduce(add, squared_diffs)).alias("distance")
    )
