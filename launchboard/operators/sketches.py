"""Approximate aggregates over the full history, shuffling fixed-size sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.functions.dates import release_bucket
from launchboard.functions.tags import GENRES, NAME_SEPARATOR, PLATFORMS

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
REACH_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
COMMON_LINEUP_SHARE = 0.0015

_TREE_REDUCE_FAN_IN = 1000


def estimate_distinct_titles(
    snapshots: DataFrame, precision: int = REACH_PRECISION
) -> DataFrame:
    """Count listings and estimate distinct titles per platform, by month and overall (``all``)."""
    monthly_sketches = (
        snapshots.withColumn("platform", F.explode(PLATFORMS.names()))
        .groupBy("platform", F.trunc("snapshot_date", "month").alias("month"))
        .agg(
            F.count("*").alias("listings"),
            F.hll_sketch_agg("game_id", precision).alias("sketch"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("platform", "period")
        .agg(
            F.sum("listings").alias("listings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_titles"),
        )
    )


def estimate_interest_quantiles(
    snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p90 and p99 of interest (``added``) per snapshot date and release bucket."""
    quantiles = F.percentile_approx("added", list(QUANTILES.values()), accuracy)
    return (
        snapshots.filter(F.isnotnull("added"))
        .groupBy("snapshot_date", release_bucket().alias("release_bucket"))
        .agg(
            F.count("*").alias("titles"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_frequent_lineups(
    snapshots: DataFrame, min_share: float = COMMON_LINEUP_SHARE
) -> DataFrame:
    """Find platform and genre combinations estimated to occur in at least ``min_share`` of rows.

    The error in each count is at most ``min_share / 3`` of the total row count.
    """
    lineup = F.to_json(
        F.array(
            *(
                F.array_join(tags.names(), NAME_SEPARATOR)
                for tags in (PLATFORMS, GENRES)
            )
        )
    )
    # A sketch with m counters has an error of at most 3.5 / m of its rows. Keeping only its top k
    # lineups undercounts any other lineup by at most 1 / k of its rows.
    top_k = F.lit(int(12 / min_share))
    max_items_tracked = F.lit(int(14 / min_share))
    top_lineups = F.call_function(
        "approx_top_k", F.col("lineup"), top_k, max_items_tracked
    )
    # Merge sketches per group of partitions (tree reduce), so no single task has to read them all.
    partition_group = F.floor(F.spark_partition_id() / _TREE_REDUCE_FAN_IN)
    total_rows = snapshots.agg(F.count("*")).scalar()
    names = F.from_json("item", "array<string>")
    return (
        snapshots.select(partition_group.alias("branch"), lineup.alias("lineup"))
        .groupBy("branch")
        .agg(top_lineups.alias("frequent"))
        .select(F.inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_listings"))
        .filter(F.col("approx_listings") >= total_rows * min_share)
        .select(
            names[0].alias("platform_names"),
            names[1].alias("genre_names"),
            "approx_listings",
        )
    )
