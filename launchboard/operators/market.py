"""Market analytics: release aggregates by month, day, platform, storefront and genre.

The data is skewed: most titles share one platform, and many share one placeholder release date.
Titles are therefore pre-aggregated by platform, genre or day before any join or window function.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchboard.functions.dates import HORIZON_DAYS, days_between, is_upcoming
from launchboard.functions.measures import (
    pooled_rating,
    positive_or_null,
    positive_count,
    rating_partial_aggregates,
)
from launchboard.functions.tags import (
    GENRES,
    PLATFORMS,
    STORES,
    UNKNOWN_PLATFORM,
    primary_platform,
)
from launchboard.functions.text import parse_strict_date
from launchboard.operators.history import get_latest_title_rows
from launchboard.storage.scratch import checkpointed

ALL = "*"
BUNDLE_MIN_TITLES = 5
BUNDLE_MIN_PERCENT = 1


def build_monthly_rollup(snapshot: DataFrame) -> DataFrame:
    """Aggregate counts and mean ratings by release month and primary platform, with subtotals."""
    month = F.coalesce(F.date_format("released", "yyyy-MM"), F.lit("tba"))
    # Pre-aggregate, because the cube replicates its input once per grouping set.
    partial_aggregates = snapshot.groupBy(
        month.alias("month"), primary_platform(PLATFORMS.names()).alias("platform")
    ).agg(
        F.count("*").alias("titles"),
        *rating_partial_aggregates(),
        positive_count("metacritic").alias("scored"),
        F.sum(positive_or_null("metacritic")).alias("score_sum"),
        F.sum(F.zeroifnull("added")).alias("added"),
    )
    grains = F.lit(["month_platform", "month", "platform", "total"])
    return (
        partial_aggregates.cube("month", "platform")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("titles").alias("titles"),
            F.sum("rated").alias("rated_titles"),
            pooled_rating().alias("avg_rating"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("avg_metacritic"),
            F.sum("added").alias("total_added"),
        )
        .select(
            "grain",
            F.coalesce("month", F.lit(ALL)).alias("release_month"),
            F.coalesce("platform", F.lit(ALL)).alias("primary_platform"),
            "titles",
            "rated_titles",
            "avg_rating",
            "avg_metacritic",
            "total_added",
        )
    )


def compute_store_coverage(snapshot: DataFrame) -> DataFrame:
    """Compute each storefront's share of a platform's titles and its number of exclusives."""
    # Append a null store to every title to compute the platform total in the same pass.
    stores_with_null = F.concat("stores", F.array(F.lit(None).cast("string")))
    platform_total = F.max(F.when(F.isnull("store"), F.col("titles"))).over(
        Window.partitionBy("platform")
    )
    return (
        snapshot.withColumn("stores", STORES.names())
        .withColumn("platform", F.explode(PLATFORMS.names()))
        .withColumn("store", F.explode(stores_with_null))
        .groupBy("platform", "store")
        .agg(
            F.count("*").alias("titles"),
            F.count_if(F.size("stores") == 1).alias("exclusive_titles"),
            F.count_if(is_upcoming()).alias("upcoming_titles"),
        )
        .withColumn("platform_titles", platform_total)
        .filter(F.isnotnull("store"))
        .withColumn("coverage", F.col("titles") / F.col("platform_titles"))
    )


def compute_genre_affinity(snapshot: DataFrame) -> DataFrame:
    """Compute the title count, lift and mean rating for each pair of co-occurring genres."""
    # Self-pairs give the per-genre counts. Counting each title under its first genre gives the total.
    remaining_genres = F.slice("genres", F.col("index") + 1, F.size("genres"))
    pairs = checkpointed(
        snapshot.groupBy(GENRES.column)
        .agg(F.count("*").alias("titles"), *rating_partial_aggregates())
        .withColumn("genres", GENRES.names())
        .select("*", F.posexplode_outer("genres").alias("index", "genre_a"))
        .withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum(F.when(F.col("index") == 0, F.col("titles"))).alias("as_first"),
            F.sum("titles").alias("titles"),
            pooled_rating().alias("avg_rating"),
        )
    )
    self_pairs = pairs.filter(F.col("genre_a") == F.col("genre_b"))
    total_titles = self_pairs.agg(F.sum("as_first").cast("double")).scalar()

    def get_genre_counts(genre_column: str) -> DataFrame:
        return self_pairs.select(
            genre_column, F.col("titles").cast("double").alias(f"{genre_column}_titles")
        )

    lift = (
        F.col("titles")
        * total_titles
        / (F.col("genre_a_titles") * F.col("genre_b_titles"))
    )
    return (
        pairs.filter(F.col("genre_a") < F.col("genre_b"))
        .join(get_genre_counts("genre_a"), "genre_a")
        .join(get_genre_counts("genre_b"), "genre_b")
        .select("genre_a", "genre_b", "titles", lift.alias("lift"), "avg_rating")
    )


def compute_port_lag(snapshot: DataFrame) -> DataFrame:
    """Compute each platform's lag in days behind a title's first release.

    Only titles with release dates on multiple platforms are included.
    """
    entries = F.transform(
        PLATFORMS.elements(),
        lambda element: F.struct(
            PLATFORMS.tag_of(element)["name"].alias("platform"),
            parse_strict_date(element["released_at"]).alias("day"),
        ),
    )
    dated_entries = F.filter(
        entries, lambda entry: (entry["platform"] != "") & entry["day"].isNotNull()
    )
    # The array is sorted by platform and day, so a platform's first entry is its earliest.
    earliest_per_platform = F.filter(
        "dated",
        lambda entry, index: ~entry["platform"].eqNullSafe(
            F.get("dated", index - 1)["platform"]
        ),
    )
    lag_days = days_between("first_day", "day")
    return (
        snapshot.select(F.sort_array(dated_entries).alias("dated"))
        .select(
            F.array_min("dated.day").alias("first_day"),
            earliest_per_platform.alias("launches"),
        )
        .select(
            "first_day", F.inline(F.when(F.size("launches") > 1, F.col("launches")))
        )
        .groupBy("platform")
        .agg(
            F.count("*").alias("titles"),
            F.count_if(lag_days == 0).alias("first_wave"),
            F.avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            # The median's aggregation buffer holds one counter per distinct lag, not per title.
            F.median(F.when(lag_days > 0, lag_days)).alias("median_late_days"),
        )
    )


def compute_daily_release_counts(
    snapshot: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count releases per platform for every day in the horizon, with 7-day and running totals."""
    day_offset = F.datediff("released", "snapshot_date")
    interest_sort_key = F.struct(
        F.isnull("added"), -F.col("added").cast("bigint"), "game_id"
    )
    release_days = (
        snapshot.filter(day_offset.between(-horizon_days, horizon_days))
        .withColumn("platform", F.explode_outer(PLATFORMS.names()))
        .fillna(UNKNOWN_PLATFORM, ["platform"])
        .groupBy("platform", "snapshot_date", day_offset.alias("busy_day"))
        .agg(
            F.count("*").alias("releases"),
            F.min_by("game_id", interest_sort_key).alias("top_id"),
        )
    )
    # Fill date gaps: each release day generates the empty days after it, and the first one also
    # generates those before it.
    release_day_window = Window.partitionBy("platform").orderBy("busy_day")
    start = F.when(
        F.row_number().over(release_day_window) > 1, F.col("busy_day")
    ).otherwise(-horizon_days)
    end = F.lead("busy_day", default=horizon_days + 1).over(release_day_window) - 1
    is_release_day = F.col("day") == F.col("busy_day")
    daily_window = Window.partitionBy("platform").orderBy("day")
    return (
        release_days.withColumn("days", F.sequence(start, end))
        .withColumn("day", F.explode("days"))
        .withColumn("titles", F.when(is_release_day, F.col("releases")).otherwise(0))
        .select(
            "platform",
            F.date_add("snapshot_date", "day").alias("release_date"),
            "titles",
            F.sum("titles").over(daily_window.rowsBetween(-6, 0)).alias("titles_7d"),
            F.sum("titles").over(daily_window).alias("titles_to_date"),
            F.when(is_release_day, F.col("top_id")).alias("top_game_id"),
        )
    )


def compute_critic_agreement(snapshots: DataFrame) -> DataFrame:
    """Compare critic and user scores per genre, using each title's latest row."""
    user_score = F.col("rating") * 20
    critic_score = F.col("metacritic")
    both_have_variance = (F.min(user_score) < F.max(user_score)) & (
        F.min(critic_score) < F.max(critic_score)
    )
    stddev_product = F.stddev_pop(user_score) * F.stddev_pop(critic_score)
    return (
        get_latest_title_rows(snapshots, "rating", "metacritic", GENRES.column)
        .filter(F.isnotnull(positive_or_null("rating")) & (critic_score > 0))
        .withColumn("genre", F.explode(GENRES.names()))
        .groupBy("genre")
        .agg(
            F.count("*").alias("titles"),
            F.avg(user_score).alias("avg_user_score"),
            F.avg(critic_score).alias("avg_critic_score"),
            F.avg(F.abs(user_score - critic_score)).alias("mean_abs_gap"),
            F.when(
                both_have_variance,
                F.try_divide(F.covar_pop(user_score, critic_score), stddev_product),
            ).alias("correlation"),
        )
    )


def find_platform_bundles(
    snapshots: DataFrame,
    min_titles: int = BUNDLE_MIN_TITLES,
    min_percent: int = BUNDLE_MIN_PERCENT,
) -> DataFrame:
    """Find frequent itemsets of two or more platforms that titles are released on together.

    FP-growth extends only frequent itemsets, so a title on dozens of platforms is never expanded
    into all of its subsets.
    """
    baskets = checkpointed(
        get_latest_title_rows(snapshots, PLATFORMS.column).select(
            PLATFORMS.names().alias("items")
        )
    ).filter(F.size("items") > 0)
    basket_count = baskets.count()
    min_count = max(min_titles, -(-basket_count * min_percent // 100))
    if basket_count < min_count:
        frequent_itemsets = baskets.withColumn("freq", F.lit(0).cast("bigint")).limit(0)
    else:
        # Subtract 0.5 so that rounding the support up to a count cannot exceed min_count.
        frequent_itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return frequent_itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), " + ").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("titles"),
        (F.col("freq") / basket_count).alias("support"),
    )
