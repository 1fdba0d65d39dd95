"""Count each upcoming title's rivals without an all-pairs self-join.

A rival has the same primary platform, shares at least one genre and is released within a week.
Titles with the same platform, release date and genres are equivalent, so they are pre-aggregated
into one *cell*, which keeps dates with many releases from adding cost.

The number of titles sharing any of a cell's genres is computed by inclusion-exclusion over counts
per genre subset. A cell's subset count is independent of the number of nearby releases, but doubles
with each genre. Cells with long genre lists are therefore compared pairwise with nearby cells
instead, unless there are so many of them that the pairs would produce more rows than the subsets.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from launchboard.functions.dates import is_upcoming
from launchboard.functions.tags import GENRES, PLATFORMS, primary_platform
from launchboard.operators.groups import join_skewed
from launchboard.storage.scratch import checkpointed

COMPETITION_WINDOW_DAYS = 7

_CELL_KEY = ("day", "primary_platform", "genres")
_COMPETITION_METRICS = ("near", "same_day", "near_added")
# Salt the pairwise join to spread skewed dates that are too small for adaptive query execution (AQE) to split.
_NUM_SALTS = 16


def release_competition(
    snapshot: DataFrame, within_days: int = COMPETITION_WINDOW_DAYS
) -> DataFrame:
    """Compute each upcoming title's rival count, same-day rival count and total rival ``added``."""
    titles = checkpointed(
        snapshot.filter(F.datediff("released", "snapshot_date") > -within_days).select(
            "game_id",
            "released",
            is_upcoming().alias("is_upcoming"),
            primary_platform(PLATFORMS.names()).alias("primary_platform"),
            F.datediff("released", "snapshot_date").alias("day"),
            GENRES.names().alias("genres"),
            F.zeroifnull("added").alias("own_added"),
        )
    )
    # Give each cell a surrogate key to avoid shuffling its genre array with every subset.
    # The checkpoint keeps the generated IDs stable for all downstream steps.
    cells = checkpointed(
        titles.filter(F.size("genres") > 0)
        .groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("titles"), F.sum("own_added").alias("added"))
        .withColumn("cell", F.monotonically_increasing_id())
    )
    # Repartition first: a cell's terms are spread across tasks, so map-side aggregation only wastes memory.
    cell_totals = (
        _build_inclusion_exclusion_terms(cells, within_days)
        .unionByName(cells.select("cell", *_CELL_KEY), allowMissingColumns=True)
        .repartition("cell")
        .groupBy("cell")
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in _CELL_KEY),
            *(F.sum(name).alias(name) for name in _COMPETITION_METRICS),
        )
    )
    # Cell totals include the title itself, so subtract it. Titles without genres have no cell and no rivals.
    return join_skewed(
        titles.filter("is_upcoming"), cell_totals, _CELL_KEY, "left"
    ).select(
        "game_id",
        "released",
        "primary_platform",
        F.zeroifnull(F.col("near") - 1).alias("rivals"),
        F.zeroifnull(F.col("same_day") - 1).alias("same_day_rivals"),
        F.zeroifnull(F.col("near_added") - F.col("own_added")).alias("rival_added"),
    )


def _build_inclusion_exclusion_terms(cells: DataFrame, within_days: int) -> DataFrame:
    """Build the terms that sum to each cell's totals: one per subset, one for pairwise matches."""
    cells = _choose_counting_method(cells, within_days)
    subset_totals = _sum_nearby_by_subset(
        _explode_genre_subsets(cells.filter(~F.col("is_compared"))), within_days
    )
    signed_metrics = (
        (F.col("sign") * F.col(name)).alias(name) for name in _COMPETITION_METRICS
    )
    return subset_totals.select("cell", *signed_metrics).unionByName(
        _compared(cells, within_days)
    )


def _choose_counting_method(cells: DataFrame, within_days: int) -> DataFrame:
    """Add ``is_compared``, true when pairwise comparison needs fewer rows than subset expansion.

    Pairwise comparison costs one row per salt and day in the window, plus two per *peer* (a nearby
    cell with the same number of genres). Capping the peer count also bounds how many
    ``is_compared`` cells any other cell joins with.
    """
    num_genres = F.size("genres")
    max_peers = (F.pow(2, num_genres) - _NUM_SALTS * (2 * within_days + 1)) / 2
    candidates = cells.filter(max_peers >= 1).withColumn("length", num_genres)
    group_keys = ["day", "primary_platform", "length"]
    peer_count = (
        F.sum("count").over(_nearby_days_window("length", within_days)).alias("peers")
    )
    # Repartition explicitly: each row explodes into hundreds, which AQE cannot infer from input size.
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flagged_candidates = checkpointed(
        candidates.join(
            candidates.groupBy(*group_keys).count().select(*group_keys, peer_count),
            group_keys,
        )
        .select(*cells.columns, (F.col("peers") <= max_peers).alias("is_compared"))
        .repartition(num_partitions, "cell")
    )
    return (
        cells.filter(max_peers < 1)
        .withColumn("is_compared", F.lit(False))
        .unionByName(flagged_candidates)
    )


def _explode_genre_subsets(cells: DataFrame) -> DataFrame:
    """Explode cells into one row per non-empty genre ``subset``, with its inclusion-exclusion ``sign``.

    Subsets are enumerated as bitmasks over the genre array.
    """
    bitmasks = F.sequence(F.lit(1), F.pow(2, F.size("genres")).cast("long") - 1)
    subset = F.filter("genres", lambda _, index: F.getbit("choice", index) == 1)
    sign = F.when(F.bit_count("choice") % 2 == 1, 1).otherwise(-1)
    # A string key takes less shuffle space and memory than an array key.
    return cells.withColumn("choice", F.explode(bitmasks)).withColumns(
        {"subset": F.to_json(subset), "sign": sign}
    )


def _sum_nearby_by_subset(subsets: DataFrame, within_days: int) -> DataFrame:
    """Join each subset of an upcoming cell to the totals of all nearby cells that share it."""
    group_keys = ["day", "primary_platform", "subset"]
    nearby_window = _nearby_days_window("subset", within_days)
    subset_totals = (
        subsets.groupBy(*group_keys)
        .agg(F.sum("titles").alias("same_day"), F.sum("added").alias("added"))
        .select(
            *group_keys,
            "same_day",
            F.sum("same_day").over(nearby_window).alias("near"),
            F.sum("added").over(nearby_window).alias("near_added"),
        )
    )
    return join_skewed(subsets.filter(F.col("day") > 0), subset_totals, group_keys)


def _compared(cells: DataFrame, within_days: int) -> DataFrame:
    """Sum metrics per cell over nearby cells sharing a genre, where either has ``is_compared`` set."""
    nearby_days = F.sequence(F.col("day") - within_days, F.col("day") + within_days)
    replicated_cells = (
        cells.filter("is_compared")
        .withColumn("other_day", F.explode(nearby_days))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))))
    )
    salted_cells = cells.withColumns(
        {"other_day": F.col("day"), "salt": F.pmod(F.hash("cell"), _NUM_SALTS)}
    )
    pairs = (
        salted_cells.alias("other")
        .join(replicated_cells.alias("one"), ["other_day", "primary_platform", "salt"])
        .filter(F.arrays_overlap("other.genres", "one.genres"))
    )
    # Two is_compared cells are paired in both orders, so emit one term per row to avoid double counting.
    forward_term = _pairwise_term("one", "other")
    reverse_term = _pairwise_term("other", "one")
    terms = F.when(F.col("other.is_compared"), F.array(forward_term)).otherwise(
        F.array(forward_term, reverse_term)
    )
    return (
        pairs.select(F.inline(terms))
        .groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in _COMPETITION_METRICS))
    )


def _pairwise_term(own: str, rival: str) -> Column:
    """Return the contribution of the cell aliased ``rival`` to the totals of the cell aliased ``own``."""
    title_count = F.col(f"{rival}.titles")
    is_same_day = F.col(f"{own}.day") == F.col(f"{rival}.day")
    return F.struct(
        f"{own}.cell",
        title_count.alias("near"),
        F.when(is_same_day, title_count).otherwise(0).alias("same_day"),
        F.col(f"{rival}.added").alias("near_added"),
    )


def _nearby_days_window(partition_col: str, within_days: int) -> WindowSpec:
    """Return a range window of +/- ``within_days``, partitioned by ``partition_col`` and platform."""
    window = Window.partitionBy(partition_col, "primary_platform")
    return window.orderBy("day").rangeBetween(-within_days, within_days)
