"""Operators that track changes to titles across snapshots.

A title has at most one row per snapshot date, so window partitions keyed by title stay small
regardless of the number of titles. Most operators here need only that one shuffle.

Parsing a JSON list costs several times as much as shuffling the raw string, which rarely changes.
Lists are therefore compared as strings first and parsed once per change instead of once per date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions import with_pushdown_barrier
from launchboard.functions.dates import (
    days_between,
    is_upcoming,
    date_change_type,
    release_bucket,
)
from launchboard.functions.measures import pooled_rating, rating_partial_aggregates
from launchboard.functions.tags import (
    GENRES,
    TAG_LIST_COLUMNS,
    PLATFORMS,
    TAG_LISTS,
    UNKNOWN_PLATFORM,
    age_rating,
    join_names,
)
from launchboard.functions.text import parse_strict_integer
from launchboard.operators.briefing import aggregate_range_metrics
from launchboard.operators.groups import get_max_row_per_key, join_skewed
from launchboard.operators.models import (
    TITLE_KEY,
    latest_date_subquery,
    build_titles_with_timing,
    with_platforms_and_genres,
)
from launchboard.operators.ordering import (
    with_cumulative_counts,
    compute_exact_percentiles,
)
from launchboard.operators.rankings import get_top_titles, filter_near_term_titles
from launchboard.storage.scratch import checkpointed

BASELINE_AGE_DAYS = 7
LAUNCH_SPAN_DAYS = 90


def get_latest_title_rows(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each title's latest row, even if it left the snapshot window."""
    projected = snapshots.select(*TITLE_KEY, *columns)
    return get_max_row_per_key(projected, ["game_id"], ["snapshot_date"])


def with_snapshot_sequence(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each snapshot date's index (``date_no``), ``previous_date`` and ``next_date``."""
    # Safe to collect and broadcast: at most one row per calendar day, regardless of history size.
    dates = (
        snapshots.select("snapshot_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("snapshot_date")).alias("dates"))
        .select("dates", F.posexplode("dates").alias("date_no", "snapshot_date"))
        .select(
            "snapshot_date",
            "date_no",
            F.get("dates", F.col("date_no") - 1).alias("previous_date"),
            F.get("dates", F.col("date_no") + 1).alias("next_date"),
        )
    )
    return df.join(F.broadcast(dates), "snapshot_date")


def calendar_history(snapshots: DataFrame) -> DataFrame:
    """Build the release calendar for all snapshots, each row as of its own snapshot date."""
    return with_platforms_and_genres(build_titles_with_timing(snapshots)).select(
        *schemas.CALENDAR_HISTORY.names
    )


def build_range_history(snapshots: DataFrame) -> DataFrame:
    """Build the briefing's range metrics per snapshot, with the change from the previous one."""
    previous_count = F.lag("titles").over(
        Window.partitionBy("window_name").orderBy("snapshot_date")
    )
    return aggregate_range_metrics(
        build_titles_with_timing(snapshots), per=["snapshot_date"]
    ).select(
        "snapshot_date",
        "window_name",
        "titles",
        "rated_titles",
        "avg_rating",
        F.col("standout.game_id").alias("standout_id"),
        (F.col("titles") - previous_count).alias("titles_change"),
    )


def top_title_movement(snapshots: DataFrame) -> DataFrame:
    """Compute both top-ten lists per snapshot, with each title's previous rank and streak."""
    top_titles = get_top_titles(
        filter_near_term_titles(build_titles_with_timing(snapshots)),
        per=["snapshot_date"],
    )
    title_window = Window.partitionBy("title_group", "game_id").orderBy("date_no")
    is_consecutive = F.lag("date_no").over(title_window) == F.col("date_no") - 1
    streak_start = F.max(F.when(F.isnull("previous_rank"), F.col("date_no"))).over(
        title_window
    )
    return (
        with_snapshot_sequence(top_titles, snapshots)
        .withColumn(
            "previous_rank",
            F.when(is_consecutive, F.lag("rank_in_group").over(title_window)),
        )
        .select(
            "snapshot_date",
            "title_group",
            "rank_in_group",
            "game_id",
            "game_name",
            "previous_rank",
            (F.col("date_no") - streak_start + 1).cast("bigint").alias("streak"),
        )
    )


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Return the titles added, removed or changed in each snapshot relative to the previous one.

    Tag lists are compared as sets of names. Measures change daily and are excluded from the diff.
    """
    scalar_columns = ("slug", "name", "released", "tba")

    def has_changed(column: str) -> Column:
        return ~F.equal_null(f"old.{column}", f"new.{column}")

    change_flags = {name: has_changed(name) for name in scalar_columns}
    for tags in TAG_LISTS:
        change_flags[f"{tags.kind}s"] = has_changed(tags.column) & (
            tags.names("old") != tags.names("new")
        )
    changed_fields = F.concat_ws(
        ",", *(F.when(changed, name) for name, changed in change_flags.items())
    )
    change_type = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    return (
        _build_state_transitions(
            snapshots.fillna(False, ["tba"]),
            F.struct(*scalar_columns, *TAG_LIST_COLUMNS),
        )
        .select(
            "snapshot_date",
            "previous_date",
            "game_id",
            change_type.otherwise("changed").alias("change"),
            with_pushdown_barrier(F.when(change_type.isNull(), changed_fields)).alias(
                "changed_fields"
            ),
        )
        .filter(~F.equal_null("changed_fields", F.lit("")))
    )


def bucket_transitions(snapshots: DataFrame) -> DataFrame:
    """Count release bucket transitions between consecutive snapshots, including ``absent``."""
    return (
        _build_state_transitions(snapshots, release_bucket())
        .groupBy(
            "snapshot_date",
            F.coalesce("old", F.lit("absent")).alias("from_bucket"),
            F.coalesce("new", F.lit("absent")).alias("to_bucket"),
        )
        .agg(
            F.count("*").alias("titles"),
            F.count_if(F.isnull("old") & F.col("was_listed")).alias("returned_titles"),
        )
    )


def title_versions(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each title; ``valid_to`` is exclusive.

    A version ends when the name, release date, TBA flag or platforms change, or the title is
    missing from a snapshot.
    """
    raw_attributes = F.struct(
        F.col("name").alias("game_name"),
        "released",
        F.coalesce("tba", F.lit(False)).alias("is_tba"),
        PLATFORMS.column,
    )
    periods = with_snapshot_sequence(snapshots, snapshots).select(
        "game_id",
        F.col("snapshot_date").alias("valid_from"),
        F.col("next_date").alias("valid_to"),
        F.lit(1).alias("snapshots"),
        raw_attributes.alias("tracked"),
    )
    platform_names = join_names(PLATFORMS.names("tracked"))
    parsed_attributes = (
        F.col("tracked")
        .withField("platform_names", platform_names)
        .dropFields(PLATFORMS.column)
    )
    versions = _merge_adjacent_periods(
        _merge_adjacent_periods(periods).withColumn("tracked", parsed_attributes)
    )
    return versions.select("*", "tracked.*").drop("tracked")


def release_date_moves(snapshots: DataFrame) -> DataFrame:
    """Find every delay, advance, announcement and withdrawal of a release date.

    Changes are also detected across gaps in a title's history.
    """
    title_window = _title_history_window()
    return (
        snapshots.select(
            *TITLE_KEY,
            F.lag("snapshot_date").over(title_window).alias("previous_date"),
            F.lag("released").over(title_window).alias("old_released"),
            F.col("released").alias("new_released"),
        )
        .filter(
            F.isnotnull("previous_date") & ~F.equal_null("old_released", "new_released")
        )
        .select(
            "game_id",
            "snapshot_date",
            "previous_date",
            F.row_number().over(title_window).alias("move_no"),
            date_change_type("old_released", "new_released").alias("kind"),
            "old_released",
            "new_released",
            days_between("old_released", "new_released").alias("days_moved"),
            days_between("snapshot_date", "old_released").alias("notice_days"),
        )
    )


def compute_slip_rates(snapshots: DataFrame) -> DataFrame:
    """Compute release date slippage per platform for titles first seen as upcoming.

    Each title's first release date is compared with the one in its latest row.
    """
    announcement = F.when(is_upcoming(), F.struct("released", PLATFORMS.column))
    announced_titles = (
        snapshots.groupBy("game_id")
        .agg(
            F.min_by(announcement, "snapshot_date").alias("first"),
            F.max_by("released", "snapshot_date").alias("last_released"),
            F.count("*").alias("rows"),
        )
        .filter(F.isnotnull("first") & (F.col("rows") > 1))
        .select(
            "first.*", days_between("first.released", "last_released").alias("delay")
        )
    )
    delay = F.col("delay")
    delayed_count = F.count_if(delay > 0)
    undated_count = F.count_if(delay.isNull())
    return (
        announced_titles.select(
            "delay", F.explode_outer(PLATFORMS.names()).alias("platform")
        )
        .fillna(UNKNOWN_PLATFORM)
        .groupBy("platform")
        .agg(
            F.count("*").alias("titles"),
            delayed_count.alias("delayed"),
            F.count_if(delay < 0).alias("advanced"),
            undated_count.alias("undated"),
            ((delayed_count + undated_count) / F.count("*")).alias("slip_rate"),
            # The median's aggregation buffer holds one counter per distinct delay, not per title.
            F.median(F.when(delay > 0, delay)).alias("median_delay_days"),
        )
    )


def interest_momentum(
    snapshots: DataFrame, min_age_days: int = BASELINE_AGE_DAYS
) -> DataFrame:
    """Rank upcoming titles by their daily gain in ``added`` since a baseline snapshot."""
    rows_with_added = snapshots.filter(F.isnotnull("added"))
    latest_date = latest_date_subquery(snapshots)
    baselines = (
        rows_with_added.filter(
            F.col("snapshot_date") <= F.date_sub(latest_date, min_age_days)
        )
        .groupBy("game_id")
        .agg(
            F.max("snapshot_date").alias("baseline_date"),
            F.max_by("added", "snapshot_date").alias("baseline_added"),
        )
    )
    added_delta = F.col("added").cast("bigint") - F.col("baseline_added")
    titles = checkpointed(
        rows_with_added.filter((F.col("snapshot_date") == latest_date) & is_upcoming())
        .select(*TITLE_KEY, F.col("name").alias("game_name"), "released", "added")
        .join(baselines, "game_id", "left")
        .withColumn(
            "gain_per_day", added_delta / days_between("baseline_date", "snapshot_date")
        )
    )
    # Ties share a rank, so only the distinct gain values need to be ranked.
    gain_key = ["snapshot_date", "gain_per_day"]
    histogram = titles.filter(F.isnotnull("gain_per_day")).groupBy(*gain_key).count()
    ranks = with_cumulative_counts(histogram, ["snapshot_date"], "gain_per_day").select(
        *gain_key,
        (F.col("total") - F.col("below") - F.col("count") + 1).alias("momentum_rank"),
    )
    return (
        join_skewed(titles, ranks, gain_key, "left")
        .select(*titles.columns, "momentum_rank")
        .drop("snapshot_date")
    )


def launch_curve(snapshots: DataFrame, span_days: int = LAUNCH_SPAN_DAYS) -> DataFrame:
    """Compute the median ``added`` count and mean rating per genre and week relative to release."""
    days_since_release = days_between("released", "snapshot_date")
    launch_rows = snapshots.filter(
        days_since_release.between(-span_days, span_days)
    ).select(
        *TITLE_KEY,
        F.floor(days_since_release / 7).cast("int").alias("week_no"),
        "added",
        "rating",
        GENRES.column,
    )
    group_key = ["genre", "week_no"]
    histogram = checkpointed(
        get_max_row_per_key(launch_rows, ["game_id", "week_no"], ["snapshot_date"])
        .withColumn("genre", F.explode(GENRES.names()))
        .groupBy(*group_key, "added")
        .agg(F.count("*").alias("count"), *rating_partial_aggregates())
    )
    return (
        histogram.groupBy(*group_key)
        .agg(
            F.sum("count").alias("titles"),
            F.sum("rated").alias("rated_titles"),
            pooled_rating().alias("avg_rating"),
        )
        .join(
            compute_exact_percentiles(
                histogram, group_key, "added", {"median_added": 0.5}
            ),
            group_key,
            "left",
        )
        .select(*group_key, "titles", "median_added", "rated_titles", "avg_rating")
    )


def tag_dimensions(snapshots: DataFrame) -> DataFrame:
    """List every id and name seen for a platform, genre, store or age rating, with title counts.

    An id may have several names. The one used by the most titles is flagged ``is_main``.
    """
    tag_arrays = {tags.kind: tags.tag_of(tags.elements()) for tags in TAG_LISTS}
    tag_arrays["age_rating"] = F.array(age_rating())
    tags_by_kind = F.map_from_arrays(
        F.lit(list(tag_arrays)), F.array(*tag_arrays.values())
    )
    tag_key = ("kind", "tag_id", "tag_name")
    date_range_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    tag_id_window = Window.partitionBy("kind", "tag_id")
    name_rank_window = tag_id_window.orderBy(F.desc("titles"), "tag_name")
    return (
        snapshots.withColumns(
            dict.fromkeys(("first_seen", "last_seen"), F.col("snapshot_date"))
        )
        .groupBy("game_id", *TAG_LIST_COLUMNS, "esrb_rating_json")
        .agg(*date_range_aggs)
        .select(
            "game_id",
            "first_seen",
            "last_seen",
            F.explode(tags_by_kind).alias("kind", "tags"),
        )
        .select("*", F.inline("tags"))
        .withColumns({"tag_id": parse_strict_integer("id"), "tag_name": F.col("name")})
        .filter(F.isnotnull("tag_id") & (F.col("tag_name") != ""))
        .groupBy(*tag_key)
        .agg(F.count_distinct("game_id").alias("titles"), *date_range_aggs)
        .withColumn("names_for_id", F.count("*").over(tag_id_window))
        .withColumn("is_main", F.row_number().over(name_rank_window) == 1)
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge a title's contiguous periods with equal ``tracked`` values into numbered versions."""
    title_window = Window.partitionBy("game_id").orderBy("valid_from")
    is_contiguous = F.lag("valid_to").over(title_window) == F.col("valid_from")
    is_unchanged = F.lag("tracked").over(title_window) == F.col("tracked")
    return (
        periods.withColumn(
            "starts", F.when(is_contiguous & is_unchanged, 0).otherwise(1)
        )
        .withColumn("version_no", F.sum("starts").over(title_window).cast("int"))
        .groupBy("game_id", "version_no", "tracked")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("snapshots").cast("int").alias("snapshots"),
        )
    )


def _title_history_window() -> WindowSpec:
    return Window.partitionBy("game_id").orderBy("snapshot_date")


def _build_state_transitions(snapshots: DataFrame, state: Column) -> DataFrame:
    """Return each title's ``old`` and ``new`` state across consecutive snapshots, null if absent.

    Each row emits the transition into its own snapshot, plus an exit transition if the title is
    missing from the next one. ``was_listed`` is true if the title had any row before the transition.
    """
    title_window = _title_history_window()
    date, previous_date, next_date = map(
        F.col, ("snapshot_date", "previous_date", "next_date")
    )

    def build_transition(
        end_date: Column,
        start_date: Column,
        old: Column,
        new: Column,
        was_listed: Column,
    ) -> Column:
        return F.struct(
            end_date.alias("snapshot_date"),
            start_date.alias("previous_date"),
            old.alias("old"),
            new.alias("new"),
            was_listed.alias("was_listed"),
        )

    old_state = F.when(F.col("seen_before") == previous_date, F.col("state_before"))
    entry_transition = build_transition(
        date, previous_date, old_state, F.col("state"), F.isnotnull("seen_before")
    )
    exit_transition = build_transition(
        next_date, date, F.col("state"), F.lit(None), F.lit(True)
    )
    is_absent_next = ~F.equal_null("seen_after", next_date)
    return (
        with_snapshot_sequence(
            snapshots.select(*TITLE_KEY, state.alias("state")), snapshots
        )
        .withColumns(
            {
                "seen_before": F.lag(date).over(title_window),
                "seen_after": F.lead(date).over(title_window),
                "state_before": F.lag("state").over(title_window),
            }
        )
        .select(
            "game_id",
            F.inline(
                F.array(entry_transition, F.when(is_absent_next, exit_transition))
            ),
        )
        .filter(previous_date.isNotNull())
    )
