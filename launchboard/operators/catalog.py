"""Transformations on a full export of the service's catalog and its change log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions.dates import (
    HORIZON_DAYS,
    days_between,
    release_bucket,
    seconds_between,
    snapshot_window,
)
from launchboard.functions.json_values import canonical_json
from launchboard.functions.text import parse_strict_date, parse_strict_timestamp
from launchboard.operators.groups import top_n_per_group, get_max_row_per_key
from launchboard.operators.ordering import number_rows

PAGE_SIZE = 40
PAGES_PER_SEGMENT = 3

# Above this threshold, Spark no longer pushes a rank limit down before the shuffle.
_MAX_PUSHDOWN_LIMIT = 1000


def assign_segments(
    catalog: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Filter the catalog to the snapshot window for ``as_of`` and add each title's ``segment``."""
    snapshot_date = F.lit(as_of)
    window_bounds = snapshot_window(snapshot_date, horizon_days)
    # ISO dates sort lexicographically, and filtering on the raw string allows Parquet predicate pushdown.
    in_window = F.col("released").between(
        *(bound.cast("string") for bound in window_bounds.values())
    )
    return (
        catalog.filter(in_window)
        .withColumns({"snapshot_date": snapshot_date, **window_bounds})
        .withColumn("released", parse_strict_date("released"))
        .filter(F.isnotnull("released"))
        .withColumns(
            {
                "segment": release_bucket(),
                "days_from_snapshot": days_between("snapshot_date", "released"),
            }
        )
    )


def paginate(
    segments: DataFrame,
    page_size: int = PAGE_SIZE,
    max_pages: int | None = PAGES_PER_SEGMENT,
) -> DataFrame:
    """Add ``place`` and ``page_number`` to match the service's pagination, nearest release first.

    Only the first ``max_pages`` pages of each segment are kept; ``None`` keeps all pages.
    """
    order_by = [F.abs("days_from_snapshot"), "game_id"]
    max_rows = None if max_pages is None else page_size * max_pages
    if max_rows is not None and max_rows <= _MAX_PUSHDOWN_LIMIT:
        ranked = top_n_per_group(segments, ["segment"], order_by, max_rows, "position")
    else:
        ranked = number_rows(segments, ["segment"], order_by)
        ranked = (
            ranked if max_rows is None else ranked.filter(F.col("position") <= max_rows)
        )
    return ranked.select(
        *segments.columns,
        F.col("position").cast("bigint").alias("place"),
        F.ceil(F.col("position") / page_size).cast("int").alias("page_number"),
    )


def to_snapshot_rows(paged_titles: DataFrame, run_id: str) -> DataFrame:
    """Convert paginated catalog titles to raw snapshot rows, matching the output of a fetch."""

    def serialize_nested(name: str, default: str | None) -> Column:
        return canonical_json(F.to_variant_object(name), default)

    return paged_titles.withColumns(
        {
            "run_id": F.lit(run_id),
            "tba": F.coalesce("tba", F.lit(False)),
            "updated_at": F.regexp_replace(
                F.col("updated").cast("string"), r" ([\d:]+).*", "T$1"
            ),
            **{
                f"{name}_json": serialize_nested(name, "[]")
                for name in ("platforms", "genres", "stores")
            },
            "esrb_rating_json": serialize_nested("esrb_rating", None),
            "background_image_url": F.col("background_image"),
        }
    ).select(*schemas.GAME_SNAPSHOTS.names)


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the catalog, inserting new titles and fully replacing older records.

    Updates that are not newer than the stored record are ignored, so late-arriving and duplicate
    updates are safe to apply. ``action`` and ``update_id`` track how each record was last written.
    """
    record_cols = [*schemas.TITLE_CATALOG.names, "update_id"]
    latest_updates = get_max_row_per_key(
        updates.select(*record_cols), ["game_id"], ["updated", "update_id"]
    )
    target = catalog.select("game_id", F.struct(*record_cols).alias("stored"), "action")
    source = latest_updates.select("game_id", F.struct(*record_cols).alias("edit"))

    # On a timestamp tie, an update can replace an earlier update but never an imported record.
    is_newer = F.isnull("stored.updated") | F.when(
        F.col("edit.updated") == F.col("stored.updated"),
        F.col("edit.update_id") > F.col("stored.update_id"),
    ).otherwise(F.col("edit.updated") > F.col("stored.updated"))
    should_update = F.isnotnull("edit") & is_newer
    action = F.when(F.isnull("stored"), "inserted").when(should_update, "updated")
    return (
        target.join(source, "game_id", "full")
        .select(
            F.when(should_update, F.col("edit"))
            .otherwise(F.col("stored"))
            .alias("record"),
            action.otherwise(F.col("action")).alias("action"),
        )
        .select("record.*", "action")
    )


def find_stale_rows(snapshots: DataFrame, updates: DataFrame) -> DataFrame:
    """Return snapshot rows that are missing an update made before their snapshot date.

    This is an as-of join. Only a title's last update of each day can be current at midnight, so
    updates are first reduced to one row per title and day. Even for frequently updated titles,
    that leaves few enough rows to union with the snapshot rows and forward-fill in a window.
    """
    effective_date = F.date_add(F.col("updated").cast("date"), 1).alias("snapshot_date")
    daily_updates = updates.groupBy("game_id", effective_date).agg(
        F.max(F.struct("updated", "update_id", "released")).alias("edit")
    )
    snapshot_rows = snapshots.select(
        "game_id",
        "snapshot_date",
        parse_strict_timestamp("updated_at").alias("updated_at"),
        "released",
    )
    as_of_window = (
        Window.partitionBy("game_id")
        .orderBy("snapshot_date", F.isnull("edit"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seconds_behind = F.floor(seconds_between("updated_at", "known.updated")).cast(
        "bigint"
    )
    return (
        snapshot_rows.unionByName(daily_updates, allowMissingColumns=True)
        .withColumn("known", F.last("edit", ignorenulls=True).over(as_of_window))
        .filter(F.col("updated_at") < F.col("known.updated"))
        .select(
            "snapshot_date",
            "game_id",
            "known.update_id",
            seconds_behind.alias("seconds_behind"),
            (~F.equal_null("released", parse_strict_date("known.released"))).alias(
                "release_differs"
            ),
        )
    )
