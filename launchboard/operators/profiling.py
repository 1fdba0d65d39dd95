"""Profile the raw data for column completeness and failed casts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions.dates import release_bucket
from launchboard.functions.tags import PLATFORMS
from launchboard.functions.text import is_malformed_date, parse_strict_timestamp

_SNAPSHOT_COLUMNS = schemas.GAME_SNAPSHOTS.names
PAYLOAD_COLUMNS = _SNAPSHOT_COLUMNS[_SNAPSHOT_COLUMNS.index("game_id") + 1 :]

# Match platform release dates that may be invalid. Leap days are always treated as suspect.
_MONTH_DAY_PATTERN = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|30)(?<!02-29|02-30)|(?:0[13578]|1[02])-31"
)
_SUSPECT_DATE_PATTERN = (
    rf'"released_at"(?!: ?(?:null|""|"[12]\d{{3}}-(?:{_MONTH_DAY_PATTERN})"))'
)


def profile_column_completeness(snapshots_df: DataFrame) -> DataFrame:
    """Count the non-null values in each payload column, per snapshot date and release bucket."""
    group_cols = ["snapshot_date", "release_bucket"]
    return (
        snapshots_df.groupBy("snapshot_date", release_bucket().alias("release_bucket"))
        .agg(
            F.count("*").alias("titles"),
            *(F.count(name).alias(name) for name in PAYLOAD_COLUMNS),
        )
        .unpivot([*group_cols, "titles"], PAYLOAD_COLUMNS, "column_name", "filled")
        .select(*group_cols, "column_name", "titles", "filled")
        .withColumn("all_null", F.col("filled") == 0)
    )


def audit_failed_casts(snapshots_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count occurrences of each date or timestamp string that the models cast to null."""
    raw_value = F.col("bad_value")

    def select_invalid(
        df: DataFrame, field: str, value: Column, is_invalid: Column
    ) -> DataFrame:
        values_df = df.select(
            F.lit(field).alias("field"), value.alias("bad_value"), "game_id"
        )
        return values_df.filter(is_invalid)

    is_invalid_timestamp = (
        raw_value.isNotNull() & parse_strict_timestamp(raw_value).isNull()
    )
    is_invalid_date = is_malformed_date(raw_value)
    platform_dates = F.explode(PLATFORMS.elements()["released_at"])
    # Only parse lists that contain a suspect date, or a Unicode escape that could encode its key.
    platforms_json = F.col(PLATFORMS.column)
    suspect_df = snapshots_df.filter(
        platforms_json.rlike(_SUSPECT_DATE_PATTERN) | platforms_json.contains("\\u")
    )
    return (
        select_invalid(
            snapshots_df, "updated_at", F.col("updated_at"), is_invalid_timestamp
        )
        .union(
            select_invalid(
                suspect_df, "platform_released_at", platform_dates, is_invalid_date
            )
        )
        .union(
            select_invalid(catalog_df, "released", F.col("released"), is_invalid_date)
        )
        .groupBy("field", "bad_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("game_id").alias("titles"),
        )
    )
