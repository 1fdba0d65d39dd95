"""Parse the API's JSON results into raw snapshot rows and detect malformed records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchboard.functions.dates import snapshot_window
from launchboard.functions.json_values import canonical_json, json_type
from launchboard.functions.text import (
    is_malformed_date,
    parse_strict_date,
    parse_strict_integer,
    parse_strict_number,
)
from launchboard.operators.pages import (
    RESPONSE_KEY,
    deduplicate_responses,
    explode_results,
    resolve_page_outcomes,
)
from launchboard.schemas import MEASURE_COLUMNS, WINDOW_COLUMNS

UNNAMED_TITLE = "Unknown title"

# The result fields to load. Numbers are read as strings because they may be quoted or malformed.
# VARIANT preserves nested values and distinguishes a missing name from an explicit null.
RESULT_FIELDS = {
    "id": "string",
    "slug": "string",
    "name": "variant",
    "released": "string",
    "tba": "boolean",
    "updated": "string",
    "rating": "string",
    "ratings_count": "string",
    "metacritic": "string",
    "added": "string",
    "platforms": "variant",
    "genres": "variant",
    "stores": "variant",
    "esrb_rating": "variant",
    "background_image": "string",
}


def build_result_type(*keys: str) -> str:
    """Build the DDL struct type for the given result keys, or all ``RESULT_FIELDS`` by default."""
    return f"struct<{', '.join(f'{key}: {RESULT_FIELDS[key]}' for key in keys or RESULT_FIELDS)}>"


def parse_title_id() -> Column:
    """Parse ``result.id``; null unless it is a quoted or unquoted integer."""
    return parse_strict_integer("result.id")


def snapshot_fields() -> dict[str, Column]:
    """Return the raw snapshot columns derived from ``result`` and ``snapshot_date``.

    Out-of-range numbers still load: a count that overflows 32 bits becomes null, and a rating that
    overflows a double becomes infinite.
    """
    name = F.col("result.name")
    count_fields = ("ratings_count", "metacritic", "added")
    list_fields = ("platforms", "genres", "stores")
    return {
        **snapshot_window(),
        "game_id": parse_title_id(),
        "slug": F.col("result.slug"),
        "name": F.when(name.isNull(), UNNAMED_TITLE).otherwise(name.cast("string")),
        "released": parse_strict_date("result.released"),
        "tba": F.coalesce("result.tba", F.lit(False)),
        "updated_at": F.col("result.updated"),
        "rating": parse_strict_number("result.rating"),
        **{
            key: parse_strict_number(f"result.{key}").try_cast("int")
            for key in count_fields
        },
        **{
            f"{key}_json": canonical_json(F.col(f"result.{key}"), "[]")
            for key in list_fields
        },
        "esrb_rating_json": canonical_json(F.col("result.esrb_rating")),
        "background_image_url": F.col("result.background_image"),
    }


def first_invalid_field() -> Column:
    """Return the first invalid ``field`` of ``result`` and its ``bad_value``; null if all valid."""
    checks = {
        "id": F.isnull(parse_title_id()),
        "released": is_malformed_date("result.released"),
        **{
            key: F.isnotnull(f"result.{key}")
            & F.isnull(parse_strict_number(f"result.{key}"))
            for key in MEASURE_COLUMNS
        },
    }

    def build_error(key: str) -> Column:
        return F.struct(
            F.lit(key).alias("field"), F.col(f"result.{key}").alias("bad_value")
        )

    return F.coalesce(
        *(F.when(is_invalid, build_error(key)) for key, is_invalid in checks.items())
    )


def shape_records(responses_df: DataFrame) -> DataFrame:
    """Parse each valid result into a raw snapshot row, with its source response and position."""
    fields = snapshot_fields()
    lineage_cols = ("run_id", "segment", "page_number", "attempt", "result_no")
    return (
        explode_results(deduplicate_responses(responses_df), build_result_type())
        .filter(first_invalid_field().isNull())
        .withColumns(fields)
        .select(
            *WINDOW_COLUMNS,
            *lineage_cols,
            *(name for name in fields if name not in WINDOW_COLUMNS),
        )
    )


def malformed_records(responses_df: DataFrame) -> DataFrame:
    """Return the results that fail validation, each with its first invalid field and value."""
    return (
        explode_results(
            responses_df, build_result_type("id", "released", *MEASURE_COLUMNS)
        )
        .withColumn("fault", first_invalid_field())
        .filter(F.isnotnull("fault"))
        .select(*RESPONSE_KEY, "result_no", "fault.*")
        # Deduplicate last, so that only the malformed records are shuffled.
        .distinct()
    )


def find_key_conflicts(responses_df: DataFrame) -> DataFrame:
    """Find titles that landed more than once for a snapshot date, ignoring page retries."""
    title_key = ("snapshot_date", "game_id")
    sorted_ids = F.sort_array(
        F.transform("results", lambda result: parse_strict_integer(result["id"]))
    )
    is_first_on_page = ~F.equal_null("game_id", F.get("ids", F.col("index") - 1))
    return (
        resolve_page_outcomes(responses_df, build_result_type("id"))
        .withColumn("ids", sorted_ids)
        .select(
            "snapshot_date",
            "run_id",
            "ids",
            F.posexplode("ids").alias("index", "game_id"),
        )
        .filter(F.isnotnull("game_id"))
        .groupBy(*title_key)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("run_id").alias("runs"),
            F.count_if(is_first_on_page).alias("pages"),
            F.min("run_id").alias("first_run_id"),
        )
        .filter(F.col("occurrences") > 1)
    )


def profile_schema_drift(responses_df: DataFrame) -> DataFrame:
    """Count how often each top-level result key has each JSON type, per snapshot date.

    The loader drops unknown keys and coerces types, so schema drift would otherwise go unnoticed.
    """
    # The outer explode emits a row even for an empty object, so counting first rows counts objects.
    entries = F.posexplode_outer("result").alias("index", "key_name", "value")
    counts_df = (
        explode_results(deduplicate_responses(responses_df), "map<string, variant>")
        .filter(F.isnotnull("result"))
        .select("snapshot_date", entries)
        .groupBy(
            "snapshot_date", "key_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("objects"),
        )
    )
    total_objects = F.sum("objects").over(Window.partitionBy("snapshot_date"))
    first_seen = F.min("snapshot_date").over(
        Window.partitionBy("key_name", "json_type")
    )
    return counts_df.select(
        "snapshot_date",
        "key_name",
        "json_type",
        "records",
        (F.col("records") / total_objects).alias("share"),
        first_seen.alias("first_seen"),
        F.col("key_name").isin(*RESULT_FIELDS).alias("is_known"),
    ).filter(F.isnotnull("key_name"))
