"""Validate landed runs before loading. Each run is accepted or rejected as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.operators.groups import join_skewed
from launchboard.operators.pages import (
    MAX_ATTEMPTS,
    PAGE_KEY,
    RUN_KEY,
    select_best_readings,
    find_stop_pages,
    parse_page_readings,
    filter_to_stop_page,
)
from launchboard.operators.records import (
    first_invalid_field,
    build_result_type,
    snapshot_fields,
)
from launchboard.storage.scratch import checkpointed

# Failure reasons in order of precedence, mapped to the error message written to the ledger.
FAILURE_MESSAGES = {
    "fetch": "A page could not be fetched in any attempt.",
    "record": "A result has an unreadable id, release date or number.",
    "empty": "The service listed no titles.",
    "duplicate": "A title was listed more than once for the snapshot date.",
}

CANDIDATE_SCHEMA = schemas.struct_of(
    schemas.GAME_SNAPSHOTS,
    attempt=schemas.INT,
    outcome=schemas.STRING,
    reading_no=schemas.LONG,
    result_no=schemas.INT,
    is_malformed=schemas.BOOLEAN,
)

_READING_KEY = (*PAGE_KEY, "reading_no")


def build_candidate_rows(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Explode each page reading (parsed response) into candidate snapshot rows.

    Rows carry the reading's ``outcome`` and ``reading_no``. A reading with no results yields one
    row with a null ``result_no``. This is the only load step that parses JSON, and it holds one
    response in memory at a time. The output must be materialized: that keeps the nondeterministic
    ``reading_no`` stable and allows column pruning in later steps.
    """
    return (
        parse_page_readings(responses, build_result_type(), max_attempts)
        .withColumn("reading_no", F.monotonically_increasing_id())
        .select("*", F.posexplode_outer("results").alias("index", "result"))
        .withColumns(
            {
                "page_number": F.col("page_number").try_cast("int"),
                "result_no": F.col("index") + 1,
                "is_malformed": F.isnotnull("index")
                & first_invalid_field().isNotNull(),
                **snapshot_fields(),
            }
        )
        .select(*CANDIDATE_SCHEMA.names)
    )


def deduplicate_by_reading(candidates: DataFrame) -> DataFrame:
    """Return the first candidate row of each reading."""
    return candidates.filter(F.coalesce("result_no", F.lit(1)) == 1)


def deduplicate_by_page(candidates: DataFrame) -> DataFrame:
    """Return the ``reading_no``, ``attempt`` and ``outcome`` of each page's best reading."""
    readings = deduplicate_by_reading(candidates).select(
        *_READING_KEY, "attempt", "outcome"
    )
    return select_best_readings(readings, "reading_no")


def get_reachable_pages(
    candidates: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Return the :func:`deduplicate_by_page` rows up to each pagination chain's stop page."""
    pages = checkpointed(deduplicate_by_page(candidates))
    return checkpointed(
        filter_to_stop_page(pages, find_stop_pages(pages, max_pages)).select(
            *pages.columns
        )
    )


def validate_runs(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per run with its ``status``, ``failure`` and counters (zero if it failed).

    A duplicate title within a snapshot date fails every run that contains it, since there is no way
    to tell which record is correct.
    """
    reachable_rows = _filter_to_pages(candidates, pages)
    title_key = ["snapshot_date", "game_id"]
    duplicate_titles = (
        reachable_rows.filter(F.isnotnull("game_id") & ~F.col("is_malformed"))
        .groupBy(*title_key)
        .agg((F.count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    is_first_result = F.col("result_no") == 1
    counters = {
        "pages_fetched": F.count_if(is_first_result),
        "segments_fetched": F.count_if(is_first_result & (F.col("page_number") == 1)),
        "rows_loaded": F.count("result_no"),
    }
    failure = (
        F.when(F.bool_or(F.col("outcome") == "failed"), "fetch")
        .when(F.bool_or("is_malformed"), "record")
        .when(counters["rows_loaded"] == 0, "empty")
        .when(F.bool_or("is_repeated"), "duplicate")
    )
    succeeded = failure.isNull()
    return (
        join_skewed(reachable_rows, duplicate_titles, title_key, "left")
        .groupBy(*RUN_KEY)
        .agg(
            F.when(succeeded, "succeeded").otherwise("failed").alias("status"),
            failure.alias("failure"),
            *(
                F.when(succeeded, count).otherwise(0).cast("int").alias(name)
                for name, count in counters.items()
            ),
        )
    )


def count_loaded_runs(snapshot_rows: DataFrame) -> DataFrame:
    """Rebuild the validation results of already loaded runs from their snapshot rows."""
    return (
        snapshot_rows.groupBy(*RUN_KEY, "segment", "page_number")
        .count()
        .groupBy(*RUN_KEY)
        .agg(
            F.lit("succeeded").alias("status"),
            F.lit(None).cast("string").alias("failure"),
            F.count("*").cast("int").alias("pages_fetched"),
            F.count_distinct("segment").cast("int").alias("segments_fetched"),
            F.sum("count").cast("int").alias("rows_loaded"),
        )
    )


def filter_succeeded_runs(validated_runs: DataFrame) -> DataFrame:
    """Return the runs that passed validation."""
    return validated_runs.filter(F.col("status") == "succeeded")


def get_page_results(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the result rows for ``pages``, a subset of the :func:`get_reachable_pages` output."""
    return _filter_to_pages(candidates.filter(F.isnotnull("result_no")), pages)


def finalize_runs(
    candidates: DataFrame, max_pages: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the validation results and the accepted rows, which are unique per title and date."""
    pages = get_reachable_pages(candidates, max_pages)
    validated_runs = checkpointed(validate_runs(candidates, pages))
    accepted_pages = pages.join(
        filter_succeeded_runs(validated_runs), list(RUN_KEY), "left_semi"
    )
    return validated_runs, get_page_results(candidates, accepted_pages)


def _filter_to_pages(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter the candidates to the readings listed in ``pages``.

    With a shuffle hash join, each task holds only its page keys and streams the candidates. Without
    the hint, Spark would sort the candidates, including their large string columns, once ``pages``
    is too large to broadcast.
    """
    return candidates.join(pages.hint("shuffle_hash"), list(_READING_KEY), "left_semi")
