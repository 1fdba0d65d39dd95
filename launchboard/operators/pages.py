"""Resolve pagination chains from landed API responses.

A run fetches each segment as a chain of consecutive pages starting at 1, with up to three attempts
per page. Landed responses may be malformed, duplicated, out of order or past the end of the chain.

Chains are resolved by aggregation rather than sequential traversal, so a single very long chain
parallelizes as well as many short ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions.json_values import parse_json_as
from launchboard.operators.groups import get_max_row_per_key
from launchboard.storage.scratch import checkpointed

RUN_KEY = ("snapshot_date", "run_id")
CHAIN_KEY = (*RUN_KEY, "segment")
PAGE_KEY = (*CHAIN_KEY, "page_number")
RESPONSE_KEY = (*PAGE_KEY, "attempt")

MAX_ATTEMPTS = 3
HTTP_OK = 200

# The cheapest element type to parse results as when only their count is needed.
SKIP_RESULT_TYPE = "boolean"

_PAGES_PER_JOIN_BUCKET = 256


def parse_page_body(result_type: str = SKIP_RESULT_TYPE) -> Column:
    """Parse a response's ``next`` and ``results``; null unless it is a JSON object with HTTP 200."""
    parsed_body = parse_json_as(
        "body", f"struct<next: string, results: array<{result_type}>>"
    )
    return F.when(F.col("http_status") == HTTP_OK, parsed_body)


def explode_results(responses_df: DataFrame, result_type: str) -> DataFrame:
    """Return one row per ``result`` of every parseable response, even if no chain reaches it."""
    indexed_results = F.posexplode(parse_page_body(result_type)["results"]).alias(
        "index", "result"
    )
    return responses_df.select(*RESPONSE_KEY, indexed_results).select(
        *RESPONSE_KEY, (F.col("index") + 1).alias("result_no"), "result"
    )


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Return the distinct responses with HTTP status 200."""
    successful_df = responses_df.filter(F.col("http_status") == HTTP_OK)
    return successful_df.select(*RESPONSE_KEY, "http_status", "body").distinct()


def parse_page_readings(
    responses_df: DataFrame,
    result_type: str = SKIP_RESULT_TYPE,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Parse each response into a reading: its ``attempt`` if usable, ``results`` and ``outcome``.

    The outcome is ``failed`` if the attempt is unusable, ``empty`` if there are no results,
    ``last`` if there is no next-page link, and ``more`` otherwise. Each response also emits
    ``missing`` placeholders for page 1 and the next page, so that every chain has a stop page.
    """
    page_number = F.col("page_number").cast("bigint")
    is_landed = F.col("role") == 0
    is_valid_attempt = F.col("attempt").between(1, max_attempts)
    candidate_pages = F.array_distinct(F.array(page_number, page_number + 1, F.lit(1)))
    candidates_df = responses_df.select(
        *CHAIN_KEY,
        "attempt",
        "http_status",
        "body",
        F.posexplode(candidate_pages).alias("role", "page_number"),
    ).withColumn(
        "content", F.when(is_landed & is_valid_attempt, parse_page_body(result_type))
    )

    usable_attempt = F.when(F.isnotnull("content"), F.col("attempt"))
    outcome = (
        F.when(~is_landed, "missing")
        .when(F.isnull("content"), "failed")
        .when(F.coalesce(F.array_size("content.results"), F.lit(0)) == 0, "empty")
        .when(F.col("content.next") != "", "more")
        .otherwise("last")
    )
    return candidates_df.select(
        *PAGE_KEY,
        usable_attempt.alias("attempt"),
        outcome.alias("outcome"),
        "content.results",
    )


def select_best_readings(readings_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep one reading per page: the first usable attempt, else a failed one, else a placeholder."""
    priority = [-F.col("attempt"), F.col("outcome") != "missing", *tie_breakers]
    return get_max_row_per_key(readings_df, PAGE_KEY, priority)


def resolve_page_outcomes(
    responses_df: DataFrame,
    result_type: str = SKIP_RESULT_TYPE,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return one row per page with its first usable ``attempt``, ``results`` and ``outcome``.

    Results are carried through the sort with their pages, so use a ``result_type`` with few fields.
    """
    return select_best_readings(
        parse_page_readings(responses_df, result_type, max_attempts)
    )


def find_stop_pages(pages_df: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Compute each chain's ``stop_page`` and ``pages_landed`` from one outcome row per page."""
    page_number = F.col("page_number")
    outcome = F.col("outcome")
    stop_page = F.min(F.when((page_number >= 1) & (outcome != "more"), page_number))
    return pages_df.groupBy(*CHAIN_KEY).agg(
        F.least(stop_page, F.lit(max_pages)).alias("stop_page"),
        F.count_if(outcome != "missing").alias("pages_landed"),
    )


def filter_to_stop_page(df: DataFrame, stop_pages_df: DataFrame) -> DataFrame:
    """Join rows to their chain in ``stop_pages_df`` and keep pages 1 through ``stop_page``.

    The join key includes a page-range bucket, so that a very long chain does not skew the join.
    """

    def page_bucket(page_col: str) -> Column:
        return F.floor(F.col(page_col) / _PAGES_PER_JOIN_BUCKET)

    buckets_df = stop_pages_df.withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), page_bucket("stop_page")))
    )
    return (
        df.withColumn("stretch", page_bucket("page_number"))
        .join(buckets_df, [*CHAIN_KEY, "stretch"])
        .filter(F.col("page_number").between(1, F.col("stop_page")))
        .drop("stretch")
    )


def summarize_page_chains(responses_df: DataFrame) -> DataFrame:
    """Summarize each chain: pages and results kept, unused landed pages, and the stop reason."""
    result_count = F.zeroifnull(F.array_size("results"))
    pages_df = checkpointed(
        resolve_page_outcomes(responses_df).withColumn("results", result_count)
    )
    pages_kept = F.count_if(F.col("results") > 0)
    return (
        filter_to_stop_page(pages_df, find_stop_pages(pages_df))
        .groupBy(*CHAIN_KEY)
        .agg(
            pages_kept.alias("pages_kept"),
            F.sum("results").alias("results_kept"),
            (F.max("pages_landed") - pages_kept).alias("pages_unused"),
            F.max_by("outcome", "page_number").alias("stop_reason"),
        )
    )
