"""Distributed fetching of paginated results from the catalog API.

The length of a pagination chain is unknown until its last page arrives, and a page is requested
only if the previous page links to it. The transport defines how a chain is split across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from launchboard import schemas
from launchboard.functions.dates import SEGMENTS, snapshot_window
from launchboard.operators.pages import CHAIN_KEY, PAGE_KEY, RUN_KEY
from launchboard.sources.transport import FetchPolicy, Transport, fetch_span
from launchboard.storage.scratch import checkpointed

ATTEMPT_LOG_SCHEMA = schemas.struct_of(schemas.FETCH_ATTEMPTS, body=schemas.STRING)
_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class CatalogService:
    """Client for the paginated catalog API, configured with a transport and a fetch policy."""

    transport: Transport
    policy: FetchPolicy = FetchPolicy()

    def fetch_runs(self, runs: DataFrame) -> DataFrame:
        """Fetch both segments for each ``snapshot_date`` and ``run_id``; see :meth:`fetch`."""
        return self.fetch(runs.withColumn("segment", F.explode(F.lit(list(SEGMENTS)))))

    def fetch(self, chains: DataFrame) -> DataFrame:
        """Fetch all pages of each chain. Returns one row per attempt with its response and outcome.

        The result is checkpointed to shared storage, so later actions do not repeat any requests.
        """
        transport, policy = self.transport, self.policy
        arrow_schema = to_arrow_schema(ATTEMPT_LOG_SCHEMA)

        def fetch_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            spans = (span for batch in batches for span in batch.to_pylist())
            attempts = (
                row for span in spans for row in fetch_span(span, transport, policy)
            )
            for rows in batched(attempts, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        spans = transport.spans(_with_date_range(chains.select(*CHAIN_KEY)), policy)
        return checkpointed(spans.mapInArrow(fetch_spans, ATTEMPT_LOG_SCHEMA))


def summarize_page_attempts(attempts: DataFrame) -> DataFrame:
    """Return each requested page's attempt count, backoff seconds (rounded up) and outcome."""
    return attempts.where(F.col("outcome") != "retry").select(
        *PAGE_KEY,
        F.col("attempt").alias("attempts"),
        F.ceil("waited_seconds").cast("int").alias("backoff_seconds"),
        "result_count",
        "outcome",
    )


def find_fetch_failures(attempts: DataFrame) -> DataFrame:
    """Return the failed page and its last error for each run where a page exhausted its retries.

    If a run has several failed pages, the first by segment and date is returned.
    """
    failed_page = F.struct(
        "segment", "first_date", "page_number", "cause", "http_status", "last_date"
    )
    cause = F.concat_ws(", status ", "cause", "http_status")
    message = F.format_string(
        "Page %d of the %s titles from %s to %s could not be fetched: %s.",
        *("page_number", "segment"),
        *(F.col(name).cast("string") for name in ("first_date", "last_date")),
        cause,
    )
    return (
        attempts.where(F.col("outcome") == "failed")
        .groupBy(*RUN_KEY)
        .agg(F.min(failed_page).alias("page"))
        .select(*RUN_KEY, "page.*")
        .select(*PAGE_KEY, "cause", "http_status", message.alias("error_message"))
    )


def to_landed_responses(attempts: DataFrame) -> DataFrame:
    """Convert each page's last attempt to a landed response, merging date slices into one chain.

    Pages are renumbered consecutively across a segment's slices, nearest dates first, and the last
    page of each slice links to the next slice. Empty pages are kept only at the end of the chain.

    The input has one partition per connection regardless of volume, so the output is rebalanced.
    """
    days_from_snapshot = F.abs(F.datediff("first_date", "snapshot_date"))
    slice_key = [*CHAIN_KEY, "first_date"]
    chain_window = Window.partitionBy(*CHAIN_KEY)
    pages = attempts.where("outcome != 'retry'")
    is_empty = F.col("outcome") == "empty"
    slices = (
        pages.groupBy(*slice_key)
        .agg(F.count_if(~is_empty).alias("pages"))
        .withColumn(
            "earlier",
            F.sum("pages").over(chain_window.orderBy(days_from_snapshot))
            - F.col("pages"),
        )
        .withColumn(
            "is_final",
            days_from_snapshot == F.max(days_from_snapshot).over(chain_window),
        )
    )
    # Appending "next" overrides any existing value, as the last duplicate JSON key takes precedence.
    body_with_next = F.regexp_replace(
        "body", r"\}\s*\z", ', "next": "the following dates"}'
    )
    needs_next_link = (F.col("outcome") == "last") & ~F.col("is_final")
    # Broadcast the slices, which are few regardless of data volume. Spark estimates the size of the
    # pages from the much smaller request rows and would otherwise broadcast the pages.
    return (
        pages.join(F.broadcast(slices), slice_key)
        .where(~is_empty | F.col("is_final"))
        .withColumn(
            "page_number", (F.col("earlier") + F.col("page_number")).cast("int")
        )
        .withColumn(
            "body", F.when(needs_next_link, body_with_next).otherwise(F.col("body"))
        )
        .select(*schemas.API_PAGES.names)
        .hint("rebalance")
    )


def _with_date_range(chains: DataFrame) -> DataFrame:
    """Add each segment's date range and ordering, nearest releases first so a page limit keeps them."""
    window_bounds = snapshot_window()
    is_upcoming = F.col("segment") == "upcoming"
    as_of = F.col("snapshot_date")
    return chains.withColumns(
        {
            "first_date": F.when(is_upcoming, as_of + 1).otherwise(
                window_bounds["window_start_date"]
            ),
            "last_date": F.when(
                is_upcoming, window_bounds["window_end_date"]
            ).otherwise(as_of),
            "ordering": F.when(is_upcoming, "released").otherwise("-released"),
        }
    )
