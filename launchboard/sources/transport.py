"""Transports that fetch catalog API pages over HTTP or replay recorded responses."""

import json
import os
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.operators.pages import (
    CHAIN_KEY,
    HTTP_OK,
    find_stop_pages,
    resolve_page_outcomes,
)

API_KEY_ENV_VAR = "LAUNCHBOARD_API_KEY"
DEFAULT_CONNECTIONS = 4


class PageResponse(NamedTuple):
    """HTTP status and body. Both are None if the request timed out or got no response."""

    status: int | None = None
    body: str | None = None
    timed_out: bool = False


@dataclass(frozen=True)
class FetchPolicy:
    """Pagination, retry and timeout settings.

    Backoff is linear: the wait after the n-th failed attempt is n times ``backoff_seconds``.
    ``max_pages`` applies per segment. A span covers ``slice_days`` of release dates from the live
    API, or ``span_pages`` consecutive recorded pages.
    """

    page_size: int = 40
    max_pages: int | None = None
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0
    span_pages: int = 64
    slice_days: int = 7

    def __post_init__(self):
        for name in ("page_size", "max_pages", "attempts", "span_pages", "slice_days"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}.")


@dataclass(frozen=True)
class PageRequest:
    """A single attempt to fetch a page of titles released from ``first_date`` to ``last_date``."""

    first_date: date
    last_date: date
    ordering: str
    page_size: int
    page_number: int
    attempt: int
    timeout_seconds: float


class Transport(ABC):
    """Interface to the catalog API. A *span* is a range of one chain's pages fetched by one task."""

    @abstractmethod
    def spans(self, chains: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Split chains into spans, partitioned across tasks, with the columns :meth:`get` needs.

        A span runs from ``first_page`` to ``last_page``, or to the chain's end if that is null.
        """

    @abstractmethod
    def get(self, request: PageRequest, span: Mapping) -> PageResponse:
        """Make a single request. Failures are returned as responses rather than raised."""

    def wait(self, seconds: float) -> None:
        """Sleep before the next retry."""
        time.sleep(seconds)


def key_from_environment() -> str | None:
    """Read the API key from the calling process's environment."""
    return os.environ.get(API_KEY_ENV_VAR)


class HttpTransport(Transport):
    """Transport for the live API, limited to ``connections`` concurrent connections.

    Each executor calls ``read_key`` itself, so the API key is never serialized with a task. The key
    is part of every URL, so :meth:`get` never exposes URLs or error messages, and it redacts the
    key from links in the response body.
    """

    def __init__(
        self,
        base_url: str,
        read_key: Callable[[], str | None] = key_from_environment,
        connections: int = DEFAULT_CONNECTIONS,
        opener: Callable = urlopen,
    ):
        self._games_url = f"{base_url.rstrip('/')}/games"
        self._read_key = read_key
        self._connections = connections
        self._open = opener
        self._key_parameter()

    def spans(self, chains: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Create one span per date slice, unless ``max_pages`` is set, as it limits the whole segment."""
        if policy.max_pages is None:
            step = F.expr(f"INTERVAL {policy.slice_days} DAYS")
            slice_end = F.least(
                "last_date", F.date_add("first_date", policy.slice_days - 1)
            )
            slice_start = F.explode(F.sequence("first_date", "last_date", step))
            chains = chains.withColumn("first_date", slice_start).withColumn(
                "last_date", slice_end
            )
        page_bounds = {
            "first_page": F.lit(1),
            "last_page": F.lit(policy.max_pages).cast("int"),
        }
        return chains.withColumns(page_bounds).repartition(self._connections)

    def get(self, request: PageRequest, span: Mapping) -> PageResponse:
        query = urlencode(
            {
                "dates": f"{request.first_date},{request.last_date}",
                "ordering": request.ordering,
                "page_size": request.page_size,
                "page": request.page_number,
            }
        )
        key_parameter = self._key_parameter()
        url = f"{self._games_url}?{key_parameter}&{query}"
        http_request = Request(
            url, headers={"Accept": "application/json", "User-Agent": "launchboard"}
        )
        try:
            with self._open(http_request, timeout=request.timeout_seconds) as response:
                status, content = response.status, response.read()
        except HTTPError as http_error:
            return PageResponse(http_error.code)
        except (OSError, HTTPException) as error:
            return PageResponse(
                timed_out=isinstance(getattr(error, "reason", error), TimeoutError)
            )
        try:
            return PageResponse(
                status, content.decode("utf-8").replace(key_parameter, "key=")
            )
        except UnicodeDecodeError:
            return PageResponse(status)

    def _key_parameter(self) -> str:
        if not (key := self._read_key()):
            raise ValueError(
                f"The live service needs a key. Set {API_KEY_ENV_VAR}, on executors too."
            )
        return urlencode({"key": key})


class RecordedTransport(Transport):
    """Transport that replays landed responses. Unrecorded attempts get an empty response."""

    def __init__(self, responses: DataFrame):
        self._responses = responses

    def __getstate__(self) -> dict:
        # Exclude the DataFrame from pickling; tasks read the responses from their span rows.
        return {}

    def spans(self, chains: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Create spans up to each chain's recorded stop page, so they can all run in parallel."""
        page = F.col("page_number")
        span_size = policy.span_pages
        outcomes = resolve_page_outcomes(self._responses, max_attempts=policy.attempts)
        stop_page = F.coalesce("stop_page", F.lit(1)).cast("int")
        span_key = [*CHAIN_KEY, "first_page"]
        # Each collected set is bounded by span_pages * attempts, regardless of chain length.
        span_responses = (
            self._responses.filter(
                (page >= 1) & F.col("attempt").between(1, policy.attempts)
            )
            .withColumn("first_page", page - (page - 1) % span_size)
            .groupBy(*span_key)
            .agg(
                F.collect_set(F.struct(page, "attempt", "http_status", "body")).alias(
                    "recorded"
                )
            )
        )
        return (
            chains.join(
                find_stop_pages(outcomes, policy.max_pages), list(CHAIN_KEY), "left"
            )
            .withColumn(
                "first_page",
                F.explode(F.sequence(F.lit(1), stop_page, F.lit(span_size))),
            )
            .withColumn(
                "last_page", F.least(F.col("first_page") + (span_size - 1), stop_page)
            )
            .join(span_responses, span_key, "left")
        )

    def get(self, request: PageRequest, span: Mapping) -> PageResponse:
        for response in span["recorded"] or ():
            if (response["page_number"], response["attempt"]) == (
                request.page_number,
                request.attempt,
            ):
                return PageResponse(
                    response["http_status"],
                    response["body"],
                    response["http_status"] is None,
                )
        return PageResponse()

    def wait(self, seconds: float) -> None:
        """Skip the backoff, which has no effect on recorded responses."""


def fetch_span(
    span: Mapping, transport: Transport, policy: FetchPolicy
) -> Iterator[dict]:
    """Fetch a span's pages in order, with retries, until pagination ends. Yields a row per attempt."""
    chain_fields = {
        name: span[name] for name in (*CHAIN_KEY, "first_date", "last_date")
    }
    page = span["first_page"]
    attempt = 1
    waited_seconds = 0.0
    while span["last_page"] is None or page <= span["last_page"]:
        request = PageRequest(
            span["first_date"],
            span["last_date"],
            span["ordering"],
            policy.page_size,
            page,
            attempt,
            policy.timeout_seconds,
        )
        response = transport.get(request, span)
        outcome, result_count = _classify_response(response)
        cause = _describe_failure(response) if outcome == "failed" else None
        if cause and attempt < policy.attempts:
            outcome = "retry"
        yield {
            **chain_fields,
            "page_number": page,
            "attempt": attempt,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "http_status": response.status,
            "cause": cause,
            "body": response.body,
            "waited_seconds": waited_seconds,
            "result_count": result_count,
            "outcome": outcome,
        }
        if outcome == "more":
            page, attempt, waited_seconds = page + 1, 1, 0.0
        elif outcome == "retry":
            backoff = attempt * policy.backoff_seconds
            transport.wait(backoff)
            attempt = attempt + 1
            waited_seconds = waited_seconds + backoff
        else:
            return


def _describe_failure(response: PageResponse) -> str:
    """Return the cause code for a failed response."""
    if response.status is None:
        return "timeout" if response.timed_out else "no_answer"
    return "bad_body" if response.status == HTTP_OK else "http_error"


def _classify_response(response: PageResponse) -> tuple[str, int | None]:
    """Return a response's outcome and result count."""
    payload = (
        _parse_json_object(response.body)
        if response.status == HTTP_OK and response.body
        else None
    )
    if payload is None:
        return "failed", None
    results = payload.get("results")
    if not isinstance(results, list) or not results:
        return "empty", 0
    return "last" if payload.get("next") in (None, "") else "more", len(results)


def _parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None
