"""Test API fetching without network access, using a fake API key and mock responses."""

import json
from collections import Counter
from io import BytesIO
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from launchboard.jobs.ingest import ingest_from_service, record_fetch_failures
from launchboard.operators.pages import CHAIN_KEY, RUN_KEY
from launchboard.plans.cross_check import get_query_sql
from launchboard.sources.service import (
    CatalogService,
    to_landed_responses,
    summarize_page_attempts,
)
from launchboard.sources.tables import read_table
from launchboard.sources.transport import (
    API_KEY_ENV_VAR,
    FetchPolicy,
    HttpTransport,
    RecordedTransport,
    fetch_span,
)
from tests.compare import assert_matches_sql
from tests.rows import (
    AS_OF,
    date_at_offset,
    make_api_page,
    create_api_pages_df,
    result,
    values,
)

API_KEY = "made-up-key"
REQUEST_WINDOW = {
    "snapshot_date": AS_OF,
    "run_id": "run",
    "segment": "recent",
    "first_date": AS_OF,
    "last_date": AS_OF,
    "ordering": "-released",
    "first_page": 1,
    "last_page": 9,
}


def fetch_with_mock_responses(
    monkeypatch, responses: list, policy: FetchPolicy
) -> tuple[list[dict], list]:
    """Run a fetch against mock response bodies and errors; return its attempts and backoff delays."""
    response_iter, delays = iter(responses), []

    def open_url(request, timeout):
        assert timeout == policy.timeout_seconds
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return addinfourl(BytesIO(response), {}, request.full_url, 200)

    monkeypatch.setattr("time.sleep", delays.append)
    transport = HttpTransport("https://api.example", lambda: API_KEY, opener=open_url)
    return list(fetch_span(REQUEST_WINDOW, transport, policy)), delays


def test_failed_attempts_are_retried_with_linear_backoff(monkeypatch):
    last_page = b'{"next": null, "results": [{}]}'
    responses = [
        HTTPError("", 502, "", {}, None),
        TimeoutError(),
        b"\xff",
        b"[]",
        last_page,
    ]
    policy = FetchPolicy(attempts=5, backoff_seconds=0.5, timeout_seconds=7)
    rows, delays = fetch_with_mock_responses(monkeypatch, responses, policy)
    assert [row["http_status"] for row in rows] == [502, None, 200, 200, 200]
    assert [row["outcome"] for row in rows] == ["retry"] * 4 + ["last"]
    assert [row["cause"] for row in rows] == [
        "http_error",
        "timeout",
        "bad_body",
        "bad_body",
        None,
    ]
    assert delays == [0.5, 1.0, 1.5, 2.0]


def test_page_fails_after_max_attempts_and_api_key_is_redacted(monkeypatch):
    body_with_key = json.dumps(
        {"next": f"/games?key={API_KEY}&page=2", "results": [{}]}
    ).encode()
    rows, delays = fetch_with_mock_responses(
        monkeypatch, [body_with_key, *[URLError(API_KEY)] * 3], FetchPolicy()
    )
    assert [row["outcome"] for row in rows] == ["more", "retry", "retry", "failed"]
    assert delays == [1, 2]
    assert API_KEY not in repr(rows)


def test_http_transport_requires_api_key(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=API_KEY_ENV_VAR):
        HttpTransport("https://api.example")


def test_fetch_policy_rejects_zero_attempts():
    with pytest.raises(ValueError, match="attempts"):
        FetchPolicy(attempts=0)


def test_ingest_fetches_each_segment_up_to_max_pages(spark, warehouse):
    def serve_unlimited_pages(request, timeout):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        assert query["key"] == API_KEY
        game_id = int(query["page"]) * (-1 if query["ordering"] == "-released" else 1)
        record = {"id": game_id, "name": f"{query['page_size']} of {query['dates']}"}
        body = json.dumps({"next": "more", "results": [record]})
        return addinfourl(BytesIO(body.encode()), {}, request.full_url, 200)

    transport = HttpTransport(
        "https://api.example/", lambda: API_KEY, opener=serve_unlimited_pages
    )
    ingest_from_service(
        warehouse, CatalogService(transport, FetchPolicy(25, max_pages=2)), AS_OF
    )
    assert values(warehouse.history.read(), "game_id", "segment", "name") == [
        (-2, "recent", "25 of 2023-03-05,2024-03-04"),
        (-1, "recent", "25 of 2023-03-05,2024-03-04"),
        (1, "upcoming", "25 of 2024-03-05,2025-03-04"),
        (2, "upcoming", "25 of 2024-03-05,2025-03-04"),
    ]
    assert values(warehouse.runs(), "status", "pages_fetched", "segments_fetched") == [
        ("succeeded", 4, 2)
    ]


def test_single_page_spans_match_sequential_pagination(spark, awkward_dir):
    recorded_df = read_table(spark, awkward_dir, "api_pages")
    service = CatalogService(RecordedTransport(recorded_df), FetchPolicy(span_pages=1))
    fetched_df = summarize_page_attempts(
        service.fetch(recorded_df.select(*CHAIN_KEY).distinct())
    )
    assert_matches_sql(fetched_df, get_query_sql("api_page_fetch"), awkward_dir)


def test_pagination_ends_at_first_stop_page_despite_later_recorded_pages(spark):
    pages = [
        make_api_page("run", number, [result(number)], more=number != 30)
        for number in range(1, 60)
    ]
    recorded_df = create_api_pages_df(spark, *pages)
    service = CatalogService(RecordedTransport(recorded_df), FetchPolicy(span_pages=4))
    fetched_df = service.fetch(recorded_df.select(*CHAIN_KEY).distinct())
    assert values(fetched_df, "page_number") == list(range(1, 31))


def test_api_key_is_not_serialized_with_transport(monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, API_KEY)
    assert API_KEY.encode() not in cloudpickle.dumps(
        HttpTransport("https://api.example")
    )


def test_logs_every_request_and_never_fetches_past_last_page(warehouse, tmp_path):
    # One title per page: 260 share a release date and three have distinct dates.
    release_dates = [
        str(date_at_offset(offset)) for offset in (*[-20] * 260, -365, 0, 365)
    ]
    call_log_path = str(tmp_path / "calls")

    def open_url(request, timeout):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        (first_date, last_date), page_number = query["dates"].split(","), int(
            query["page"]
        )
        with open(call_log_path, "a") as log:
            log.write(f"{first_date} {page_number} {TaskContext.get().partitionId()}\n")
        ids = [
            game_id
            for game_id, released in enumerate(release_dates)
            if first_date <= released <= last_date
        ]
        if page_number > max(len(ids), 1):
            raise HTTPError("", 404, "", {}, None)
        results = [{"id": game_id} for game_id in ids[page_number - 1 : page_number]]
        body = json.dumps(
            {"next": "more" if page_number < len(ids) else None, "results": results}
        )
        return addinfourl(BytesIO(body.encode()), {}, request.full_url, 200)

    transport = HttpTransport("https://api.example", lambda: API_KEY, 6, open_url)
    ingest_from_service(warehouse, CatalogService(transport), AS_OF)
    sent_requests = [
        line.split() for line in (tmp_path / "calls").read_text().splitlines()
    ]
    logged_attempts = values(
        warehouse.fetch_attempts.read(), "first_date", "page_number", "http_status"
    )
    assert [
        (str(first_date), *rest) for first_date, *rest in logged_attempts
    ] == sorted(
        (first_date, int(page_number), 200)
        for first_date, page_number, _ in sent_requests
    )
    assert len({partition_id for *_, partition_id in sent_requests}) == 6
    assert values(warehouse.history.read(), "game_id") == list(range(263))
    assert values(warehouse.runs(), "status", "pages_fetched", "segments_fetched") == [
        ("succeeded", 263, 2)
    ]


def test_run_ledger_records_authentication_failure(warehouse):
    def raise_unauthorized(request, timeout):
        raise HTTPError(request.full_url, 401, "", {}, None)

    transport = HttpTransport(
        "https://api.example", lambda: API_KEY, opener=raise_unauthorized
    )
    ingest_from_service(
        warehouse, CatalogService(transport, FetchPolicy(attempts=1)), AS_OF
    )
    (entry,) = warehouse.runs().collect()
    assert entry.status == "failed" and "http_error, status 401" in entry.error_message
    assert API_KEY not in repr([entry, *warehouse.fetch_attempts.read().collect()])


def test_failed_runs_are_recorded_once_with_their_last_error(spark, warehouse):
    valid_pages = [
        make_api_page(run_id, 1, [], segment="upcoming")
        for run_id in ("slow", "broken", "healed")
    ]
    recorded_df = create_api_pages_df(
        spark,
        *valid_pages,
        make_api_page("slow", 1, [], http_status=500),
        make_api_page("slow", 1, [], attempt=3, http_status=None, body=None),
        make_api_page("broken", 1, [result(1)], more=True),
        make_api_page("broken", 2, [], attempt=3, body="[]"),
        make_api_page("healed", 1, [], attempt=2),
        make_api_page("refused", 1, [], attempt=3, http_status=429),
        make_api_page("halved", 1, []),
    )
    service = CatalogService(RecordedTransport(recorded_df))
    runs_df = recorded_df.select(*RUN_KEY)
    for _ in range(2):
        failures_df = record_fetch_failures(warehouse, service, runs_df.distinct())
    assert values(
        failures_df, "run_id", "segment", "page_number", "cause", "http_status"
    ) == [
        ("broken", "recent", 2, "bad_body", 200),
        ("halved", "upcoming", 1, "no_answer", None),
        ("refused", "recent", 1, "http_error", 429),
        ("slow", "recent", 1, "timeout", None),
    ]
    assert values(warehouse.runs(), "error_message") == values(
        failures_df, "error_message"
    )
    assert set(values(warehouse.runs(), "status", "rows_loaded")) == {("failed", 0)}
    assert warehouse.fetch_attempts.read().count() == 4 + 5 + 3 + 6 + 4


def test_fetched_pages_are_rebalanced_by_size_and_not_broadcast(spark, configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )

    def open_url(request, timeout):
        page_number = int(dict(parse_qsl(urlsplit(request.full_url).query))["page"])
        body = {
            "next": "more" if page_number < 400 else None,
            "results": [{"id": page_number}],
        }
        return addinfourl(BytesIO(json.dumps(body).encode()), {}, request.full_url, 200)

    transport = HttpTransport(
        "https://api.example", lambda: API_KEY, connections=1, opener=open_url
    )
    chain_df = spark.range(1).select(
        *(F.lit(REQUEST_WINDOW[name]).alias(name) for name in CHAIN_KEY)
    )
    landed_df = to_landed_responses(
        CatalogService(transport, FetchPolicy(slice_days=999)).fetch(chain_df)
    )
    with_partition_id_df = landed_df.withColumn("task", F.spark_partition_id())
    rows = with_partition_id_df.collect()
    assert sorted(row.page_number for row in rows) == list(range(1, 401))
    assert max(Counter(row.task for row in rows).values()) <= 100
    assert (
        "BuildLeft"
        not in with_partition_id_df._jdf.queryExecution().executedPlan().toString()
    )
