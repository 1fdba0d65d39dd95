"""Test the page audits, run audits and streaming queries against hand-computed results.

The malformed records are synthetic test data.
"""

from datetime import datetime, timedelta

from tests.rows import (
    AS_OF,
    NOON,
    date_at_offset,
    make_genres_json,
    make_api_page,
    result,
    run,
    title,
)


def after(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_game_update(
    update_id: int, game_id: int, updated: datetime, **columns
) -> dict:
    return {"update_id": update_id, "game_id": game_id, "updated": updated} | columns


def make_run_event(event_id: int, run_id: str, status: str, **columns) -> dict:
    return run(run_id, status, event_id=event_id, received_at=NOON) | columns


def test_malformed_records_report_first_invalid_field(expect):
    results = [
        {"id": "7", "released": "", "rating": "4.5", "added": None},
        {"id": None, "released": "soon"},
        5,
        result(1, released="2024-02-30", rating="high"),
        result(1, metacritic="", added="1,204"),
    ]
    pages = [make_api_page("run", 9, results)] * 2 + [
        make_api_page("run", 1, results, http_status=500)
    ]
    expect("malformed_records", columns="result_no field bad_value", api_pages=pages)(
        (2, "id", None),
        (3, "id", None),
        (4, "released", "2024-02-30"),
        (5, "metacritic", ""),
    )


def test_key_conflicts_exclude_retries_and_other_snapshot_dates(expect):
    pages = [
        *[make_api_page("b", 1, [result(1), result("1"), result(2)])] * 2,
        make_api_page("b", 1, [result(2), result(3)], attempt=2),
        make_api_page("a", 7, [result(1, released="soon"), result(3)]),
        make_api_page("c", 1, [result(3)], attempt=4),
        make_api_page("d", 1, [result(2)], snapshot_date=date_at_offset(-1)),
    ]
    expect("snapshot_key_conflicts", api_pages=pages)((AS_OF, 1, 3, 2, 2, "a"))


def test_schema_drift_distinguishes_types_and_counts_only_objects(expect):
    pages = [
        make_api_page("old", 1, [{"id": 1}], snapshot_date=date_at_offset(-1)),
        *[
            make_api_page(
                "new", 1, [{"id": 1, "Id": None}, {"id": "2"}, {}, {"id": 3}, 7]
            )
        ]
        * 2,
    ]
    expect("payload_key_drift", api_pages=pages)(
        (date_at_offset(-1), "id", "number", 1, 1.0, date_at_offset(-1), True),
        (AS_OF, "id", "number", 2, 0.5, date_at_offset(-1), True),
        (AS_OF, "id", "string", 1, 0.25, AS_OF, True),
        (AS_OF, "Id", "null", 1, 0.25, AS_OF, False),
    )


def test_reconciliation_reports_first_matching_finding(expect):
    runs = [
        run("ok", rows_loaded=2),
        run("blank"),
        run("gone"),
        run("loud", "SUCCEEDED"),
    ]
    rows = [
        title(i, run_id=run_id)
        for i, run_id in enumerate(["ok", "ok", "blank", "loud", "OK"])
    ]
    runs.append(run("x", "failed"))
    expect("ledger_reconciliation", ingestion_runs=runs, game_snapshots=rows)(
        ("ok", "succeeded", 2, 2, "ok"),
        ("blank", "succeeded", None, 1, "miscounted"),
        ("gone", "succeeded", None, 0, "replaced"),
        ("loud", "SUCCEEDED", None, 1, "stray_rows"),
        ("x", "failed", None, 0, "not_loaded"),
        ("OK", None, None, 1, "unrecorded"),
    )


def test_run_health_fills_date_gaps_and_interpolates_durations(expect):
    runs = [
        run("a", completed_at=after(10), rows_loaded=3),
        run("b", completed_at=after(20.5)),
        run("backwards", completed_at=after(-1), rows_loaded=4),
        run("odd", "Failed", error_message="Aardvark"),
        run("c", "failed", error_message="Timeout"),
        run("d", "failed", error_message="Refused\ntwice"),
        run("e", "running", snapshot_date=date_at_offset(-2)),
    ]
    expect("daily_run_health", ingestion_runs=runs)(
        (date_at_offset(-2), 1, 0, 0, 1, 0, None, None, None),
        (date_at_offset(-1), 0, 0, 0, 0, 0, None, None, None),
        (AS_OF, 6, 3, 2, 0, 7, 15.25, 19.975, "Refused"),
    )


def test_staleness_counts_only_updates_strictly_before_midnight(expect):
    timestamps = [
        "2024-03-04T12:00:00",
        "2024-03-04T12:00:00",
        "2024-03-04T12:00:09",
        "noon",
    ]
    rows = [
        title(i, None, on=date_at_offset(1), updated_at=ts)
        for i, ts in enumerate(timestamps)
    ]
    updates = [
        make_game_update(1, 0, after(9.9), released="2025-01-01"),
        make_game_update(2, 0, after(9.9), released="soon"),
        make_game_update(3, 1, after(12 * 3600)),
        make_game_update(4, 2, after(9)),
        make_game_update(5, 3, after(9)),
    ]
    expect("snapshot_staleness", game_snapshots=rows, title_updates=updates)(
        (date_at_offset(1), 0, 2, 9, False)
    )


def test_run_ledger_breaks_timestamp_ties_by_highest_event_id(expect):
    runs = [run("tied", "running"), run("done", completed_at=after(5), rows_loaded=7)]
    events = [
        make_run_event(2, "tied", "failed"),
        make_run_event(1, "tied", "succeeded"),
    ]
    events.append(make_run_event(3, "done", "running"))
    expect("stream_run_ledger", ingestion_runs=runs, run_events=events)(
        (AS_OF, "failed", 1, 0, 0, NOON), (AS_OF, "succeeded", 1, 7, 0, after(5))
    )


def test_run_is_stalled_only_after_exceeding_thirty_minutes(expect):
    events = [
        make_run_event(i, run_id, "running")
        for i, run_id in enumerate(["on time", "slow", "open"])
    ]
    events += [
        make_run_event(4, "on time", "succeeded", completed_at=after(1800)),
        make_run_event(5, "on time", "failed", completed_at=after(5000)),
        make_run_event(6, "slow", "failed", completed_at=after(1800.5)),
        make_run_event(
            7,
            "no start",
            "succeeded",
            completed_at=after(4000),
            received_at=after(7200),
        ),
    ]
    expect("stream_stalled_runs", run_events=events)(
        ("slow", NOON, after(1800.5), "slow", 1800), ("open", NOON, None, "open", 7200)
    )


def test_fetch_health_window_is_end_exclusive_and_counts_bytes(expect):
    pages = [
        *[make_api_page("run", 1, [], body="é")] * 2,
        make_api_page("run", 1, [], attempt=2, http_status=None, body=None),
        make_api_page(
            "run", 1, [], attempt=3, http_status=502, body="x", fetched_at=after(599.9)
        ),
        make_api_page("run", 2, [], body="{}", fetched_at=after(600)),
    ]
    expect("stream_fetch_health", api_pages=pages)(
        (NOON, "recent", 3, 2, 1, 1, 1, 3), (after(600), "recent", 1, 0, 0, 0, 0, 2)
    )


def test_streaming_calendar_keeps_latest_row_for_removed_titles(expect):
    rows = [title(1, None), title(1, on=date_at_offset(-1))]
    rows.append(title(2, 1, date_at_offset(-1), genres_json=make_genres_json("b", "B")))
    columns = "game_id snapshot_date is_current release_bucket genre_names"
    expect("stream_calendar_refresh", columns=columns, game_snapshots=rows)(
        (1, AS_OF, True, "tba", None),
        (2, date_at_offset(-1), False, "upcoming", "B, b"),
    )


def test_date_changes_are_ordered_by_event_time_then_update_id(expect):
    updates = [
        make_game_update(9, 1, after(0), released=str(date_at_offset(5))),
        *[make_game_update(2, 1, after(1), released="2025")] * 2,
        make_game_update(1, 1, after(1), released=str(date_at_offset(6))),
        make_game_update(3, 1, after(2)),
        make_game_update(4, 1, after(3), released=str(date_at_offset(2))),
        make_game_update(5, 2, after(3), released=str(date_at_offset(2))),
    ]
    expect("stream_release_date_changes", title_updates=updates)(
        (1, 1, after(1), date_at_offset(5), date_at_offset(6), "delayed"),
        (2, 1, after(1), date_at_offset(6), None, "undated"),
        (4, 1, after(3), None, date_at_offset(2), "dated"),
    )


def test_trending_requires_two_observations_within_seven_days(expect):
    window_end = datetime(2024, 3, 11)
    final_updates = {1: (-1, 15), 2: (-1, 15), 3: (0, 99), 4: (-1, 10), 5: (-1, None)}
    updates = [
        make_game_update(game_id, game_id, NOON, added=10) for game_id in final_updates
    ] * 2
    updates += [
        make_game_update(
            10 + game_id, game_id, window_end + timedelta(seconds=offset), added=added
        )
        for game_id, (offset, added) in final_updates.items()
    ]
    expect("stream_trending_titles", title_updates=updates)(
        (AS_OF, 1, 1, 5, 2), (AS_OF, 2, 2, 5, 2)
    )
