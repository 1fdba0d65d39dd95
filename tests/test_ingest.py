"""Tests for ingesting landed API pages and page files. Malformed pages are synthetic."""

from pathlib import Path

import pytest

from launchboard.jobs import LoadRejected, ingest
from launchboard.operators import loads, pages, records
from launchboard.plans.registry import discover_queries
from launchboard.sources.page_files import read_page_files
from tests.rows import (
    AS_OF,
    list_parquet_files,
    date_at_offset,
    make_genres_json,
    make_api_page,
    create_api_pages_df,
    result,
    snapshots,
    title,
    values,
    write_input_tables,
)


def test_page_chain_summary_reports_each_stop_reason(spark):
    def make_page_with_next(run_id: str, page_number: int, **columns) -> dict:
        return make_api_page(
            run_id, page_number, [result(1), None], more=True, **columns
        )

    pages_df = create_api_pages_df(
        spark,
        *(make_page_with_next("gap", page_number) for page_number in (1, 1, 2, 4)),
        *(
            make_page_with_next("broken", 1, attempt=attempt, body='{"next": "cut')
            for attempt in (1, 2, 3)
        ),
        make_page_with_next("broken", 1, attempt=4),
        make_page_with_next("drained", 1, http_status=502),
        make_page_with_next("drained", 1, attempt=2),
        make_api_page("drained", 2, [], more=True),
        make_api_page("ended", 1, [result(1)]),
        make_page_with_next("ended", 1, attempt=2),
        make_page_with_next("ended", 2, body="junk"),
    )
    columns = ("run_id", "pages_kept", "results_kept", "pages_unused", "stop_reason")
    assert values(pages.summarize_page_chains(pages_df), *columns) == [
        ("broken", 0, 0, 1, "failed"),
        ("drained", 1, 2, 1, "empty"),
        ("ended", 1, 1, 1, "last"),
        ("gap", 2, 4, 1, "missing"),
    ]


def test_parse_records_applies_defaults_and_coerces_numbers(spark):
    results = [
        {"id": "7"},
        {
            "id": 8,
            "name": None,
            "rating": "4.5",
            "metacritic": 79.9,
            "genres": [{"b": 1, "a": 2}],
        },
    ]
    parsed_df = records.shape_records(
        create_api_pages_df(spark, make_api_page("run", 1, results))
    )
    assert values(
        parsed_df, "game_id", "name", "tba", "rating", "metacritic", "genres_json"
    ) == [
        (7, "Unknown title", False, None, None, "[]"),
        (8, None, False, 4.5, 79, '[{"a":2,"b":1}]'),
    ]


def test_only_partitions_with_successful_run_are_overwritten(spark, warehouse):
    warehouse.import_history(
        snapshots(spark, *(title(99, on=date_at_offset(-age)) for age in range(3)))
    )
    existing_files = list_parquet_files(warehouse.history.path)
    other_partition_files = {
        path for path in existing_files if str(AS_OF) not in path.parent.name
    }
    pages_df = create_api_pages_df(
        spark,
        make_api_page("good", 1, [result(1)], more=True),
        make_api_page("good", 2, [result(2)]),
        make_api_page("good", 1, [result(3)], segment="upcoming"),
        make_api_page("cut", 1, [result(4)], more=True),
        make_api_page("cut", 2, [], http_status=500),
        make_api_page("clash", 1, [result(4)]),
        make_api_page("typo", 1, [result(1, released="soon")]),
        make_api_page("void", 1, [], snapshot_date=date_at_offset(-1)),
    )
    for _ in range(2):
        run_status_df = ingest.ingest_pages(warehouse, pages_df)
        assert values(warehouse.history.read(), "game_id") == [1, 2, 3, 99, 99]
        assert values(
            warehouse.runs(), "run_id", "status", "rows_loaded", "error_message"
        ) == [
            ("clash", "failed", 0, loads.FAILURE_MESSAGES["duplicate"]),
            ("cut", "failed", 0, loads.FAILURE_MESSAGES["fetch"]),
            ("good", "succeeded", 3, None),
            ("typo", "failed", 0, loads.FAILURE_MESSAGES["record"]),
            ("void", "failed", 0, loads.FAILURE_MESSAGES["empty"]),
        ]
    assert values(
        loads.filter_succeeded_runs(run_status_df), "pages_fetched", "segments_fetched"
    ) == [(3, 2)]
    assert other_partition_files <= list_parquet_files(warehouse.history.path)


def test_pages_beyond_max_pages_are_ignored(spark, warehouse):
    pages_df = create_api_pages_df(
        spark,
        make_api_page("run", 1, [result(1)], more=True),
        make_api_page("run", 2, [], body=""),
    )
    ingest.load_pages(warehouse.history, pages_df, max_pages=1)
    assert values(warehouse.history.read(), "game_id") == [1]


def test_run_status_is_running_during_load_and_failed_after_error(
    spark, warehouse, monkeypatch
):
    def fail_write(_df):
        assert values(warehouse.runs(), "status", "completed_at") == [("running", None)]
        raise OSError("disk full")

    monkeypatch.setattr(warehouse.history, "replace_dates", fail_write)
    with pytest.raises(OSError):
        ingest.ingest_pages(
            warehouse, create_api_pages_df(spark, make_api_page("run", 1, [result(1)]))
        )
    (run,) = warehouse.runs().collect()
    assert (run.status, run.error_message) == ("failed", "OSError: disk full")
    assert run.completed_at > run.started_at


@pytest.mark.parametrize(
    "rows, rule", [([], "non_empty"), ([title(1), title(1)], "unique_key")]
)
def test_load_rows_validates_before_overwriting(spark, warehouse, rows, rule):
    ingest.load_rows(
        warehouse.history, snapshots(spark, title(9), title(9, on=date_at_offset(1)))
    )
    with pytest.raises(LoadRejected, match=rule):
        ingest.load_rows(warehouse.history, snapshots(spark, *rows))
    assert values(warehouse.history.read(), "game_id") == [9, 9]


def test_zero_byte_file_fails_folder_but_missing_file_does_not(spark, tmp_path):
    body_with_next = make_api_page("", 1, [result(1, name="Éclair\n")], more=True)[
        "body"
    ].replace(", ", ",\n")
    files = {
        "a+b%2Fc/recent_page_1.json": body_with_next.encode(),
        "a+b%2Fc/recent_page_3.json": b"never reached",
        "a+b%2Fc/notes.txt": b"no page",
        "hollow/recent_page_1.json": body_with_next.encode(),
        "hollow/recent_page_2.json": b"",
        "latin/upcoming_page_1.json": '{"next": "é"}'.encode("latin-1"),
    }
    for name, content in files.items():
        path = Path(tmp_path, "pages", str(AS_OF), name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    landed = ingest.land_page_files(
        spark, str(tmp_path / "pages"), str(tmp_path / "tables")
    )
    assert values(landed.results, "snapshot_date", "run_id", "name") == [
        (AS_OF, "a+b/c", "Éclair\n")
    ]
    assert values(landed.failed_folders, "run_id", "page_number") == [
        ("hollow", 2),
        ("latin", 1),
    ]


def test_read_page_files_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_page_files(spark, str(tmp_path / "nowhere"))


def test_long_page_chain_is_read_in_parallel_up_to_first_gap(spark, tmp_path):
    run_dir = tmp_path / str(AS_OF) / "run"
    run_dir.mkdir(parents=True)
    for page_number in (*range(1, 701), 5000):
        (run_dir / f"recent_page_{page_number}.json").write_text("{}")
    pages_df = read_page_files(spark, str(tmp_path)).selectExpr(
        "page_number", "spark_partition_id()"
    )
    page_numbers, partition_ids = zip(*pages_df.collect(), strict=True)
    assert sorted(page_numbers) == list(range(1, 701)) and len(set(partition_ids)) > 1


def test_json_with_trailing_non_whitespace_is_rejected(spark, tmp_path):
    suffixes = [" \n", "}]x", ',"x":1', '},{"y":1', "]", ",{}", ',"x"]', " 1"]
    valid_body = make_api_page("", 1, [result(1)])["body"]
    input_dir = write_input_tables(
        tmp_path,
        api_pages=[
            make_api_page(str(i), 1, [], body=valid_body + suffix)
            for i, suffix in enumerate(suffixes)
        ],
        game_snapshots=[
            title(i, genres_json=make_genres_json("A") + suffix)
            for i, suffix in enumerate(suffixes)
        ],
    )

    def collect_query_column(query_name: str, column: str) -> list:
        return values(discover_queries()[query_name](spark, input_dir), column)

    assert collect_query_column("page_chain", "stop_reason") == ["failed"] * 7 + [
        "last"
    ]
    assert collect_query_column("ingest_snapshot", "failure") == [None] + ["fetch"] * 7
    assert collect_query_column("stream_fetch_health", "bad_bodies") == [7]
    assert collect_query_column("genre_bridge", "game_id") == [0]
