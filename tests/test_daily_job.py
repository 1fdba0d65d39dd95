"""Test the daily job from API pages to reports: as a single run, task by task, and in catch-up mode."""

from dataclasses import replace
from pathlib import Path

import pytest

from launchboard.jobs import LoadRejected, QualityGateFailed, layers
from launchboard.jobs.catch_up import catch_up
from launchboard.jobs.daily import TASKS, DailyJob
from launchboard.plans import daily, quality
from launchboard.plans.cross_check import get_query_sql, with_shared_relations
from launchboard.sinks.calendar_csv import read_numbered_calendar
from launchboard.storage.warehouse import Warehouse
from tests.compare import assert_matches_sql, connect_duckdb
from tests.rows import (
    AS_OF,
    list_parquet_files,
    date_at_offset,
    make_api_page,
    create_api_pages_df,
    result,
    make_tag,
    values,
)

GAME_TAGS = {
    "platforms": [{"platform": make_tag("Deck")}],
    "genres": [make_tag("Cozy"), make_tag("Logic")],
}
PAGES = [
    make_api_page(
        "run", 1, [result(1, -2, rating=4.0, **GAME_TAGS), result(2, -200)], more=True
    ),
    make_api_page("run", 2, [result(3, released=None)]),
    make_api_page(
        "run",
        1,
        [result(4, 9, added=5, **GAME_TAGS), result(5, 300)],
        segment="upcoming",
    ),
]


def create_daily_job(warehouse: Warehouse, pages: list[dict]) -> DailyJob:
    pages_df = create_api_pages_df(warehouse.spark, *pages)
    return DailyJob(warehouse, AS_OF, pages_df, f"{warehouse.root}/reports")


def read_published_reports(job: DailyJob) -> list[str]:
    files = [
        *Path(job.reports_dir).glob("*.md"),
        *Path(job.reports_dir).glob("*.csv/part-*"),
    ]
    return [file.read_text(encoding="utf-8") for file in sorted(files)]


def get_task_states(job: DailyJob) -> list[tuple]:
    return [row[1:] for row in values(job.task_log(), "task_no", "status", "row_count")]


def test_resuming_after_each_task_matches_uninterrupted_run(spark, warehouse, tmp_path):
    uninterrupted_job = create_daily_job(
        Warehouse(spark, str(tmp_path / "unbroken")), PAGES
    )
    run_result = uninterrupted_job.run()
    assert values(run_result.verdicts, "run_id", "pages_fetched", "rows_loaded") == [
        ("run", 3, 5)
    ]
    calendar_df = read_numbered_calendar(spark, run_result.reports.calendar_path)
    assert [row[1] for row in values(calendar_df, "row_no", "game_id")] == [
        4,
        5,
        2,
        1,
        3,
    ]

    create_daily_job(warehouse, PAGES).resume(until="ingest")
    ingested_files = list_parquet_files(warehouse.history.path)
    for task in TASKS:
        job = replace(
            create_daily_job(Warehouse(spark, warehouse.root), PAGES), source=None
        )
        job.resume(until=task)
    assert list_parquet_files(warehouse.history.path) == ingested_files
    assert get_task_states(job) == [
        ("succeeded", row_count) for row_count in (5, 6, 9, 7, 0, 5)
    ]
    assert read_published_reports(job) == read_published_reports(uninterrupted_job)

    uninterrupted_job.run()
    assert read_published_reports(job) == read_published_reports(uninterrupted_job)
    assert uninterrupted_job.warehouse.history.read().count() == 5


def test_rejected_load_publishes_nothing(warehouse):
    job = create_daily_job(warehouse, [make_api_page("run", 1, [result(1), result(1)])])
    with pytest.raises(LoadRejected):
        job.run()
    assert read_published_reports(job) == []


def test_quality_gate_reports_all_failed_rules_and_blocks_export(warehouse):
    job = create_daily_job(warehouse, [make_api_page("run", 1, [result(1, name=None)])])
    with pytest.raises(
        QualityGateFailed, match="key_nulls.*release_calendar.*top_titles"
    ):
        job.resume()
    assert get_task_states(job)[4:] == [("failed", 3), ("skipped", None)]
    assert read_published_reports(job) == []


def test_task_is_retried_once_and_rerun_invalidates_downstream_tasks(
    warehouse, monkeypatch
):
    calls = []

    def flaky_perform(_job, task: str) -> int:
        calls.append(task)
        if calls.count(task) <= {"base": 1, "marts": 2}.get(task, 0):
            raise OSError("lost the cluster")
        return 1

    monkeypatch.setattr(DailyJob, "_perform", flaky_perform)
    job = create_daily_job(warehouse, [])
    with pytest.raises(OSError):
        job.resume()
    assert calls == ["ingest", "base", "base", "intermediate", "marts", "marts"]
    assert get_task_states(job)[3:] == [
        ("failed", None),
        ("skipped", None),
        ("skipped", None),
    ]
    job.resume()
    assert calls[6:] == ["marts", "quality", "export"]
    job.run_task("marts")
    assert get_task_states(job)[3:] == [
        ("succeeded", 1),
        ("skipped", None),
        ("skipped", None),
    ]


def test_build_layer_rejects_unknown_layer(warehouse):
    with pytest.raises(ValueError, match="staging"):
        layers.build_layer(warehouse, "staging")


@pytest.fixture(scope="module")
def loaded_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample's snapshot history and ingestion runs, with the latest date loaded by DuckDB."""
    output_dir = tmp_path_factory.mktemp("loaded")
    history_sql = """
        WITH newest AS (
            FROM loaded_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM api_pages)
        )
        FROM game_snapshots ANTI JOIN newest USING (snapshot_date) UNION ALL BY NAME FROM newest
    """
    with connect_duckdb(sample_dir) as connection:
        history = connection.sql(with_shared_relations(history_sql))
        history.write_parquet(f"{output_dir}/game_snapshots.parquet")
        connection.sql("FROM ingestion_runs").write_parquet(
            f"{output_dir}/ingestion_runs.parquet"
        )
    return str(output_dir)


def test_sample_run_calendar_matches_sql(spark, sample_dir, loaded_dir):
    expected_sql = (
        f"SELECT * EXCLUDE (row_no) FROM ({get_query_sql('calendar_csv_export')})"
    )
    assert_matches_sql(
        daily.daily_release_run(spark, sample_dir), expected_sql, loaded_dir
    )


def test_sample_run_logs_row_count_per_task(spark, sample_dir, loaded_dir):
    layer_counts_sql = f"""
        SELECT sum(row_count) FROM ({get_query_sql("build_model_layers")})
        WHERE model NOT IN ('base_games', 'base_runs') GROUP BY layer ORDER BY layer
    """
    date_counts_sql = "SELECT count(*) FROM game_snapshots GROUP BY snapshot_date ORDER BY snapshot_date"
    with connect_duckdb(loaded_dir) as connection:
        layer_counts = [
            count for (count,) in connection.sql(layer_counts_sql).fetchall()
        ]
        date_counts = [count for (count,) in connection.sql(date_counts_sql).fetchall()]
    expected = zip(
        TASKS, [sum(date_counts), *layer_counts, 0, date_counts[-1]], strict=True
    )
    assert sorted(daily.scheduled_run_restart(spark, sample_dir).collect()) == [
        (task_no, task, "succeeded", row_count)
        for task_no, (task, row_count) in enumerate(expected, start=1)
    ]


def test_catch_up_publishes_each_valid_date_from_its_own_snapshot(spark, warehouse):
    pages_df = create_api_pages_df(
        spark,
        *PAGES,
        make_api_page(
            "older", 1, [result(7), result(8)], snapshot_date=date_at_offset(-1)
        ),
        make_api_page("older-void", 1, [], snapshot_date=date_at_offset(-1)),
        make_api_page(
            "nameless",
            1,
            [result(9, -200, name=None)],
            snapshot_date=date_at_offset(-2),
        ),
        make_api_page("void", 1, [], snapshot_date=date_at_offset(-3)),
        make_api_page("unasked", 1, [result(1)], snapshot_date=date_at_offset(1)),
    )
    reports_dir = Path(warehouse.root, "reports")
    catch_up_result = catch_up(
        warehouse,
        pages_df,
        str(reports_dir),
        [date_at_offset(-days_ago) for days_ago in range(5)],
    )
    assert sorted(catch_up_result.summary().collect()) == [
        (date_at_offset(-3), "void", "failed", 0, 0, 0, "load_failed", None, None),
        (date_at_offset(-2), "nameless", "succeeded", 1, 1, 1, "gate_failed", 2, None),
        (date_at_offset(-1), "older", "succeeded", 1, 1, 2, "published", 0, 2),
        (date_at_offset(-1), "older-void", "failed", 0, 0, 0, "published", 0, 2),
        (AS_OF, "run", "succeeded", 3, 2, 5, "published", 0, 5),
    ]
    assert catch_up_result.unpublished() == [
        date_at_offset(-4),
        date_at_offset(-3),
        date_at_offset(-2),
    ]
    assert len(list(reports_dir.glob("release_*"))) == 4
    older_calendar_df = read_numbered_calendar(
        spark, catch_up_result.days[date_at_offset(-1)].reports.calendar_path
    )
    assert values(older_calendar_df, "game_id") == [7, 8]
    assert values(warehouse.calendar.read(), "game_id") == [1, 2, 3, 4, 5]
    assert warehouse.history.dates() == [date_at_offset(-2), date_at_offset(-1), AS_OF]


def test_warehouse_data_test_failures_match_sql(spark, data_dir, tmp_path):
    ingestion_runs_sql = f"""
        WITH landed AS ({get_query_sql("ingest_snapshot")})
        FROM ingestion_runs ANTI JOIN landed USING (run_id)
        UNION ALL BY NAME
        SELECT DISTINCT ON (run_id)
            * EXCLUDE (failure), snapshot_date::TIMESTAMP AS started_at,
            snapshot_date - 365 AS window_start_date, snapshot_date + 365 AS window_end_date
        FROM landed
    """
    with connect_duckdb(data_dir) as connection:
        history = connection.sql(get_query_sql("snapshot_replace"))
        history.write_parquet(f"{tmp_path}/game_snapshots.parquet")
        connection.sql(ingestion_runs_sql).write_parquet(
            f"{tmp_path}/ingestion_runs.parquet"
        )
    suites = {
        "source": "source_data_tests",
        "model": "model_data_tests",
        "gate": "quality_gate",
    }
    expected_sql = " UNION ALL ".join(
        f"SELECT '{suite}' AS suite, relation, rule, column_name, failures FROM ({get_query_sql(query_name)})"
        for suite, query_name in suites.items()
    )
    assert_matches_sql(
        quality.warehouse_data_tests(spark, data_dir), expected_sql, str(tmp_path)
    )
