"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from launchboard import cli
from tests.rows import (
    AS_OF,
    date_at_offset,
    make_api_page,
    result,
    run,
    make_tag,
    title,
    values,
    write_input_tables,
)

GENRES = [make_tag("Cozy"), make_tag("Logic")]
PAGES = [
    make_api_page("run", 1, [result(1, -2, genres=GENRES)], more=True),
    make_api_page("run", 2, [result(2, -200)]),
    make_api_page("run", 1, [result(3, 9, genres=GENRES)], segment="upcoming"),
]


@pytest.fixture
def launch(spark, warehouse):
    """Return a function that runs a CLI command on the test warehouse and returns its exit code."""
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", warehouse.root], spark
    )


def write_recorded_pages(pages_dir: Path) -> Path:
    pages_dir.mkdir(parents=True)
    for page in PAGES:
        file_name = f"{page['segment']}_page_{page['page_number']}.json"
        (pages_dir / file_name).write_text(page["body"])
    return pages_dir


def test_run_from_page_folder_then_query_with_sql(spark, launch, tmp_path, capsys):
    pages_dir = write_recorded_pages(tmp_path / "pages")
    output_dir = tmp_path / "answer"
    assert (
        launch(
            "run",
            "--as-of",
            AS_OF,
            "--run-folder",
            pages_dir,
            "--page-prefix",
            "/games/",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.startswith("3 titles in ") and f"files-{AS_OF}" in stdout

    assert launch("query", "source_data_tests", "--output", tmp_path / "tested") == 0
    assert values(spark.read.parquet(str(tmp_path / "tested")), "failures") == [0] * 18
    assert launch("test") == 0

    statement = "SELECT source_url, genre_name FROM genre_bridge JOIN top_titles USING (game_id)"
    assert launch("sql", statement, "--output", output_dir) == 0
    assert values(spark.read.parquet(str(output_dir)), "source_url", "genre_name") == [
        (f"/games/title-{game_id}", genre)
        for game_id in (1, 3)
        for genre in ("Cozy", "Logic")
    ]


def test_import_then_ingest_single_date_then_backfill(launch, warehouse, tmp_path):
    input_dir = write_input_tables(
        tmp_path / "tables",
        game_snapshots=[title(9, on=date_at_offset(-1))],
        ingestion_runs=[run("earlier")],
    )
    pages_dir = tmp_path / "pages"
    for snapshot_date in (AS_OF, date_at_offset(1)):
        write_recorded_pages(pages_dir / str(snapshot_date) / f"run-{snapshot_date}")

    assert launch("import", "--data-dir", input_dir) == 0
    assert (
        launch("ingest", "--as-of", AS_OF, "--page-files", pages_dir, "--max-pages", 1)
        == 0
    )
    assert launch("backfill") == 0
    assert values(warehouse.runs(), "run_id") == ["earlier", f"run-{AS_OF}"]
    assert values(warehouse.calendar_history.read(), "snapshot_date", "game_id") == [
        (date_at_offset(-1), 9),
        (AS_OF, 1),
        (AS_OF, 3),
    ]


def test_stream_and_query_commands_write_output(spark, launch, tmp_path):
    input_dir = write_input_tables(tmp_path / "tables", api_pages=PAGES)
    health_dir = str(tmp_path / "health")
    chains_dir = str(tmp_path / "chains")
    assert (
        launch(
            "stream", "fetch_health", "--data-dir", input_dir, "--output", health_dir
        )
        == 0
    )
    assert (
        cli.main(
            ["query", "page_chain", "--data-dir", input_dir, "--output", chains_dir],
            spark,
        )
        == 0
    )
    assert values(spark.read.parquet(health_dir), "requests") == [1, 2]
    assert values(spark.read.parquet(chains_dir), "pages_kept") == [1, 2]


def test_failed_task_reports_error_and_blocks_downstream_tasks(
    launch, warehouse, tmp_path, capsys
):
    input_dir = write_input_tables(
        tmp_path / "tables", api_pages=[make_api_page("run", 1, [result(1, name=None)])]
    )
    exit_codes = [
        launch("task", task, "--as-of", AS_OF, "--data-dir", input_dir)
        for task in cli.TASKS
    ]
    assert exit_codes == [0, 0, 0, 0, 1, 1]
    stderr = capsys.readouterr().err
    assert "key_nulls on release_calendar" in stderr and "waits for quality" in stderr
    assert not Path(warehouse.root, "reports").exists()
    assert (
        "skipped" in Path(warehouse.root, f"task_log/{AS_OF}/export.json").read_text()
    )


def test_data_tests_report_failures_for_selected_relations(launch, warehouse, capsys):
    assert launch("test", "--relations", "ingestion_runs") == 0
    assert launch("test", "--relations", "release_calendar") == 1
    assert "non_empty on release_calendar" in capsys.readouterr().err
    assert not Path(warehouse.root).exists()


def test_catch_up_fails_for_date_without_pages(launch, empty_dir, capsys):
    assert launch("catch-up", "--data-dir", empty_dir, "--dates", AS_OF) == 1
    assert f"Nothing was published for {AS_OF}" in capsys.readouterr().err


def test_resume_fails_at_load_for_date_without_pages(launch, empty_dir, capsys):
    assert launch("resume", "--as-of", AS_OF, "--data-dir", empty_dir) == 1
    assert f"No run of {AS_OF} succeeded" in capsys.readouterr().err
