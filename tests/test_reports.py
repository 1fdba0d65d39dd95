"""Test the rankings, briefing sections, and the calendar CSV and Markdown digest exports."""

import csv
from pathlib import Path

from launchboard import schemas
from launchboard.jobs.backfill import backfill_calendar
from launchboard.operators import briefing, models, rankings
from launchboard.plans import reports
from launchboard.sinks import calendar_csv, digest
from tests.rows import (
    AS_OF,
    list_parquet_files,
    date_at_offset,
    make_genres_json,
    make_platforms_json,
    snapshots,
    title,
    values,
)


def create_base_games_df(spark, *rows: dict):
    return models.base_games(snapshots(spark, *rows))


def calendar(spark, *rows: dict):
    return models.release_calendar(create_base_games_df(spark, *rows))


def test_release_bucket_depends_only_on_release_date(spark):
    rows = [
        title(1, 0, tba=True, segment="upcoming"),
        title(2, 1),
        title(3, None, tba=False),
    ]
    assert values(calendar(spark, *rows), "game_id", "release_bucket") == [
        (1, "recent"),
        (2, "upcoming"),
        (3, "tba"),
    ]


def test_window_bounds_are_inclusive(spark):
    offsets = [-91, -90, -31, -30, 0, 1, 30, 31, 90, 91, 365, 366, None]
    summary_df = briefing.window_summary(
        calendar(spark, *map(title, range(13), offsets))
    )
    assert values(summary_df, "window_no", "titles") == [
        (1, 2),
        (2, 4),
        (3, 2),
        (4, 4),
        (5, 2),
    ]


def test_critic_score_breaks_ties_for_ranking_but_not_standout(spark):
    rows = [
        title(1, -20, name="Older", rating=4.5, metacritic=90),
        title(2, -10, name="Newer", rating=4.5, metacritic=70),
        title(3, -5, name="Unmeasured", rating=float("nan")),
    ]
    assert values(
        rankings.top_titles(create_base_games_df(spark, *rows)),
        "rank_in_group",
        "game_name",
    ) == [
        (1, "Older"),
        (2, "Newer"),
        (3, "Unmeasured"),
    ]
    assert briefing.window_summary(calendar(spark, *rows)).first().standout == "Newer"


def test_csv_preserves_special_characters_and_row_order_across_part_files(
    spark, tmp_path, many_tasks
):
    names = [
        " pad ",
        'say "hi"',
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "NULL",
        "é😀",
    ]
    names += ['"', '""', "\t", "#1", "\\N", "nul\0", '\\"', "", None]
    calendar_df = calendar(
        spark, *(title(i, i, name=name) for i, name in enumerate(names, start=1))
    )
    export = calendar_csv.export_calendar(calendar_df, str(tmp_path), AS_OF)
    assert (Path(export.path).name, export.rows) == (
        "release_calendar_2024-03-04.csv",
        len(names),
    )

    part_files = sorted(Path(export.path).glob("part-*"))
    written_names = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == schemas.CALENDAR_CSV.names
            written_names += [row["game_name"] for row in reader]
    assert len(part_files) > 1
    assert written_names == [name or "" for name in names]

    round_trip_df = calendar_csv.read_numbered_calendar(spark, export.path)
    assert values(round_trip_df, "row_no", "game_name") == [
        (row_no, name or None) for row_no, name in enumerate(names, start=1)
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    calendar_csv.export_calendar(
        calendar(spark, title(1), title(2)), str(tmp_path), AS_OF
    )
    export = calendar_csv.export_calendar(
        calendar(spark, title(3)), str(tmp_path), AS_OF
    )
    assert values(calendar_csv.read_calendar(spark, export.path), "game_id") == [3]


def test_digest_matches_golden_file(spark, tmp_path):
    rows = [
        title(1, -3, name="Moss Harbor", rating=4.25),
        title(
            2,
            40,
            name="Tin Comet",
            added=1320,
            platforms_json=make_platforms_json("Slate", "Deck"),
        ),
        title(3, 200, name="Far Fields", genres_json=make_genres_json("Cozy")),
    ]
    top_titles_df = rankings.top_titles(create_base_games_df(spark, *rows))
    export = digest.export_digest(
        calendar(spark, *rows), top_titles_df, str(tmp_path), AS_OF, "a test"
    )
    assert Path(export.path).name == "release_digest_2024-03-04.md"
    assert Path(export.path).read_text(encoding="utf-8") == (
        Path(__file__).with_name("expected_digest.md").read_text(encoding="utf-8")
    )


def test_digest_tables_match_briefing_queries(spark, data_dir):
    def format_cell(value) -> str:
        if isinstance(value, int | float):
            return f"{value:,g}"
        return "n/a" if value is None else value

    expected = {}
    for section, query in [
        (digest.WINDOWS, reports.window_summary),
        (digest.PLATFORM_MIX, reports.platform_mix),
        (digest.GENRE_MIX, reports.genre_mix),
    ]:
        for row_no, *cells in query(spark, data_dir).collect():
            expected[section, row_no] = list(map(format_cell, cells))
    for cell in sorted(reports.highlight_tables(spark, data_dir).collect()):
        section = digest.RECENT if cell.table_name == "recent" else digest.UPCOMING
        expected.setdefault((section, cell.row_no), []).append(cell.cell)

    assert sorted(reports.release_digest(spark, data_dir).collect()) == sorted(
        (*key, f"| {' | '.join(cells)} |") for key, cells in expected.items()
    )


def test_backfill_rebuilds_single_date_and_is_idempotent(spark, warehouse):
    history_df = snapshots(
        spark, title(1, 1, on=date_at_offset(-1)), title(1, 0), title(2, None)
    )
    mart = warehouse.calendar_history
    backfill_calendar(mart, history_df, [date_at_offset(-1)])
    initial_files = list_parquet_files(mart.path)
    backfill_calendar(mart, history_df, [AS_OF])
    assert initial_files < list_parquet_files(mart.path)
    assert values(
        backfill_calendar(mart, history_df), "snapshot_date", "release_bucket"
    ) == [
        (date_at_offset(-1), "upcoming"),
        (AS_OF, "recent"),
        (AS_OF, "tba"),
    ]
