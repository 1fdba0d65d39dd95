"""Test the history queries on three weekly snapshots against hand-computed results."""

import json
from datetime import date

from tests.rows import date_at_offset, make_genres_json, make_platforms_json, title

FIRST = date_at_offset(-14)
SECOND = date_at_offset(-7)
THIRD = date_at_offset(0)


def seen(
    game_id: int,
    snapshot_date: date,
    release_offset: int | None,
    platforms: str = "",
    **columns
) -> dict:
    columns |= {
        "released": None if release_offset is None else date_at_offset(release_offset)
    }
    return title(
        game_id,
        on=snapshot_date,
        platforms_json=make_platforms_json(*platforms),
        **columns
    )


# Title 1 is delayed and then reverted, 2 is removed and reappears without a release date, 3 gets
# a release date and is then removed, 4 has only changes that the diff ignores, and 5 is new.
HISTORY = [
    seen(1, FIRST, 5, "A", added=10),
    seen(1, SECOND, 9, "A", added=17),
    seen(1, THIRD, 5, "A", added=31),
    seen(2, FIRST, -3),
    seen(2, THIRD, None),
    seen(3, FIRST, None),
    seen(3, SECOND, -7, "B", rating=4.5, name=None),
    seen(4, SECOND, 1, "AB", added=0),
    seen(4, THIRD, 1, "BAA", added=14, tba=False),
    seen(5, THIRD, 2, added=3),
]


def test_release_date_moves_skip_missing_snapshots_and_count_reverts(expect):
    expect("release_date_moves", game_snapshots=HISTORY)(
        (1, SECOND, FIRST, 1, "delayed", date_at_offset(5), date_at_offset(9), 4, 12),
        (1, THIRD, SECOND, 2, "advanced", date_at_offset(9), date_at_offset(5), -4, 9),
        (2, THIRD, FIRST, 1, "undated", date_at_offset(-3), None, None, -3),
        (3, SECOND, FIRST, 1, "dated", None, date_at_offset(-7), None, None),
    )


def test_snapshot_diff_ignores_list_order_measures_and_null_tba_flag(expect):
    expect("snapshot_diff", game_snapshots=HISTORY)(
        (SECOND, FIRST, 1, "changed", "released"),
        (SECOND, FIRST, 2, "removed", None),
        (SECOND, FIRST, 3, "changed", "name,released,platforms"),
        (SECOND, FIRST, 4, "added", None),
        (THIRD, SECOND, 1, "changed", "released"),
        (THIRD, SECOND, 2, "added", None),
        (THIRD, SECOND, 3, "removed", None),
        (THIRD, SECOND, 5, "added", None),
    )


def test_snapshot_gap_or_reverted_values_start_new_version(expect):
    rows = [*HISTORY, seen(6, FIRST, 1), seen(6, THIRD, 1)]
    columns = "game_id version_no valid_from valid_to snapshots platform_names"
    expect(
        "title_version_history", "game_id IN (1, 4, 6)", columns, game_snapshots=rows
    )(
        (1, 1, FIRST, SECOND, 1, "A"),
        (1, 2, SECOND, THIRD, 1, "A"),
        (1, 3, THIRD, None, 1, "A"),
        (4, 1, SECOND, None, 2, "A, B"),
        (6, 1, FIRST, SECOND, 1, None),
        (6, 2, THIRD, None, 1, None),
    )


def test_bucket_transitions_distinguish_returning_and_new_titles(expect):
    expect("bucket_transitions", game_snapshots=HISTORY)(
        (SECOND, "upcoming", "upcoming", 1, 0),
        (SECOND, "upcoming", "absent", 1, 0),
        (SECOND, "tba", "recent", 1, 0),
        (SECOND, "absent", "upcoming", 1, 0),
        (THIRD, "upcoming", "upcoming", 2, 0),
        (THIRD, "absent", "tba", 1, 1),
        (THIRD, "recent", "absent", 1, 0),
        (THIRD, "absent", "upcoming", 1, 0),
    )


def test_momentum_requires_week_old_baseline_and_ranks_ties_equally(expect):
    declining_rows = [
        seen(6, day, 3, added=added)
        for day, added in [(FIRST, 9), (date_at_offset(-6), 0), (THIRD, 2)]
    ]
    columns = "game_id baseline_date baseline_added gain_per_day momentum_rank"
    expect(
        "interest_momentum", columns=columns, game_snapshots=HISTORY + declining_rows
    )(
        (1, SECOND, 17, 2.0, 1),
        (4, SECOND, 0, 2.0, 1),
        (5, None, None, None, None),
        (6, FIRST, 9, -0.5, 3),
    )


def test_snapshot_gap_resets_streak(expect):
    rows = [*HISTORY, seen(6, FIRST, 9, added=1), seen(6, THIRD, 9, added=99)]
    columns = "game_id snapshot_date rank_in_group previous_rank streak"
    expect("top_title_movement", "game_id IN (1, 2, 6)", columns, game_snapshots=rows)(
        (1, FIRST, 1, None, 1),
        (1, SECOND, 1, 1, 2),
        (1, THIRD, 2, 1, 3),
        (2, FIRST, 3, None, 1),
        (6, FIRST, 2, None, 1),
        (6, THIRD, 1, None, 1),
    )


def test_window_summary_history_includes_empty_windows(expect):
    expect(
        "window_summary_history", "window_name LIKE '% 30 days'", game_snapshots=HISTORY
    )(
        (FIRST, "Last 30 days", 0, 0, None, None, None),
        (SECOND, "Last 30 days", 1, 1, 4.5, 3, 1),
        (THIRD, "Last 30 days", 0, 0, None, None, -1),
        (FIRST, "Next 30 days", 2, 0, None, 1, None),
        (SECOND, "Next 30 days", 2, 0, None, 1, 0),
        (THIRD, "Next 30 days", 3, 0, None, 1, 1),
    )


def test_calendar_backfill_classifies_each_row_as_of_its_snapshot_date(expect):
    columns = "game_id release_month release_bucket days_from_snapshot primary_platform"
    expect("calendar_backfill", "game_id IN (2, 3)", columns, game_snapshots=HISTORY)(
        (2, date(2024, 3, 1), "upcoming", 11, "Unknown"),
        (2, None, "tba", None, "Unknown"),
        (3, None, "tba", None, "Unknown"),
        (3, date(2024, 2, 1), "recent", 0, "B"),
    )


def test_slip_rate_compares_first_and_last_snapshots(expect):
    rescheduled_rows = [seen(game_id, FIRST, 5, "A") for game_id in (6, 7, 8)]
    rescheduled_rows += [seen(6, THIRD, 7, "C"), seen(7, THIRD, 10), seen(8, THIRD, 4)]
    expect("slip_rate_by_platform", game_snapshots=HISTORY + rescheduled_rows)(
        ("A", 5, 2, 1, 0, 0.4, 3.5),
        ("B", 1, 0, 0, 0, 0.0, None),
        ("Unknown", 1, 0, 0, 1, 1.0, None),
    )


def test_launch_curve_uses_latest_snapshot_per_week(expect):
    measures_by_offset = {
        1: (4, 3.0),
        7: (7, 0.0),
        0: (None, None),
        -90: (1, None),
        -91: (1, None),
    }
    rows = [
        title(days, days, genres_json=make_genres_json("X"), added=added, rating=rating)
        for days, (added, rating) in measures_by_offset.items()
    ]
    rows.append(
        title(1, 2, on=date_at_offset(-1), genres_json=make_genres_json("Y"), added=99)
    )
    expect("launch_curve", game_snapshots=rows)(
        ("X", -1, 2, 5.5, 1, 3.0),
        ("X", 0, 1, None, 0, None),
        ("X", 12, 1, 1.0, 0, None),
    )


def test_primary_tag_name_is_chosen_by_title_count_then_name(expect):
    def make_title_with_genres(
        game_id: int, snapshot_date: date, *tags: tuple, **columns
    ) -> dict:
        genres = [{"id": tag_id, "name": name} for tag_id, name in tags]
        return title(
            game_id, on=snapshot_date, genres_json=json.dumps(genres), **columns
        )

    rows = [
        make_title_with_genres(1, FIRST, (1, "b"), (2, "z"), (None, "no id"), (3, "")),
        make_title_with_genres(1, THIRD, (1, "b")),
        make_title_with_genres(
            2,
            SECOND,
            ("1", "a"),
            (2, "z"),
            (2, "y"),
            esrb_rating_json='{"id":1,"name":"T"}',
        ),
    ]
    expect("tag_dimensions", game_snapshots=rows)(
        ("age_rating", 1, "T", 1, SECOND, SECOND, 1, True),
        ("genre", 1, "a", 1, SECOND, SECOND, 2, True),
        ("genre", 1, "b", 1, FIRST, THIRD, 2, False),
        ("genre", 2, "y", 1, SECOND, SECOND, 2, False),
        ("genre", 2, "z", 2, FIRST, SECOND, 2, True),
    )
