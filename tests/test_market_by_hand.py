"""Test the market queries on small datasets against hand-computed results."""

import json
import random
from math import nan

from launchboard.operators import competition
from launchboard.storage.scratch import checkpointed
from tests.rows import (
    date_at_offset,
    make_genres_json,
    make_platforms_json,
    snapshots,
    make_stores_json,
    make_tag,
    title,
    values,
)


def make_tagged_title(
    game_id: int,
    release_offset: int | None,
    platforms="",
    kinds=(),
    stores="",
    **columns,
) -> dict:
    tag_columns = {
        "platforms_json": make_platforms_json(*platforms),
        "genres_json": make_genres_json(*kinds),
        "stores_json": make_stores_json(*stores),
    }
    return title(game_id, release_offset, **tag_columns, **columns)


MANY_GENRES = [f"Genre {i}" for i in range(60)]
TITLES = [
    make_tagged_title(1, 0, "ABA", "XY", "SS", rating=4.0, metacritic=90, added=5),
    make_tagged_title(2, 1, "A", "YX", "ST", rating=0.0, metacritic=0),
    make_tagged_title(3, None, "", ["X,Y"], rating=nan, added=2),
    make_tagged_title(4, -4, "A", "X", rating=2.0, metacritic=50, added=1),
    make_tagged_title(9, 0, "A", "Y", on=date_at_offset(-1), rating=4.0, metacritic=70),
]


def test_rollup_includes_subtotals_and_excludes_unrated_titles_from_averages(expect):
    monthly_rows = [
        ("2024-02", "A", 1, 1, 2.0, 50.0, 1),
        ("2024-03", "A", 2, 1, 4.0, 90.0, 5),
        ("tba", "Unknown", 1, 0, None, None, 2),
    ]
    expect("monthly_release_rollup", game_snapshots=TITLES)(
        *(("month_platform", *row) for row in monthly_rows),
        *(("month", month, "*", *metrics) for month, _, *metrics in monthly_rows),
        ("platform", "*", "A", 3, 2, 3.0, 70.0, 6),
        ("platform", "*", "Unknown", 1, 0, None, None, 2),
        ("total", "*", "*", 4, 2, 3.0, 70.0, 8),
    )


def test_coverage_deduplicates_tags_and_counts_titles_without_stores(expect):
    expect("store_platform_coverage", game_snapshots=TITLES)(
        ("A", "S", 2, 1, 1, 3, 2 / 3),
        ("A", "T", 1, 0, 1, 3, 1 / 3),
        ("B", "S", 1, 1, 0, 1, 1.0),
    )


def test_genre_name_with_comma_is_not_split_into_pair(expect):
    expect("genre_pair_affinity", game_snapshots=TITLES)(
        ("X", "Y", 2, 2 * 4 / (3 * 2), 4.0)
    )


def test_agreement_includes_removed_titles_and_requires_variance_for_correlation(
    expect,
):
    expect("critic_user_agreement", game_snapshots=TITLES)(
        ("X", 2, 60.0, 70.0, 10.0, 1.0), ("Y", 2, 80.0, 80.0, 10.0, None)
    )


def test_port_lag_uses_earliest_valid_date_per_platform(expect):
    releases_by_title = [
        [("A", "2024-01-01"), ("B", "2024-01-21"), ("B", "2024-01-11"), ("C", "soon")],
        [("A", "2024-01-01"), ("B", "2024-01-04"), ("C", "2024-01-01")],
        [("A", "2024-01-01"), ("B", "2024-02-30")],
    ]
    platform_lists = (
        [{"platform": make_tag(name), "released_at": day} for name, day in releases]
        for releases in releases_by_title
    )
    rows = [
        title(game_id, platforms_json=json.dumps(platforms))
        for game_id, platforms in enumerate(platform_lists)
    ]
    expect("platform_port_lag", game_snapshots=rows)(
        ("A", 2, 2, 0.0, 0, None), ("B", 2, 0, 6.5, 10, 6.5), ("C", 1, 1, 0.0, 0, None)
    )


def test_daily_load_has_inclusive_bounds_and_seven_day_rolling_sum(expect):
    rows = [title(1, -365), title(2, -366), title(3), title(6, 365), title(7, 366)]
    rows += [title(4, added=1), title(5, added=1)]
    date_filter = f"datediff(release_date, '{date_at_offset(0)}') IN (-366, -365, 0, 6, 7, 365, 366)"
    expect("daily_release_load", date_filter, game_snapshots=rows)(
        ("Unknown", date_at_offset(-365), 1, 1, 1, 1),
        ("Unknown", date_at_offset(0), 3, 3, 4, 4),
        ("Unknown", date_at_offset(6), 0, 3, 4, None),
        ("Unknown", date_at_offset(7), 0, 0, 4, None),
        ("Unknown", date_at_offset(365), 1, 1, 5, 6),
    )


def test_platform_bundles_require_min_support_of_five_titles(expect):
    rows = [
        make_tagged_title(game_id, 0, platforms)
        for game_id, platforms in enumerate(["CBA"] * 5 + ["AD"] * 4 + [""])
    ]
    expect("frequent_platform_bundles", game_snapshots=rows)(
        *((pair, 2, 5, 5 / 9) for pair in ("A + B", "A + C", "B + C")),
        ("A + B + C", 3, 5, 5 / 9),
    )


def test_genre_leaders_sort_nulls_last_and_break_ties_by_name_and_id(expect):
    rows = [
        make_tagged_title(1, -90, kinds="X", rating=nan, metacritic=99),
        make_tagged_title(2, -91, kinds="X", rating=5.0),
        *(
            make_tagged_title(game_id, 0, kinds="XX", rating=0.0, name=name)
            for game_id, name in enumerate("bba", 3)
        ),
        *(
            make_tagged_title(game_id, 90, kinds="Y", added=game_id)
            for game_id in range(10, 21)
        ),
        make_tagged_title(21, 91, kinds="Y", added=99),
    ]
    expect("genre_leaders", columns="genre rank_in_group game_id", game_snapshots=rows)(
        *(("X", rank, game_id) for rank, game_id in enumerate([5, 3, 4, 1], 1)),
        *(("Y", rank, 21 - rank) for rank in range(1, 11)),
    )


def test_release_competition_counts_distinct_rivals_within_seven_days(expect):
    rows = [
        make_tagged_title(1, 1, kinds="XY", added=10),
        make_tagged_title(2, 8, kinds="YX"),
        make_tagged_title(3, 9, kinds="X", added=100),
        make_tagged_title(4, -6, kinds="Y", added=1000),
        make_tagged_title(5, -7, kinds="Y", added=5),
        make_tagged_title(6, 1, kinds="YZ", added=7),
        make_tagged_title(7, 1),
        make_tagged_title(8, 1, "A", "X"),
        make_tagged_title(9, None, kinds="X"),
    ]
    columns = "game_id rivals same_day_rivals rival_added"
    expect("release_competition", columns=columns, game_snapshots=rows)(
        (1, 3, 1, 1007),
        (2, 3, 0, 117),
        (3, 1, 0, 0),
        (6, 3, 1, 1010),
        (7, 0, 0, 0),
        (8, 0, 0, 0),
    )


def assert_rivals_match_brute_force(spark, genre_sets: list[set]) -> None:
    snapshots_df = snapshots(
        spark,
        *(
            make_tagged_title(game_id, 5, kinds=genres)
            for game_id, genres in enumerate(genre_sets)
        ),
    )
    actual = values(competition.release_competition(snapshots_df), "game_id", "rivals")
    assert actual == [
        (game_id, sum(bool(a & b) for b in genre_sets) - 1)
        for game_id, a in enumerate(genre_sets)
    ]


def test_large_overlapping_genre_sets_are_not_expanded_into_all_subsets(spark):
    genre_lists = [
        MANY_GENRES[1:],
        MANY_GENRES[:-1],
        MANY_GENRES[5:50],
        MANY_GENRES[:3],
        ["Other"],
    ]
    assert_rivals_match_brute_force(spark, list(map(set, genre_lists)))


def test_intermediate_rows_grow_subquadratically_with_large_same_day_genre_sets(
    spark, monkeypatch
):
    rng, row_counts = random.Random(1), []

    def checkpoint_and_count(df):
        df = checkpointed(df)
        row_counts[-1] += df.count()
        return df

    monkeypatch.setattr(competition, "checkpointed", checkpoint_and_count)
    for num_titles in (300, 600):
        row_counts.append(0)
        assert_rivals_match_brute_force(
            spark, [set(rng.sample(MANY_GENRES, 9)) for _ in range(num_titles)]
        )
    assert row_counts[1] < 3 * row_counts[0]
