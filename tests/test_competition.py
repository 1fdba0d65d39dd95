"""Test rival counts against a brute-force reference and check scaling. All titles are synthetic."""

import random

import pytest

from launchboard.operators.competition import (
    COMPETITION_WINDOW_DAYS,
    release_competition,
)
from tests.rows import make_genres_json, make_platforms_json, snapshots, title, values
from tests.tasks import recorded_tasks

COLUMNS = ("game_id", "rivals", "same_day_rivals", "rival_added")
NAMES = [f"Genre {i}" for i in range(1100)]


def assert_matches_brute_force(spark, games: list[tuple[int, list[str]]]) -> None:
    """Check rival counts for (release day, genres) pairs, using each index as ``game_id`` and ``added``."""
    rows, expected = [], []
    for game_id, (day, genres) in enumerate(games):
        rows.append(
            title(game_id, day, genres_json=make_genres_json(*genres), added=game_id)
        )
        genre_set = set(genres)
        rival_day_offsets = {
            other_id: other_day - day
            for other_id, (other_day, other_genres) in enumerate(games)
            if other_id != game_id
            and abs(other_day - day) <= COMPETITION_WINDOW_DAYS
            and genre_set.intersection(other_genres)
        }
        if day > 0:
            expected.append(
                (
                    game_id,
                    len(rival_day_offsets),
                    list(rival_day_offsets.values()).count(0),
                    sum(rival_day_offsets),
                )
            )
    assert values(release_competition(snapshots(spark, *rows)), *COLUMNS) == expected


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("count", "length", "known"), [(10, 14, 20), (300, 9, 60)], ids=["a few", "a crowd"]
)
def test_row_counts_scale_linearly_for_games_with_many_genres(
    spark, tmp_path, count, length, known
):
    rng = random.Random(1)
    output_counts = []
    shuffle_counts = []
    for num_games in (count, 2 * count):
        (log_dir := tmp_path / str(num_games)).mkdir()
        games = [(5, rng.sample(NAMES[:known], length)) for _ in range(num_games)]
        with recorded_tasks(spark, log_dir) as tasks:
            assert_matches_brute_force(spark, games)
        output_counts.append(sum(task.rows_made for task in tasks))
        shuffle_counts.append(sum(task.rows_shuffled for task in tasks))
    assert output_counts[1] < 2.2 * output_counts[0]
    assert shuffle_counts[1] < 2.2 * shuffle_counts[0]


def test_counts_rivals_once_across_short_long_and_clustered_genre_lists(
    spark, many_tasks
):
    rng = random.Random(2)
    # Only the day-10 games have both clusters in their window, and so too many peers to compare pairwise.
    clustered_games = [
        (day, rng.sample(NAMES[:40], 8)) for day in [3] * 5 + [10] * 2 + [17] * 5
    ]
    scattered_games = [
        (rng.randint(-9, 25), rng.sample(NAMES[:40], num_genres))
        for num_genres in [0, 1, 2, 3, 5, 7, 9, 14, 30] * 12
    ]
    assert_matches_brute_force(
        spark, [*clustered_games, *scattered_games, *scattered_games[:18], (10, NAMES)]
    )


def test_handles_duplicate_ids_nulls_and_malformed_json(spark):
    single_genre = make_genres_json(NAMES[0])
    many_genres = make_genres_json(*NAMES[:20])
    rows = [
        *[title(1, 1, genres_json=single_genre, added=1)] * 2,
        *[title(2, 1, genres_json=many_genres, added=10)] * 2,
        # The malformed JSON is synthetic test data.
        title(3, 8, genres_json=many_genres, platforms_json="[{"),
        title(4, 1, genres_json="[{", added=100),
        title(5, 1, added=100),
        title(6, 1, genres_json='[null, {"name": ""}, {}]', added=100),
        title(7, None, genres_json=many_genres, added=100),
        title(
            8,
            1,
            genres_json=many_genres,
            platforms_json=make_platforms_json("A"),
            added=100,
        ),
        title(9, 1, genres_json=make_genres_json("X", "Y")),
        title(10, 1, genres_json=make_genres_json("X,Y", 'X","Y', "x", "Y ")),
    ]
    assert values(release_competition(snapshots(spark, *rows)), *COLUMNS) == [
        *[(1, 4, 3, 21)] * 2,
        *[(2, 4, 3, 12)] * 2,
        (3, 4, 0, 22),
        *((game_id, 0, 0, 0) for game_id in (4, 5, 6, 8, 9, 10)),
    ]


def test_empty_snapshot_returns_no_rows(spark):
    assert release_competition(snapshots(spark)).isEmpty()
