"""Test sketch estimates against exact counts, and similarity search against brute force."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from launchboard.operators import similarity, sketches
from launchboard.plans import history, market
from tests.compare import query_shared_relations
from tests.rows import (
    AS_OF,
    make_genres_json,
    make_platforms_json,
    snapshots,
    title,
    write_input_tables,
)
from tests.tasks import recorded_tasks


def test_title_reach_is_close_to_exact_count(spark, data_dir):
    expected = query_shared_relations(
        data_dir,
        """
        SELECT platform, period, count(*), count(DISTINCT game_id)
        FROM (SELECT *, unnest([strftime(snapshot_date, '%Y-%m'), 'all']) AS period
              FROM (SELECT *, unnest(platforms) AS platform FROM titles))
        GROUP BY ALL
        """,
    )
    actual = sorted(history.approx_title_reach(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in sorted(expected)], 0.03, 2
    )


def test_title_reach_is_within_tolerance_at_high_cardinality(spark):
    listings_df = spark.range(150_000).select(
        (F.col("id") % 100_000).alias("game_id"),
        F.add_months(F.lit(AS_OF), (F.col("id") / 75_000).cast("int")).alias(
            "snapshot_date"
        ),
        F.lit(make_platforms_json("Deck")).alias("platforms_json"),
    )
    actual = {
        row.period: row.approx_titles
        for row in sketches.estimate_distinct_titles(listings_df).collect()
    }
    assert actual == pytest.approx(
        {"2024-03": 75_000, "2024-04": 75_000, "all": 100_000}, rel=0.03
    )


def test_interest_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = query_shared_relations(
        data_dir,
        """
        SELECT snapshot_date, release_bucket, list_sort(list(added))
        FROM history WHERE added IS NOT NULL GROUP BY ALL
        """,
    )
    actual = sorted(history.approx_interest_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in actual] == sorted(
        (*key, len(added)) for *key, added in groups
    )
    for row, (_, _, added) in zip(actual, sorted(groups), strict=True):
        tolerance = 0.002 * len(added) + 1
        for name, fraction in sketches.QUANTILES.items():
            min_rank = bisect_left(added, row[name]) + 1
            max_rank = bisect_right(added, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= fraction * len(added) <= max_rank + tolerance


def test_common_lineups_includes_frequent_and_excludes_rare_lineups(spark, data_dir):
    lineups_sql = "SELECT ifnull(platform_names, ''), ifnull(genre_names, ''), count(*) FROM titles"
    exact_counts = {
        row[:2]: row[2]
        for row in query_shared_relations(data_dir, f"{lineups_sql} GROUP BY ALL")
    }
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row[2]
        for row in history.approx_common_lineups(spark, data_dir).collect()
    }
    assert {
        lineup for lineup, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for lineup, estimate in estimates.items():
        assert exact_counts[lineup] >= 0.001 * total
        assert abs(estimate - exact_counts[lineup]) <= 0.001 * total


def test_common_lineups_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    genre_name = F.when(row_id % 500 == 0, "common").when(row_id % 1100 == 1, "rare")
    genres_json = F.format_string(
        '[{"name": "%s"}]', genre_name.otherwise(row_id.cast("string"))
    )
    listings_df = spark.range(100_000).select(
        genres_json.alias("genres_json"), F.lit("[]").alias("platforms_json")
    )
    (actual,) = sketches.estimate_frequent_lineups(listings_df).collect()
    assert actual[:2] == ("", "common")
    assert actual.approx_listings == pytest.approx(200, abs=100)


def validate_and_score_matches(match_rows: list, data_dir: str) -> list[float]:
    """Validate each title's matches and return its ratio of total to optimal similarity."""
    titles = query_shared_relations(
        data_dir,
        """
        SELECT game_id, days_from_snapshot > 0, positive_rating, [platforms, genres, stores]
        FROM current_titles WHERE released IS NOT NULL
        """,
    )
    tags_by_id = {
        game_id: {
            (kind, name) for kind, names in enumerate(tag_lists) for name in names
        }
        for game_id, _, _, tag_lists in titles
    }
    ratings = {
        game_id: rating
        for game_id, is_upcoming, rating, _ in titles
        if rating and not is_upcoming
    }
    matches_by_id = defaultdict(list)
    score_ratios = []
    for row in sorted(match_rows):
        matches_by_id[row.game_id].append(row)

    for game_id in (game_id for game_id, is_upcoming, _, _ in titles if is_upcoming):
        query_tags, rows = tags_by_id[game_id], matches_by_id.pop(game_id, [])
        scores = {
            match_id: len(query_tags & tags_by_id[match_id])
            / len(query_tags | tags_by_id[match_id])
            for match_id in ratings
            if query_tags & tags_by_id[match_id]
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert len(rows) == len(top_scores)
        score_ratios.append(
            sum(row.similarity for row in rows) / sum(top_scores) if top_scores else 1.0
        )
        ranked_ids = sorted(
            {row.match_id for row in rows},
            key=lambda match_id: (-scores[match_id], match_id),
        )
        assert [row[1:] for row in rows] == [
            (rank, match_id, scores[match_id], ratings[match_id])
            for rank, match_id in enumerate(ranked_ids, 1)
        ]
    assert not matches_by_id
    return score_ratios


def test_comparable_titles_are_near_optimal(spark, data_dir):
    score_ratios = validate_and_score_matches(
        market.comparable_titles(spark, data_dir).collect(), data_dir
    )
    assert mean(ratio >= 0.9 for ratio in score_ratios) >= 0.98
    assert mean(score_ratios) >= 0.99


def test_comparable_titles_are_near_optimal_for_large_tag_sets(spark, tmp_path):
    rng = random.Random(1)
    genres = [f"Genre {i}" for i in range(40)]
    rows = [
        title(
            game_id,
            game_id % 2,
            rating=3.0,
            genres_json=make_genres_json(*rng.sample(genres, 24)),
        )
        for game_id in range(600)
    ]
    input_dir = write_input_tables(tmp_path, game_snapshots=rows)
    score_ratios = validate_and_score_matches(
        market.comparable_titles(spark, input_dir).collect(), input_dir
    )
    assert mean(ratio >= 0.9 for ratio in score_ratios) >= 0.9


def test_small_tag_sets_do_not_displace_better_matches(
    spark, tmp_path, monkeypatch, many_tasks
):
    monkeypatch.setattr(similarity, "_CANDIDATES_PER_BLOCK", 16)
    rng = random.Random(1)
    genres = [f"Genre {i}" for i in range(40)]
    title_specs = [(1, 8)] * 100 + [(0, 1)] * 600 + [(0, 30)] * 60
    rows = [
        title(
            game_id,
            days,
            rating=3.0,
            genres_json=make_genres_json(*rng.sample(genres, size)),
        )
        for game_id, (days, size) in enumerate(title_specs)
    ]
    input_dir = write_input_tables(tmp_path, game_snapshots=rows)
    score_ratios = validate_and_score_matches(
        market.comparable_titles(spark, input_dir).collect(), input_dir
    )
    assert score_ratios == pytest.approx([1.0] * 100)


def test_pairs_above_threshold_are_not_all_materialized(spark, tmp_path):
    rng = random.Random(1)
    genres = [f"Genre {i}" for i in range(40)]
    title_specs = [(1, 8)] * 1000 + [(0, 1)] * 600 + [(0, 30)] * 500
    rows = [
        title(
            game_id,
            days,
            rating=3.0,
            genres_json=make_genres_json(*rng.sample(genres, size)),
        )
        for game_id, (days, size) in enumerate(title_specs)
    ]
    with recorded_tasks(spark, tmp_path) as tasks:
        matches = similarity.find_comparable_titles(
            snapshots(spark, *rows), orders=1
        ).collect()
    assert len(matches) == 5 * 1000
    assert sum(task.rows_made for task in tasks) < 800_000


def test_block_search_finds_best_matches_with_rare_and_common_tags(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similarity, "_CANDIDATES_PER_BLOCK", 32)
    monkeypatch.setattr(similarity, "_SETS_PER_BLOCK", 8)
    rng = random.Random(2)
    genres = [f"Genre {i}" for i in range(300)]
    title_specs = [(30, 8)] * 300 + [(300, 6)] * 200 + [(300, 290)] * 20
    rows = [
        title(
            game_id,
            game_id % 2,
            rating=3.0,
            genres_json=make_genres_json(*rng.sample(genres[:pool_size], size)),
        )
        for game_id, (pool_size, size) in enumerate(title_specs)
    ]
    input_dir = write_input_tables(tmp_path, game_snapshots=rows)
    score_ratios = validate_and_score_matches(
        market.comparable_titles(spark, input_dir).collect(), input_dir
    )
    assert score_ratios == pytest.approx([1.0] * 260)


def test_search_block_returns_only_top_k_when_many_exceed_threshold():
    rng = random.Random(3)
    tag_codes = [
        [0, *rng.sample(range(1, 9), 3), rng.randrange(9, 900)] for _ in range(2020)
    ]
    query_sets = [
        {"set_id": set_id, "size": 5, "bar": 0.25, "codes": tag_codes[set_id]}
        for set_id in range(20)
    ]
    candidates = [
        {
            "match_id": match_id,
            "match_rating": 3.0,
            "match_size": 5,
            "match_codes": tag_codes[match_id],
        }
        for match_id in rng.sample(range(20, 2020), 2000)
    ]
    expected = []
    for set_id in range(20):
        query_codes = set(tag_codes[set_id])
        scores = {
            match_id: len(query_codes.intersection(tag_codes[match_id]))
            / len(query_codes.union(tag_codes[match_id]))
            for match_id in range(20, 2020)
        }
        top_ids = sorted(scores, key=lambda match_id: (-scores[match_id], match_id))[:5]
        expected += [(match_id, 3.0, set_id, scores[match_id]) for match_id in top_ids]
    actual = similarity._search_block(
        pa.Table.from_pylist(query_sets), pa.Table.from_pylist(candidates), 5
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected
