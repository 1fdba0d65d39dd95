"""Test the ML models for holdout accuracy, data leakage, determinism and degenerate inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from launchboard.learning import genre_suggestion
from launchboard.learning.critic_score import predict_critic_scores
from launchboard.learning.genre_suggestion import suggest_genres
from launchboard.learning.interest_forecast import backtest_interest
from launchboard.learning.release_slip import predict_slips
from launchboard.learning.segments import segment_titles
from launchboard.learning.tag_effects import compute_adjusted_ratings
from launchboard.plans import inputs, predictions
from tests.compare import query_shared_relations
from tests.rows import (
    date_at_offset,
    make_genres_json,
    make_platforms_json,
    snapshots,
    title,
    values,
)
from tests.tasks import recorded_tasks

HOLDOUT_CONDITION = "game_id % 5 = 0"


def update_and_repartition(df, condition: str, **columns):
    """Overwrite the given columns in rows matching the condition, then repartition."""
    updated_columns = {
        name: F.when(F.expr(condition), value).otherwise(F.col(name))
        for name, value in columns.items()
    }
    return df.withColumns(updated_columns).repartition(3)


def test_critic_scores_beat_training_mean_baseline(spark, sample_dir):
    scores = predictions.critic_score_model(spark, sample_dir).toPandas()
    train = scores[scores.split == "train"]
    test = scores[scores.split == "test"]
    rmse = math.sqrt(((test.predicted_score - test.metacritic) ** 2).mean())
    baseline_rmse = math.sqrt(((train.metacritic.mean() - test.metacritic) ** 2).mean())
    assert len(test) >= 30
    assert rmse < 0.85 * baseline_rmse


def test_critic_scores_ignore_holdout_labels(spark, sample_dir):
    current_df = inputs.read_current_snapshot(spark, sample_dir)
    perturbed_df = update_and_repartition(
        current_df, f"{HOLDOUT_CONDITION} AND metacritic IS NOT NULL", metacritic=1
    )
    columns = ("game_id", "split", "predicted_score")
    assert values(predict_critic_scores(perturbed_df), *columns) == values(
        predict_critic_scores(current_df), *columns
    )


def test_critic_scores_stay_in_range_on_edge_case_rows(spark, awkward_dir):
    scores = predictions.critic_score_model(spark, awkward_dir).toPandas()
    assert scores.predicted_score.between(0, 100).all()


@pytest.mark.parametrize(
    "labels, expected", [({5: 90}, 50.0), ({1: 80, 2: 80}, 80.0), ({1: 250}, 100.0)]
)
def test_critic_scores_with_minimal_training_data(spark, labels, expected):
    rows = [title(game_id, metacritic=labels.get(game_id)) for game_id in range(1, 7)]
    scores_df = predict_critic_scores(snapshots(spark, *rows))
    assert set(values(scores_df, "predicted_score")) == {expected}


def test_slip_model_meets_holdout_auc_threshold(spark, sample_dir):
    test = (
        predictions.release_slip_model(spark, sample_dir)
        .where("split = 'test'")
        .toPandas()
    )
    positive_scores = test[test.slipped].slip_probability.to_numpy()
    negative_scores = test[~test.slipped].slip_probability.to_numpy()
    auc = (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2
    assert auc >= 0.62


def test_slip_labels_match_sql_and_probabilities_are_in_range(spark, data_dir):
    expected = query_shared_relations(
        data_dir,
        """
        SELECT
            a.game_id,
            bool_or(b.released IS NULL OR b.released > a.released) FILTER (b.game_id IS NOT NULL)
        FROM (
            FROM history QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY game_id)
        ) AS a
        LEFT JOIN history AS b ON a.game_id = b.game_id AND b.snapshot_date > a.snapshot_date
        WHERE a.released > a.snapshot_date GROUP BY ALL
        """,
    )
    actual = predictions.release_slip_model(spark, data_dir).collect()
    assert {row.game_id: row.slipped for row in actual} == dict(expected)
    assert all(0 <= row.slip_probability <= 1 for row in actual)


def test_slip_probabilities_ignore_later_snapshots_of_holdout_titles(spark, sample_dir):
    history_df = inputs.snapshots(spark, sample_dir)
    first_seen_df = history_df.groupBy("game_id").agg(
        F.min("snapshot_date").alias("first_seen")
    )
    perturbed_df = update_and_repartition(
        history_df.join(first_seen_df, "game_id"),
        f"{HOLDOUT_CONDITION} AND snapshot_date > first_seen",
        released=None,
        tba=True,
    )
    columns = ("game_id", "slip_probability")
    assert values(predict_slips(perturbed_df), *columns) == values(
        predict_slips(history_df), *columns
    )


def test_slip_probability_with_no_labels_or_single_class(spark):
    unlabeled_rows = [title(1, 30), title(2, 40)]
    assert values(
        predict_slips(snapshots(spark, *unlabeled_rows)), "slip_probability"
    ) == [0.5, 0.5]
    single_class_df = snapshots(
        spark, *unlabeled_rows, title(1, 37, on=date_at_offset(-7))
    )
    assert values(predict_slips(single_class_df), "slip_probability") == [0.0, 0.0]


def test_interest_forecast_beats_naive_baseline(spark, sample_dir):
    backtest = predictions.interest_forecast(spark, sample_dir).toPandas().dropna()

    def mean_absolute_log_error(forecast: pd.Series) -> float:
        return (np.log1p(forecast) - np.log1p(backtest.actual_added)).abs().mean()

    assert len(backtest) >= 300
    assert mean_absolute_log_error(
        backtest.predicted_added
    ) <= 0.8 * mean_absolute_log_error(backtest.cutoff_added)


def test_interest_forecast_ignores_rows_after_cutoff(spark, data_dir):
    history_df = inputs.snapshots(spark, data_dir)
    forecast_df = backtest_interest(history_df)
    after_cutoff = f"snapshot_date > '{forecast_df.first().cutoff_date}'"
    perturbed_forecast_df = backtest_interest(
        update_and_repartition(history_df, after_cutoff, added=3, released=None)
    )
    predicted = values(forecast_df, "game_id", "predicted_added")
    assert values(perturbed_forecast_df, "game_id", "predicted_added") == predicted
    assert all(0 <= value < math.inf for _, value in predicted)


def test_interest_forecast_extrapolates_constant_growth_rate(spark):
    doubling_rows = [
        title(1, None, on=date_at_offset(21 * step), added=1000 * 2**step)
        for step in range(3)
    ]
    (row,) = backtest_interest(snapshots(spark, *doubling_rows)).collect()
    assert (row.cutoff_date, row.cutoff_added, row.actual_added) == (
        date_at_offset(21),
        2000,
        4000,
    )
    assert row.predicted_added == pytest.approx(4000, rel=0.01)


def test_interest_forecast_is_empty_with_insufficient_history(spark):
    history_df = snapshots(
        spark, title(1, added=5), title(1, on=date_at_offset(-20), added=4)
    )
    assert backtest_interest(history_df).isEmpty()


def test_genre_suggestions_beat_most_frequent_genre_baseline(spark, sample_dir):
    true_genres = dict(
        query_shared_relations(sample_dir, "SELECT game_id, genres FROM current_titles")
    )
    rows = predictions.genre_suggestion_model(spark, sample_dir).collect()
    train_genres = pd.Series(
        [true_genres[row.game_id] for row in rows if row.split == "train"]
    ).explode()
    test_rows = [row for row in rows if row.split == "test"]
    baseline_hit_rate = np.mean(
        [train_genres.mode()[0] in true_genres[row.game_id] for row in test_rows]
    )
    assert np.mean([row.is_hit for row in test_rows]) >= baseline_hit_rate + 0.1
    assert {row.suggested_genre for row in rows} <= set(train_genres)
    for row in rows:
        assert row.is_hit == (
            row.suggested_genre in true_genres[row.game_id]
            if true_genres[row.game_id]
            else None
        )


def test_genre_suggestions_ignore_case_and_holdout_genres(spark, data_dir):
    current_df = inputs.read_current_snapshot(spark, data_dir)
    perturbed_df = update_and_repartition(
        current_df,
        HOLDOUT_CONDITION,
        genres_json=make_genres_json("Other"),
        name=F.upper("name"),
    )
    columns = ("game_id", "suggested_genre")
    assert values(suggest_genres(perturbed_df), *columns) == values(
        suggest_genres(current_df), *columns
    )


def test_genre_suggestions_with_zero_or_one_training_example(spark):
    non_training_rows = [
        title(5, genres_json=make_genres_json("Cozy")),
        title(6, name=None),
    ]
    assert values(
        suggest_genres(snapshots(spark, *non_training_rows)),
        "suggested_genre",
        "is_hit",
    ) == [
        (None, None),
        (None, False),
    ]
    one_example_df = snapshots(
        spark, *non_training_rows, title(7, genres_json=make_genres_json("Logic"))
    )
    assert set(values(suggest_genres(one_example_df), "suggested_genre")) == {"Logic"}


def create_titles_with_many_genres(spark):
    """Create titles that share one platform, each with a name token that identifies its genre."""
    rows = [
        title(
            i, name=f"Saga w{i % 199}", genres_json=make_genres_json(f"Genre {i % 199}")
        )
        for i in range(1000)
    ]
    return snapshots(
        spark, *(row | {"platforms_json": make_platforms_json("Deck")} for row in rows)
    )


def test_genre_suggestions_do_not_shuffle_title_genre_cross_product(spark, tmp_path):
    with recorded_tasks(spark, tmp_path) as tasks:
        rows = suggest_genres(create_titles_with_many_genres(spark)).collect()
    assert [row.is_hit for row in rows] == [True] * 1000
    assert sum(task.rows_shuffled for task in tasks) < 20 * 1000


@pytest.mark.parametrize("shared_weights", [0, 250])
def test_genre_suggestions_are_unchanged_with_joined_weights(
    spark, monkeypatch, shared_weights
):
    ambiguous_rows = [
        title(2000, name="Saga w7 w8"),
        title(2001, name=None),
        title(2002, name="Saga"),
    ]
    titles_df = create_titles_with_many_genres(spark).union(
        snapshots(spark, *ambiguous_rows)
    )
    expected = values(suggest_genres(titles_df), "game_id", "suggested_genre")
    monkeypatch.setattr(genre_suggestion, "_SHARED_WEIGHTS", shared_weights)
    assert values(suggest_genres(titles_df), "game_id", "suggested_genre") == expected


def test_genre_suggestions_when_scores_exceed_one_batch(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    rows = [
        title(
            i,
            name=f"Saga w{i // 2} only{i} just{i}",
            genres_json=make_genres_json(f"Genre {i // 2}"),
        )
        for i in range(3000)
    ]
    assert values(suggest_genres(snapshots(spark, *rows)), "is_hit") == [True] * 3000


def test_segments_are_compact_deterministic_and_numbered_by_size(spark, data_dir):
    rows = np.array(
        query_shared_relations(
            data_dir,
            """
            SELECT game_id, rating, greatest(added, 0), greatest(ratings_count, 0), len(platforms)
            FROM current_titles WHERE positive_rating IS NOT NULL ORDER BY game_id
            """,
        )
    )
    features = np.column_stack([rows[:, 1], np.log1p(rows[:, 2:])])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    actual = predictions.title_segments(spark, data_dir).orderBy("game_id").toPandas()
    labels = actual.segment_no.to_numpy() - 1
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(features[:, None] - centroids[None], axis=2)

    assert len(centroids) <= 6
    assert list(np.bincount(labels)) == sorted(np.bincount(labels), reverse=True)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.5 * (features**2).sum()

    repartitioned_df = segment_titles(
        inputs.read_current_snapshot(spark, data_dir).repartition(5)
    )
    assert [
        segment_no
        for _, segment_no in values(repartitioned_df, "game_id", "segment_no")
    ] == list(labels + 1)


def test_identical_titles_form_one_segment(spark):
    identical_df = snapshots(
        spark, *(title(game_id, rating=3.7, added=3) for game_id in range(9))
    )
    assert set(values(segment_titles(identical_df), "segment_no", "distance")) == {
        (1, 0.0)
    }


def solve_ridge_regression(titles: list[tuple]) -> dict[tuple[str, str], float]:
    tag_sets = [
        {("platform", name) for name in platform_names}
        | {("genre", name) for name in genre_names}
        for platform_names, genre_names, _ in titles
    ]
    tags = sorted(set().union(*tag_sets))
    ratings = np.array([row[2] for row in titles])
    indicators = np.array(
        [[tag in tag_set for tag in tags] for tag_set in tag_sets], dtype=float
    )
    design_matrix = np.vstack([indicators, math.sqrt(10) * np.eye(len(tags))])
    targets = np.concatenate([ratings - ratings.mean(), np.zeros(len(tags))])
    return dict(
        zip(
            tags,
            ratings.mean() + np.linalg.lstsq(design_matrix, targets)[0],
            strict=True,
        )
    )


def test_tag_effects_match_ridge_solution(spark, data_dir):
    rated_titles_sql = "SELECT platforms, genres, rating FROM last_seen_titles WHERE positive_rating > 0"
    titles = query_shared_relations(data_dir, rated_titles_sql)
    actual = predictions.adjusted_tag_ratings(spark, data_dir).collect()
    assert {
        (row.kind, row.tag_name): row.adjusted_rating for row in actual
    } == pytest.approx(solve_ridge_regression(titles), abs=1e-9)
    for row in actual:
        column_index = ("platform", "genre").index(row.kind)
        ratings = [
            record[2] for record in titles if row.tag_name in record[column_index]
        ]
        assert (row.titles, row.raw_rating) == pytest.approx(
            (len(ratings), np.mean(ratings))
        )


def test_tag_effects_distinguish_tag_kinds_and_raise_if_not_converged(spark):
    titles = [
        (["Deck"], ["A: B"], 4.5),
        (["Deck"], [], 3.0),
        ([], ["A: B", "Deck"], 2.0),
        ([], [], 1.0),
    ]
    rows = [
        title(
            game_id,
            platforms_json=make_platforms_json(*platforms),
            genres_json=make_genres_json(*genres),
            rating=rating,
        )
        for game_id, (platforms, genres, rating) in enumerate(titles)
    ]
    with pytest.raises(ArithmeticError, match="converge"):
        compute_adjusted_ratings(snapshots(spark, *rows), max_iterations=2)
    actual = compute_adjusted_ratings(snapshots(spark, *rows)).collect()
    assert {
        (row.kind, row.tag_name): row.adjusted_rating for row in actual
    } == pytest.approx(solve_ridge_regression(titles), abs=1e-9)


def test_genre_suggestions_cover_all_separable_genres_at_high_cardinality(spark):
    rows = [
        title(
            i,
            name=f"Word{i // 5} quest",
            genres_json=make_genres_json(f"Genre {i // 5}"),
        )
        for i in range(1000)
    ]
    holdout_rows = (
        suggest_genres(snapshots(spark, *rows)).where(HOLDOUT_CONDITION).collect()
    )
    assert len({row.suggested_genre for row in holdout_rows if row.is_hit}) == 200


def test_critic_scores_learn_from_rare_tags_at_high_cardinality(spark):
    rows = [
        title(
            game_id,
            genres_json=make_genres_json(f"Genre {genre_index}"),
            metacritic=(20, 80)[genre_index % 2],
        )
        for game_id in range(3000)
        for genre_index in [game_id // 5]
    ]
    holdout_rows = (
        predict_critic_scores(snapshots(spark, *rows))
        .where(HOLDOUT_CONDITION)
        .collect()
    )
    assert (
        np.mean(
            [
                (row.predicted_score > 50) == (row.metacritic > 50)
                for row in holdout_rows
            ]
        )
        > 0.97
    )
