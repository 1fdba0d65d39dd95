"""Test that the ordinal toxicity model recovers known parameters and grades held-out texts.

The abusive words used in these tests are made up.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchboard.llm import toxicity
from launchboard.llm.fitting import SparseMatrix
from launchboard.llm.inputs import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)

TOXIC_WORDS_BY_SEVERITY = {0: "", 1: "grumblewit", 2: "snarkfiend", 5: "blightspawn"}


def create_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, severity int")


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0]
    thresholds = [-1, 0.5, 2]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    design_matrix = SparseMatrix(
        *np.indices(features.shape).reshape(2, -1), features.ravel(), features.shape
    )
    fitted_params = np.concatenate(
        toxicity.fit_cumulative_link(design_matrix, levels, 4)
    )
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.06)


def test_detects_held_out_toxic_documents_in_sample(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = toxicity.fit(docs_df, labels_df.filter(~is_held_out), "toxic")
    predictions = index_by_key(toxicity.score(docs_df, model, keep=["doc_id"]))
    pairs = [
        (row.toxic, predictions[row.doc_id].toxic)
        for row in labels_df.filter(is_held_out).collect()
    ]
    assert np.mean([flagged for toxic, flagged in pairs if toxic]) >= 0.6
    assert np.mean([flagged for toxic, flagged in pairs if not toxic]) <= 0.03


@pytest.fixture(scope="module")
def model(spark):
    grades = [0, 0, 0, 1, 2, 5] * 40
    texts = [
        f"{generate_text(seed, 30 + seed % 50)} {TOXIC_WORDS_BY_SEVERITY[grade]}"
        for seed, grade in enumerate(grades)
    ]
    docs_df = with_colliding_columns(
        create_documents_df(spark, [*texts, None, texts[3]])
    )
    edge_case_labels = [
        (len(texts), 0),
        (len(texts) + 1, 0),
        (0, 0),
        (1, None),
        (None, 9),
        (9999, 9),
    ]
    return toxicity.fit(
        docs_df,
        create_labels_df(spark, [*enumerate(grades), *edge_case_labels]),
        "severity",
    )


def test_grades_unseen_texts_including_inflected_words(spark, model):
    texts = [
        f"{generate_text(500 + grade, 40)} {word.upper()}s"
        for grade, word in TOXIC_WORDS_BY_SEVERITY.items()
    ]
    rows = index_by_key(
        toxicity.score(
            create_documents_df(spark, texts, list(TOXIC_WORDS_BY_SEVERITY)), model
        )
    )
    assert (
        model.grades.tolist() == list(TOXIC_WORDS_BY_SEVERITY)
        and (np.diff(model.thresholds) > 0).all()
    )
    assert [rows[grade].toxic for grade in TOXIC_WORDS_BY_SEVERITY] == [
        False,
        True,
        True,
        True,
    ]
    assert (
        np.diff([rows[grade].expected_severity for grade in TOXIC_WORDS_BY_SEVERITY])
        > 0.5
    ).all()
    uninflected_df = toxicity.score(
        create_documents_df(
            spark, [text[:-1] for text in texts], list(TOXIC_WORDS_BY_SEVERITY)
        ),
        model,
    )
    for row in uninflected_df.collect():
        assert row.grade == row.doc_id == pytest.approx(row.expected_severity, abs=0.3)


def test_scores_edge_case_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(7, 50_000)} {TOXIC_WORDS_BY_SEVERITY[5]}"] * 2,
    ]
    docs_df = with_colliding_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    )
    rows = toxicity.score(docs_df, model).collect()
    assert [row.toxic for row in rows] == [
        TOXIC_WORDS_BY_SEVERITY[5] in (row.text or "") for row in rows
    ]
    assert len(rows) == len(texts)
    assert {row.expected_severity for row in rows if not row.text} == {0.0}


@pytest.mark.parametrize(
    "labels, grade", [([], 0), ([(0, 2)], 2), ([(0, 0), (1, 0), (2, 1)], 0)]
)
def test_fit_returns_model_with_few_or_no_labels(spark, labels, grade):
    docs_df = create_documents_df(spark, ["one", "two", "three"])
    fitted_model = toxicity.fit(docs_df, create_labels_df(spark, labels), "severity")
    assert {row.grade for row in toxicity.score(docs_df, fitted_model).collect()} == {
        grade
    }
    assert toxicity.score(create_documents_df(spark, []), fitted_model).isEmpty()


def test_learns_toxic_word_despite_mentions_in_long_benign_texts(spark):
    toxic_texts = [
        f"{generate_text(seed, 20)} {TOXIC_WORDS_BY_SEVERITY[1]} {TOXIC_WORDS_BY_SEVERITY[1]}"
        for seed in range(20)
    ]
    benign_mentions = [
        f"{generate_text(seed, 400)} {TOXIC_WORDS_BY_SEVERITY[1]}"
        for seed in range(20, 70)
    ]
    texts = [
        *toxic_texts,
        *benign_mentions,
        *(generate_text(seed, 20) for seed in range(70, 80)),
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)]
    )
    fitted_model = toxicity.fit(
        create_documents_df(spark, texts), labels_df, "severity"
    )
    unseen_texts = [
        f"{TOXIC_WORDS_BY_SEVERITY[1]} {generate_text(90, 20)} {TOXIC_WORDS_BY_SEVERITY[1]}",
        generate_text(91, 20),
    ]
    rows = index_by_key(
        toxicity.score(create_documents_df(spark, unseen_texts), fitted_model)
    )
    assert (rows[0].toxic, rows[1].toxic) == (True, False)


def test_enforces_max_labelled_rows_with_duplicate_doc_ids(spark, monkeypatch):
    original_fit = toxicity.fit_cumulative_link
    fitted_row_counts = []

    def fit_spy(design_matrix, *args):
        fitted_row_counts.append(design_matrix.shape[0])
        return original_fit(design_matrix, *args)

    monkeypatch.setattr(toxicity, "fit_cumulative_link", fit_spy)
    docs_df = create_documents_df(
        spark, [f"text {i}" for i in range(300)], [1, 2] * 150
    )
    labels_df = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, grade int")
    toxicity.fit(docs_df, labels_df, max_labelled_rows=40)
    assert fitted_row_counts == [40]
