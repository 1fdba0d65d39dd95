"""Test the forward algorithm against brute-force segmentation, and check held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from launchboard.llm import language_id, queries
from launchboard.llm.batches import tokenize_words
from launchboard.llm.language_id import Lattice, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    read_sample_rows,
    with_colliding_columns,
)

VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b" aba", b"bab", b"xy", "é".encode()])


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if text.startswith(piece)
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "a", "béba", "zz"]
    counts = np.array([3, 1, 2, 5])
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)))
    log_likelihoods = []
    expected_counts = np.zeros(len(probabilities))
    for word, count in zip(words, counts, strict=True):
        segmentations = enumerate_segmentations(f" {word}".encode())
        weights = [probabilities[segmentation].prod() for segmentation in segmentations]
        log_likelihoods.append(math.log(sum(weights)))
        for segmentation, weight in zip(segmentations, weights, strict=True):
            np.add.at(expected_counts, segmentation, count * weight / sum(weights))
    lattice = Lattice(pa.array(words), VOCABULARY)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        log_likelihoods
    )
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        expected_counts
    )


def test_tokenize_words_splits_on_row_boundaries_and_non_letters():
    words = tokenize_words(pa.array(["skipped", "Ab—cÉ 12x", "", "y😀z", "w"])[1:])
    decoded_words = [
        word.decode() for word in words.distinct.take(words.codes).to_pylist()
    ]
    assert decoded_words == ["ab", "cé", "x", "y", "z", "w"]
    assert words.rows.tolist() == [0, 0, 0, 2, 2, 3]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions = index_by_key(queries.document_languages(spark, sample_dir))
    sample_rows = read_sample_rows(sample_dir)
    held_out = [
        row for row in sample_rows if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in predictions if predictions[doc_id].held_out
    }
    assert len(predictions) == len(sample_rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.98
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = ["abab aba", "xyxy xy", "qqq", None]
    languages = ["ab", "xy", None, "xy"]
    docs = create_documents_df(spark, texts, [None, 1, 1, 2], lang=languages)
    return language_id.fit(with_colliding_columns(docs), VOCABULARY)


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "ab " * 1000 + "xy " * 50_000]
    rows = index_by_key(
        language_id.identify_languages(
            with_colliding_columns(create_documents_df(spark, texts)), model
        )
    )
    assert [(rows[doc_id].lang_pred, rows[doc_id].score) for doc_id in range(4)] == [
        ("und", 0.0)
    ] * 4
    assert all(
        rows[doc_id].lang_pred in ("ab", "xy") for doc_id in range(4, len(texts))
    )
    assert rows[len(texts) - 1].lang_pred == "xy"


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    texts = ["abab", "abab", "xyxy", "12", "日本語" * 20]
    docs = with_colliding_columns(create_documents_df(spark, texts, [1, 1, 2, 3, 4]))
    assert language_id.filter_by_language(docs, model).count() == 3
    filtered_df = language_id.filter_by_language(docs, model, languages=["ab"])
    assert filtered_df.collect() == docs.filter("doc_id = 1").collect()


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs = create_documents_df(spark, ["same", "same"], lang=["b", "a"])
    rows = language_id.identify_languages(
        docs, language_id.fit(docs, VOCABULARY, iterations=1)
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("a", pytest.approx(0.5))
    ] * 2


def test_fit_learns_language_with_only_null_ids(spark):
    texts = ["xyxy"] * 500 + ["abab"]
    languages = ["xy"] * 500 + ["ab"]
    docs = create_documents_df(spark, texts, [None] * 500 + [1], lang=languages)
    fitted_model = language_id.fit(docs, VOCABULARY, docs_per_language=4, iterations=1)
    top_piece_id = fitted_model.log_probabilities[
        fitted_model.languages.index("xy")
    ].argmax()
    assert VOCABULARY.pieces[top_piece_id] == b"xy"


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [], lang=[])
    empty_model = language_id.fit(empty_df, VOCABULARY)
    assert language_id.identify_languages(empty_df, empty_model).isEmpty()
    assert (
        language_id.identify_languages(
            create_documents_df(spark, ["word"]), empty_model
        )
        .first()
        .lang_pred
        == "und"
    )
