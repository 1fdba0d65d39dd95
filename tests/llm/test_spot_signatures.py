"""Test spot signatures and the pruned similarity join against a set-based Python reference."""

from itertools import combinations, groupby

import pytest
import regex
from pyspark.sql import functions as F

from launchboard.llm import spot_signatures
from launchboard.llm.spot_signatures import (
    ANCHOR_WORDS,
    STOP_WORDS,
    compute_spot_signatures,
    likeness,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("only_spark_functions")

COMMON = {*ANCHOR_WORDS, *STOP_WORDS}


def reference_spot_signatures(
    text: str | None, length: int = 3, distance: int = 1
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(first_word: str, tokens: list[str], start: int) -> tuple:
        return (
            first_word,
            *tokens[start + distance - 1 : start + distance * length : distance],
        )

    content_words = [word for word in words if word not in COMMON]
    content_offset = 0
    signatures = set()
    for word in words:
        content_offset += word not in COMMON
        if word in ANCHOR_WORDS:
            signatures.add(build_chain(word, content_words, content_offset))
    for is_anchor, group in groupby(
        range(len(words)), lambda pos: words[pos] in ANCHOR_WORDS
    ):
        if (
            not is_anchor
            and len(positions := list(group)) >= spot_signatures.LONG_SEGMENT_THRESHOLD
        ):
            signatures |= {build_chain(words[pos], words, pos + 1) for pos in positions}
    fallback_signatures = {
        build_chain(word, words, pos + 1) for pos, word in enumerate(words)
    }
    return frozenset(signatures or fallback_signatures or [text or ""])


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(("length", "distance"), [(3, 1), (2, 2)])
def test_similarity_matches_reference_jaccard(spark, length, distance):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        "The cat of the old house",
        "no anchors here at all",
        "the",
    ]
    truncated_texts = [text and text[: len(text) * 2 // 3] for text in texts]
    left_col, right_col = (
        compute_spot_signatures(F.col(name), length, distance)
        for name in ("text", "other")
    )
    signatures_df = create_documents_df(
        spark, texts, other=truncated_texts
    ).withColumns({"own": left_col, "other": right_col})
    rows = index_by_key(
        signatures_df.select(
            "doc_id", "own", likeness(F.col("own"), F.col("other"), 0.01)
        )
    )
    for doc_id, pair in enumerate(zip(texts, truncated_texts, strict=True)):
        expected = [reference_spot_signatures(text, length, distance) for text in pair]
        assert (len(rows[doc_id].own), rows[doc_id][2]) == (
            len(expected[0]),
            jaccard(*expected),
        )


def test_navigation_boilerplate_does_not_change_signatures(spark):
    article = f"{generate_text(2, 200)} last content words"
    texts = [article, f"Home | News | Login\n{article.upper()}\nContact | Imprint"]
    first, second = (
        create_documents_df(spark, texts)
        .select(compute_spot_signatures(F.col("text")))
        .collect()
    )
    assert first == second


def test_single_anchor_does_not_dominate_long_text_similarity(spark):
    item_text, part_text = (
        " ".join(f"{stem}{i}" for i in range(60)) for stem in ("item", "part")
    )
    footer = "under the same free terms"
    pairs_df = create_documents_df(
        spark, [f"{item_text} {footer}"] * 2, other=[item_text, f"{part_text} {footer}"]
    )
    similarity = likeness(
        compute_spot_signatures(F.col("text")),
        compute_spot_signatures(F.col("other")),
        0.01,
    )
    rows = index_by_key(pairs_df.select("doc_id", similarity.alias("likeness")))
    assert rows[0].likeness > 0.8
    assert rows[1].likeness < 0.05


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_finds_all_similar_pairs(
    spark, many_tasks, monkeypatch, threshold
):
    monkeypatch.setattr(spot_signatures, "_POSTINGS_PER_BLOCK", 4)
    banner = generate_text(99, 30)
    texts = [
        f"{banner} {generate_text(seed, size)}"
        for seed in range(6)
        for size in range(5, 200, 15)
    ]
    texts += [*texts[:5], *EDGE_CASE_TEXTS[:6]]
    classes_df = spot_signatures.assign_fingerprint_classes(
        with_colliding_columns(create_documents_df(spark, texts))
    )
    signature_sets = [reference_spot_signatures(text) for text in texts]
    expected_class_ids = {
        doc_id: signature_sets.index(signatures)
        for doc_id, signatures in enumerate(signature_sets)
    }
    assert {
        doc_id: row.class_id for doc_id, row in index_by_key(classes_df).items()
    } == expected_class_ids
    pairs = combinations(sorted(set(expected_class_ids.values())), 2)
    scored_pairs = (
        (a, b, jaccard(signature_sets[a], signature_sets[b])) for a, b in pairs
    )
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert (
        sorted(
            spot_signatures.find_similar_class_pairs(classes_df, threshold).collect()
        )
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, ["the one", "the one", "The one.", "the other"], [4, 4, None, None]
    )
    rows = (
        spot_signatures.assign_fingerprint_classes(docs_df)
        .select("doc_id", "class_id")
        .collect()
    )
    assert sorted(rows, key=str) == [(4, 4), (None, 4), (None, None)]
    empty_df = spot_signatures.assign_fingerprint_classes(
        create_documents_df(spark, [])
    )
    assert spot_signatures.find_similar_class_pairs(empty_df).isEmpty()
