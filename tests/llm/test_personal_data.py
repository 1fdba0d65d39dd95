"""Test base PII spans against a regex reference, and the extra spans found by weak supervision.

All names, numbers and addresses in this file are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from launchboard.llm import labelers, personal_data, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)

FRAGMENTS = [
    *("a.b", "@", "x-y.org", "_", ".", " ", "-", "+1", "(5)", "😀", "é", "\n", "٣"),
    *("1.2", "255", "256", "007", "4111 1111", "1111-1111", "4111111111111111", "5"),
]


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    checksum = sum(value - 9 * (value > 9) for value in weighted_digits)
    return 16 <= len(extract_digits(text)) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
    ),
}


def plain_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_regex_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    texts = [row["text"] for row in read_sample_rows(sample_dir)] + [
        "a@b.c_d@e.f",
        "999.1.2.3.4",
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1000)]
    with_colliding_columns(create_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = index_by_key(queries.document_personal_data(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_RULES]
        assert rows[doc_id][1:6] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in rows[doc_id].spans.split(",") if span in spans
        ] == spans


def test_clean_sample_documents_have_no_spans(spark, sample_dir):
    rows = index_by_key(queries.document_personal_data(spark, sample_dir))
    clean_rows = [
        row
        for row in read_sample_rows(sample_dir)
        if not re.search(r"@|\d\d", row["text"])
    ]
    assert clean_rows and not any(rows[row["doc_id"]].spans for row in clean_rows)


def test_label_model_recovers_reliabilities_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.92, 0.85, 0.78, 0.7, 0.64])
    true_labels = np.where(rng.random(30_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((30_000, 5)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    table = pa.table({"kind": np.zeros(len(votes), np.int32), "votes": list(votes)})
    model = personal_data.fit_label_model(spark.createDataFrame(table))
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.base_rates[0] == pytest.approx(0.3, abs=0.02)


def test_classifier_finds_pii_missed_by_strict_patterns_without_false_positives(spark):
    expected_by_sentence = {
        "please call (555) 010-4477 today": "(555) 010-4477",
        "signed by Maria Schmidt yesterday": "Maria Schmidt",
        "we met Dr Sarah Miller there": "Sarah Miller",
        "ask Mr Smith about it": "Smith",
        "sent. Dear Mr John Smith, welcome": "John Smith",
        "write to jo.doe [at] example [dot] org soon": "jo.doe [at] example [dot] org",
        "the ssn 123-45-6789 was on file": "123-45-6789",
        "bank account DE89 3704 0044 0532 0130 00 is closed": "DE89 3704 0044 0532 0130 00",
        "order 9000426309966108 has shipped": None,
        "done. General Public License applies": None,
        "see serial 000-12-3456 inside": None,
    }
    cases = list(expected_by_sentence.items()) * 20
    texts = [
        f"{generate_text(seed, 20)} {sentence}"
        for seed, (sentence, _) in enumerate(cases)
    ]
    rows = index_by_key(
        personal_data.find_personal_data(create_documents_df(spark, texts))
    )
    for doc_id, (_, expected) in enumerate(cases):
        actual = [texts[doc_id][span.start : span.end] for span in rows[doc_id].spans]
        assert actual == ([expected] if expected else [])


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Dear Mr John Smith", ["John Smith"]),
        ("Ask Dr Miller", ["Miller"]),
        ("Jane Moore Signed Frau Anna Herr", ["Jane Moore", "Anna Herr"]),
        ("Dear Mr", []),
    ],
)
def test_names_exclude_titles_and_greetings(text, names):
    assert [span.value for span in labelers.find_pii_candidates(text)] == names


@pytest.mark.parametrize(
    "text",
    [
        "Jo Smith",
        "Anna Maria Sophie Weber",
        "4222 222 222 222",
        "DE89 37040044 0532013000",
    ],
)
def test_unusual_layout_gets_negative_vote_but_remains_a_candidate(text):
    votes = {
        span.value: labelers.by_layout(span)
        for span in labelers.find_pii_candidates(text)
    }
    assert votes[text] == labelers.NO


def test_handles_edge_case_rows(spark):
    pathological_texts = [
        "a" * 300_000 + "@",
        "1" * 300_000 + ".1.1.1",
        "+1" + " " * 300_000,
        "Aa " * 50_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *pathological_texts,
        *[f"{generate_text(1, 50_000)} jo@example.org"] * 2,
    ]
    rows = personal_data.find_personal_data(
        create_documents_df(spark, texts, [None] * len(texts))
    ).collect()
    kinds = sorted([span.kind for span in row.spans] for row in rows)
    assert kinds == [[]] * (len(texts) - 2) + [["email"]] * 2
    assert personal_data.find_personal_data(create_documents_df(spark, [])).isEmpty()
    assert (
        personal_data.find_personal_data(create_documents_df(spark, ["clean"]))
        .first()
        .spans
        == []
    )
