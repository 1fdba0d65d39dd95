"""Test secret spans against a regex reference, and verdicts based on owner and repository counts.

All credentials in this file are fake and grant no access.
"""

import random
import re
from hashlib import sha256

import pytest

from launchboard.llm import queries, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    read_sample_rows,
    with_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("only_spark_functions")

ASSIGNMENT_PATTERN = (
    r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)"
)
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *(
        "Token=",
        "SECRET' : \"",
        "api_key=",
        "toKen=",
        "AKIA",
        "Q7Q7Q7Q",
        "0a1b2c3d",
        "0a1b2c3",
    ),
    *(" ", "\n", "😀", "é", "=", "zz"),
]


def plain_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_regex_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    texts = [row["text"] for row in read_sample_rows(sample_dir)] + EDGE_CASE_TEXTS
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    texts += ["token=secret= swallowed1234567", "0123456789abcdef " * 5000]
    docs = with_colliding_columns(
        create_documents_df(spark, texts, source=[None] * len(texts))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = index_by_key(queries.document_secrets(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(plain_spans, texts)):
        counts = [sum(span.startswith(kind) for span in spans) for kind in SECRET_RULES]
        assert rows[doc_id][1:5] == (
            *counts,
            sha256(",".join(spans).encode()).hexdigest(),
        )
        actual_spans = filter(None, rows[doc_id].spans.split(","))
        assert [span for span in actual_spans if not span.startswith("opaque")] == spans


def test_verdict_depends_on_owner_and_repository_counts(spark, many_tasks):
    occurrences_by_secret = {
        "token=m4nu4lK3y9z8q7w": [("ann", "a"), ("bo", "a"), ("cy", "a")],
        "token=l34k3dK3y5r6t7u": [
            ("ann", "a"),
            ("ann", "a"),
            ("ann", "b"),
            ("ann", None),
        ],
        "token=p41r3dK3y2v3b4n": [("ann", "a"), (None, "a")],
        "token=f0rk3dK3y8h7g6d": [
            ("ann", "a"),
            *(("bo", str(fork)) for fork in range(9)),
        ],
        "token=your_token_here1": [("ann", "a")],
        "zq_Xk29fLm40PzR7vTb81NwYs6": [("bo", "a")],
        "zq_C0mm0nT0k3n7vTb81NwYs6e": [("ann", "a"), ("bo", "a"), ("cy", "a")],
    }
    rows = [
        (text, *owner_repo)
        for text, pairs in occurrences_by_secret.items()
        for owner_repo in pairs
    ]
    texts, owners, repositories = map(list, zip(*rows, strict=True))
    docs = create_documents_df(spark, texts, owner=owners, repo=repositories)
    results = index_by_key(secret_scan.find_secrets(docs, "repo", "owner"))
    summary = [
        [
            (finding.kind, finding.repositories, finding.owners, finding.verdict)
            for finding in results[doc_id].findings
        ]
        for doc_id in map(texts.index, occurrences_by_secret)
    ]
    assert summary == [
        [("assign", 3, 3, "example")],
        [("assign", 3, 1, "live")],
        [("assign", 2, 2, "shared")],
        [("assign", 10, 2, "example")],
        [("assign", 1, 1, "placeholder")],
        [("opaque", 1, 1, "live")],
        [],
    ]


def test_deduplicates_identical_rows_and_keeps_distinct_null_id_rows(spark):
    texts = ["token=zq_Xk29fLm40PzR7vTb81NwYs6"] * 2 + ["clean"]
    docs = create_documents_df(spark, texts, [None] * 3, source=["a"] * 3)
    rows = secret_scan.find_secrets(docs, "doc_id", "source").collect()
    assert sorted([finding.kind for finding in row.findings] for row in rows) == [
        [],
        ["assign"],
    ]
    assert secret_scan.find_secrets(docs.limit(0), "doc_id", "source").isEmpty()
