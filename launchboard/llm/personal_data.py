"""Weakly supervised PII detection that needs no labelled examples.

Based on Ratner et al., "Data Programming" (2016). Pattern, gazetteer and context labeling functions
vote on candidate spans. Expectation-maximisation over the votes of the whole corpus estimates each
function's accuracy, which gives every candidate a probabilistic label. A logistic span classifier is
trained on those labels; it also uses the span's shape and context, and makes the final prediction.
"""

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from launchboard.llm.batches import with_arrow_columns
from launchboard.llm.columns import named, sanitize_text
from launchboard.llm.fitting import SparseMatrix, logistic, minimize_lbfgs
from launchboard.llm.labelers import (
    PII_TYPES,
    LABELING_FUNCTIONS,
    NO,
    YES,
    Candidate,
    find_pii_candidates,
)
from launchboard.storage.scratch import checkpointed

MAX_TRAINING_SPANS = 50_000
MIN_PROBABILITY = 0.5

_NUM_HASH_FEATURES = 1 << 16
_L2_PENALTY = 1.0
_EM_ITERATIONS = 100
# Assume labeling functions beat chance, and keep their accuracies and the base rates away from 0 and 1.
_RELIABILITY_RANGE = (0.6, 0.95)
_FIRST_RELIABILITY = 0.75
_BASE_RATE_RANGE = (0.05, 0.95)
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "probability": pa.float64(),
    }
)


class LabelModel(NamedTuple):
    """Each labeling function's accuracy when it does not abstain, and each PII type's base rate."""

    reliabilities: np.ndarray
    base_rates: np.ndarray

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each candidate is PII, given its kind and row of votes."""
        prior_logits, vote_weights = (
            np.log(p / (1 - p)) for p in (self.base_rates, self.reliabilities)
        )
        return logistic(prior_logits[kinds] + votes @ vote_weights)


def find_personal_data(
    docs: DataFrame,
    max_training_spans: int = MAX_TRAINING_SPANS,
    min_probability: float = MIN_PROBABILITY,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and its PII ``spans``, sorted by kind and then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_base`` and the
    classifier's ``probability``. Base spans, the valid matches of the strict patterns, are always
    included. Other candidates above ``min_probability`` are added unless they overlap a base span or
    a more probable span; ties are broken by kind and then by start.

    Texts are scanned once. The classifier is fitted on at most ``max_training_spans`` distinct
    candidates, sampled by hash. A null or empty text has no spans, and duplicate rows are preserved.
    """
    texts = docs.select(
        named(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    added_schema = f"candidates {_array_type_ddl(_CANDIDATE_TYPE)}"
    extracted = checkpointed(
        with_arrow_columns(
            texts, F.col("text"), _extract_candidates, added_schema, keep=["doc_id"]
        )
    )
    candidates = extracted.select(F.inline("candidates"))
    weights = fit_classifier(
        candidates, fit_label_model(candidates), max_training_spans
    )

    def select_batch_spans(candidate_lists: pa.Array) -> list[pa.Array]:
        spans = [
            _select_spans(row, weights, min_probability)
            for row in candidate_lists.to_pylist()
        ]
        return [pa.array(spans, pa.list_(_SPAN_TYPE))]

    added_schema = f"spans {_array_type_ddl(_SPAN_TYPE)}"
    return with_arrow_columns(
        extracted,
        F.col("candidates"),
        select_batch_spans,
        added_schema,
        keep=["doc_id"],
    )


def fit_label_model(candidates: DataFrame) -> LabelModel:
    """Estimate reliabilities and base rates from the ``kind`` and ``votes`` of all candidates.

    Only the count of each vote pattern is collected to the driver, which is at most
    ``3 ** len(LABELING_FUNCTIONS)`` rows per kind.
    """
    vote_patterns = candidates.groupBy("kind", "votes").count().toArrow()
    kinds = vote_patterns["kind"].to_numpy()
    counts = vote_patterns["count"].to_numpy()
    votes = _to_vote_matrix(vote_patterns)
    model = LabelModel(
        np.full(len(LABELING_FUNCTIONS), _FIRST_RELIABILITY),
        np.full(len(PII_TYPES), 0.5),
    )
    for _ in range(_EM_ITERATIONS):
        pii_counts = counts * model.probabilities(kinds, votes)
        correct_votes = pii_counts @ (votes == YES) + (counts - pii_counts) @ (
            votes == NO
        )
        reliabilities = (correct_votes + _FIRST_RELIABILITY) / (
            counts @ np.abs(votes) + 1
        )
        base_rates = (np.bincount(kinds, pii_counts, len(PII_TYPES)) + 0.5) / (
            np.bincount(kinds, counts, len(PII_TYPES)) + 1
        )
        model = LabelModel(
            reliabilities.clip(*_RELIABILITY_RANGE), base_rates.clip(*_BASE_RATE_RANGE)
        )
    return model


def fit_classifier(
    candidates: DataFrame, label_model: LabelModel, max_spans: int
) -> np.ndarray:
    """Fit a logistic regression to the label model's probabilities and return its feature weights."""
    sample = (
        candidates.select("kind", "votes", "features")
        .distinct()
        .orderBy(F.xxhash64("features"))
        .limit(max_spans)
        .toArrow()
    )
    targets = label_model.probabilities(
        sample["kind"].to_numpy(), _to_vote_matrix(sample)
    )
    feature_lists = sample["features"].combine_chunks()
    active_features, columns = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    rows = feature_lists.value_parent_indices().to_numpy()
    design = SparseMatrix(
        rows, columns, np.ones(len(rows)), (len(sample), len(active_features))
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = design.scores(weights)
        loss = (np.logaddexp(0, scores) - targets * scores).sum()
        gradient = design.gradient(logistic(scores) - targets)
        return (
            loss + _L2_PENALTY * (weights @ weights) / 2,
            gradient + _L2_PENALTY * weights,
        )

    weights = np.zeros(_NUM_HASH_FEATURES)
    if len(active_features):
        weights[active_features] = minimize_lbfgs(
            objective, np.zeros(len(active_features))
        )
    return weights


def _array_type_ddl(element_type: pa.DataType) -> str:
    return from_arrow_type(pa.list_(element_type)).simpleString()


def _to_vote_matrix(candidates: pa.Table) -> np.ndarray:
    return (
        candidates["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LABELING_FUNCTIONS))
    )


def _extract_candidates(texts: pa.Array) -> list[pa.Array]:
    kind_to_index = {kind: index for index, kind in enumerate(PII_TYPES)}

    def to_record(span: Candidate) -> tuple:
        votes = [labeler(span) for labeler in LABELING_FUNCTIONS]
        return (
            kind_to_index[span.kind],
            span.start,
            span.end,
            span.is_base,
            votes,
            _hash_features(span, votes),
        )

    records = [
        list(map(to_record, find_pii_candidates(text))) for text in texts.to_pylist()
    ]
    return [pa.array(records, pa.list_(_CANDIDATE_TYPE))]


def _hash_features(span: Candidate, votes: list[int]) -> list[int]:
    shape = re.sub(r"\d", "0", re.sub(r"[^\W\d]+", "a", span.value))
    feature_names = [
        span.kind,
        f"{span.kind} shape {shape}",
        *(f"vote {index} {vote}" for index, vote in enumerate(votes) if vote),
        *(f"{span.kind} vote {index} {vote}" for index, vote in enumerate(votes)),
        *(f"{span.kind} after {word}" for word in span.words_before()),
        *(f"{span.kind} before {word}" for word in span.after.lower().split()[:1]),
    ]
    return [zlib.crc32(name.encode()) % _NUM_HASH_FEATURES for name in feature_names]


def _select_spans(
    candidates: list[dict], weights: np.ndarray, min_probability: float
) -> list[dict]:
    """Return one text's base spans plus the non-overlapping candidates above ``min_probability``."""
    for span in candidates:
        span["probability"] = float(logistic(weights[span["features"]].sum()))
    coverage_mask = bytearray(max((span["end"] for span in candidates), default=0))
    selected = []
    for span in sorted(
        candidates, key=lambda span: (not span["is_base"], -span["probability"])
    ):
        start, end = span["start"], span["end"]
        is_disjoint = coverage_mask.find(1, start, end) < 0
        if span["is_base"] or (is_disjoint and span["probability"] > min_probability):
            coverage_mask[start:end] = b"\1" * (end - start)
            selected.append(span)
    selected.sort(key=lambda span: (span["kind"], span["start"]))
    return [span | {"kind": list(PII_TYPES)[span["kind"]]} for span in selected]
