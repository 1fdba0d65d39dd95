"""Toxicity severity scoring with cumulative-link ordinal regression on sparse text features.

Based on McCullagh, "Regression Models for Ordinal Data" (1980). A single weight vector scores each
text, and ordered thresholds convert the score to ``P(grade > k) = logistic(score - threshold[k])``.
All thresholds share the weights, so rare grades learn from common ones and probabilities never cross.

Features are the log-scaled counts of hashed words and word stems, which capture inflected and
compound abusive terms, plus the log-scaled word count.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName, as_column
from launchboard.llm.batches import (
    to_byte_buffer,
    split_batches,
    tokenize_words,
    lengths_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from launchboard.llm.columns import named, sanitize_text
from launchboard.llm.fitting import SparseMatrix, logistic, minimize_lbfgs
from launchboard.storage.scratch import checkpointed

MAX_LABELLED_ROWS = 30_000
# Critical value of the likelihood-ratio test: a feature unrelated to the grades passes with p = 0.0001.
MIN_EVIDENCE = 13.8

# A text is dense in a feature if the feature occurs at least once per this many words.
_DENSE_WORDS = 100
_HASH_BITS = 28
_STEM_BYTES = range(4, 9)
# Tabulation hashing: a word's hash sums one random value per (position, byte), so prefix sums hash its stems.
_BYTE_HASHES = np.random.default_rng(0).integers(
    1 << 64, size=(32, 256), dtype=np.uint64
)
_WORD_END_HASH = _BYTE_HASHES[0, 0]
_SPARSITY_PENALTY = 0.3
_SIZE_PENALTY = 0.01
_SMOOTHING = 0.05


class SeverityModel(NamedTuple):
    """Ascending ``grades``, the thresholds between adjacent grades, and the weights of the ``features``.

    The last weight applies to the text length.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the expected grade, the median grade and the probability of a grade above 0."""
        design = _build_design_matrix(texts, self.features)
        exceedance_probs = logistic(
            design.scores(self.weights)[:, None] - self.thresholds
        )
        exceedance_probs[np.bincount(design.rows, design.values, len(texts)) == 0] = 0
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        return [
            pa.array(grade_probs @ self.grades + 0.0),
            pa.array(self.grades[(exceedance_probs > 0.5).sum(axis=1)], pa.int32()),
            pa.array(grade_probs @ (self.grades > 0) + 0.0),
        ]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    grade: ColumnOrName = "grade",
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    min_evidence: float = MIN_EVIDENCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SeverityModel:
    """Fit the model on at most ``max_labelled_rows`` untruncated labelled texts, sampled by hash.

    ``grade`` is an integer, 0 for non-toxic text. It is a column of ``labels``, or an expression over
    the label columns and the text. Rows with a null id or grade are ignored. Identical texts are
    deduplicated, keeping the highest grade, and texts that share an id share its labels. Every feature
    associated with toxic text at a likelihood-ratio statistic of at least ``min_evidence`` gets a
    weight. With a single grade the model always predicts that grade, and with no labels it predicts 0.
    """
    sampled_labels = labels.drop(text).dropna(subset=[doc_id]).distinct()
    sampled_labels = sampled_labels.orderBy(F.xxhash64(named(doc_id))).limit(
        max_labelled_rows
    )
    examples = checkpointed(
        docs.select(named(doc_id), sanitize_text(text).alias(text))
        .join(F.broadcast(sampled_labels), doc_id)
        .select(as_column(grade).cast("int").alias("grade"), named(text).alias("text"))
        .filter(F.isnotnull("grade"))
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .select("grade", "text")
    )
    # Any number of texts may share a labelled id, so apply the row limit to the texts as well.
    sampled_hashes = (
        examples.select(F.xxhash64("text").alias("lot"))
        .orderBy("lot")
        .limit(max_labelled_rows)
    )
    examples = examples.filter(
        F.xxhash64("text") <= F.lit(sampled_hashes.agg(F.max("lot")).first()[0])
    )
    grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
    grades = np.array(list(grade_counts) or [0])
    if len(grades) == 1:
        return SeverityModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(1))

    features = _select_significant_features(examples, grade_counts, min_evidence)
    design, targets = _collect_design_matrix(examples, features)
    weights, thresholds = fit_cumulative_link(
        design, np.searchsorted(grades, targets), len(grades)
    )
    return SeverityModel(grades, thresholds, features, weights)


def score(
    docs: DataFrame,
    model: SeverityModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the model's predictions to the columns in ``keep`` (all columns by default).

    The added columns are ``expected_severity``, the median ``grade``, ``toxic_probability`` and
    ``toxic``, which is true when that grade is above 0. Ties resolve to the lower grade. Every row is
    scored, including duplicates; a text that is null or has no words gets the lowest grade.
    """
    added_schema = "expected_severity double, grade int, toxic_probability double"
    scored = with_arrow_columns(
        docs, sanitize_text(text), model.predict, added_schema, keep
    )
    return scored.drop("toxic").withColumn("toxic", F.col("grade") > 0)


def fit_cumulative_link(
    design: SparseMatrix, levels: np.ndarray, level_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximise the penalised likelihood.

    ``levels`` holds the zero-based index of each row's grade. The penalty is a smoothed elastic net.
    """
    num_features = design.shape[1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
        if (np.diff(cutpoints) <= 0).any():
            return np.inf, params
        scores = design.scores(weights)
        upper = cutpoints[levels + 1] - scores
        lower = cutpoints[levels] - scores
        # Compute logistic(upper) - logistic(lower) as three factors to avoid catastrophic cancellation.
        gap = -np.expm1(lower - upper)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)).sum()
        grad_upper = 1 - 1 / gap - logistic(-upper)
        grad_lower = logistic(lower) - 1 + 1 / gap
        grad_cutpoints = np.bincount(levels + 1, grad_upper, len(cutpoints))
        grad_cutpoints += np.bincount(levels, grad_lower, len(cutpoints))
        smoothed_abs = np.hypot(weights, _SMOOTHING)
        penalty = (
            _SPARSITY_PENALTY * smoothed_abs.sum()
            + _SIZE_PENALTY * (weights @ weights) / 2
        )
        grad_weights = design.gradient(-grad_upper - grad_lower)
        grad_weights = grad_weights + weights * (
            _SPARSITY_PENALTY / smoothed_abs + _SIZE_PENALTY
        )
        return loss + penalty, np.concatenate([grad_weights, grad_cutpoints[1:-1]])

    solution = minimize_lbfgs(
        objective,
        np.concatenate([np.zeros(num_features), np.arange(level_count - 1.0)]),
    )
    return solution[:num_features], solution[num_features:]


def _count_features(
    texts: pa.Array, allowed_features: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sparse feature counts as row, feature and count arrays, plus each text's word count."""
    words = tokenize_words(texts)
    data, offsets = to_byte_buffer(words.distinct)
    starts = offsets[:-1, None]
    lengths = np.diff(offsets)
    byte_hashes = _BYTE_HASHES[concat_ranges(0, lengths) % len(_BYTE_HASHES), data]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), byte_hashes.cumsum()])
    widths = np.column_stack([lengths, np.tile(_STEM_BYTES, (len(lengths), 1))])
    hashes = prefix_sums[np.minimum(starts + widths, len(data))] - prefix_sums[starts]
    hashes[:, 0] += _WORD_END_HASH
    features = (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    is_valid = widths <= lengths[:, None]
    if allowed_features is not None:
        is_valid &= (
            np.append(allowed_features, -1)[np.searchsorted(allowed_features, features)]
            == features
        )

    features_per_word = is_valid.sum(axis=1)
    repeats = features_per_word[words.codes]
    feature_ids = features[is_valid][
        concat_ranges(lengths_to_offsets(features_per_word)[words.codes], repeats)
    ]
    rows = np.repeat(words.rows, repeats)
    keys, counts = np.unique(rows << _HASH_BITS | feature_ids, return_counts=True)
    rows, feature_ids = np.divmod(keys, 1 << _HASH_BITS)
    return rows, feature_ids, counts, np.bincount(words.rows, minlength=len(texts))


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> SparseMatrix:
    """Build a matrix with a row per text, a column per sorted feature and a final text length column."""
    rows, feature_ids, counts, lengths = _count_features(texts, features)
    return SparseMatrix(
        np.append(rows, np.arange(len(texts))),
        np.append(
            np.searchsorted(features, feature_ids), np.full(len(texts), len(features))
        ),
        np.log1p(np.append(counts, lengths)),
        (len(texts), len(features) + 1),
    )


def _select_significant_features(
    examples: DataFrame, grade_counts: dict[int, int], min_evidence: float
) -> np.ndarray:
    """Return the features that are significantly more common above the lowest grade than in it.

    A long non-toxic text contains almost any stem once, which masks predictive features when labels
    are scarce. Each feature is therefore tested twice: on the number of texts that contain it, and on
    the number that are dense in it.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, features, counts, lengths = _count_features(batch["text"])
            packed_keys = (
                batch["grade"].to_numpy().astype(np.int64)[rows] << _HASH_BITS
                | features
            )
            keys, doc_freq = np.unique(packed_keys, return_counts=True)
            is_dense = counts * _DENSE_WORDS >= lengths[rows]
            dense_freq = np.bincount(
                keys.searchsorted(np.sort(packed_keys[is_dense])), minlength=len(keys)
            )
            columns = [*np.divmod(keys, 1 << _HASH_BITS), doc_freq, dense_freq]
            yield pa.record_batch(columns, names=["grade", "feature", "texts", "dense"])

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        rate = doc_freq / total
        return sum(
            F.when(p > 0, total * p * F.log(p)).otherwise(0) for p in (rate, 1 - rate)
        )

    def is_significant(doc_freq: Column) -> Column:
        total = sum(grade_counts.values())
        baseline_total = grade_counts[min(grade_counts)]
        toxic_freq = F.sum(doc_freq * (F.col("grade") > min(grade_counts)).cast("int"))
        baseline_freq = F.sum(doc_freq) - toxic_freq
        alt_log_likelihood = log_likelihood(
            toxic_freq, total - baseline_total
        ) + log_likelihood(baseline_freq, baseline_total)
        lr_statistic = 2 * (
            alt_log_likelihood - log_likelihood(toxic_freq + baseline_freq, total)
        )
        return (
            toxic_freq / (total - baseline_total) > baseline_freq / baseline_total
        ) & (lr_statistic >= min_evidence)

    significant_features = (
        examples.mapInArrow(
            count_doc_frequencies, "grade long, feature long, texts long, dense long"
        )
        .groupBy("feature")
        .agg(
            (is_significant(F.col("texts")) | is_significant(F.col("dense"))).alias(
                "is_telling"
            )
        )
        .filter("is_telling")
        .select("feature")
    )
    return np.sort(significant_features.toArrow()["feature"].to_numpy())


def _collect_design_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the examples' design matrix and grades, in an order independent of partitioning."""

    def to_sparse_rows(texts: pa.Array) -> list[pa.Array]:
        design = _build_design_matrix(texts, features)
        order = np.argsort(design.rows, kind="stable")
        offsets = lengths_to_offsets(np.bincount(design.rows))
        entries = design.columns.astype(np.int32), design.values.astype(np.float32)
        return [pa.ListArray.from_arrays(offsets, values[order]) for values in entries]

    examples = examples.withColumn("lot", F.xxhash64("text"))
    added_schema = "columns array<int>, values array<float>"
    table = with_arrow_columns(
        examples, F.col("text"), to_sparse_rows, added_schema, keep=["lot", "grade"]
    )
    table = table.toArrow().sort_by("lot")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    entries = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    shape = len(table), len(features) + 1
    return (
        SparseMatrix(*(array.to_numpy() for array in entries), shape),
        table["grade"].to_numpy(),
    )
