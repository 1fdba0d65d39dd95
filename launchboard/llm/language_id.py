"""Language identification using unigram models over a fixed subword vocabulary.

Each language is a probability distribution over the pieces of a shared public vocabulary, as in
Kudo, "Subword Regularization" (2018). A text's likelihood is the sum over all its segmentations,
which the forward algorithm computes in a single pass. Pieces never cross word boundaries, so the
likelihood factorises over words, and a task computes it once per distinct word in its texts.
"""

import base64
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.llm.batches import (
    to_byte_buffer,
    tokenize_words,
    lengths_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from launchboard.llm.columns import named, sanitize_text
from launchboard.operators.groups import top_n_per_group
from launchboard.storage.scratch import checkpointed

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 500

# Longer words are split into segments to bound the number of steps in a forward or backward pass.
_MAX_SEGMENT_BYTES = 96
_SMOOTHING = 0.05
_UNKNOWN_PRIOR = 1e-4


class Vocabulary:
    """A trie of UTF-8 subword pieces. All single bytes are added, so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: i for i, prefix in enumerate(sorted_prefixes)}
        # Nodes are numbered breadth-first, so their incoming edge keys are already sorted.
        edge_keys = (
            node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes[1:]
        )
        self._edges = np.array([-1, *edge_keys])
        self.piece_at = np.full(len(sorted_prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line holds a Base64-encoded piece and its rank."""
        with open(path, "rb") as lines:
            return cls(
                [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
            )

    def follow(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trie node's child for the given byte, and a mask of which children exist."""
        edge_keys = nodes * 256 + next_bytes
        children = np.searchsorted(self._edges, edge_keys, side="right") - 1
        return children, self._edges[children] == edge_keys


class Lattice:
    """The lattice of all subword segmentations for a batch of words, each prefixed with a space.

    States are byte boundaries. ``steps`` lists the arcs as arrays of start state, end state and
    piece, in topological order: all arcs into a state come before any arc out of it.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
        )
        segment_counts = -(-np.diff(offsets) // _MAX_SEGMENT_BYTES)
        self.word_of = np.repeat(np.arange(len(words)), segment_counts)
        offsets_in_word = concat_ranges(0, segment_counts) * _MAX_SEGMENT_BYTES
        boundaries = np.append(offsets[self.word_of] + offsets_in_word, len(data))
        # 0xFF never occurs in UTF-8. Use it as a sentinel to give each segment its own final state.
        data = np.insert(data, boundaries[1:], 0xFF)
        lengths = np.diff(boundaries)
        self.first = boundaries[:-1] + np.arange(len(lengths))
        self.last = self.first + lengths
        self.states = len(data)
        self.steps = []
        for offset in range(lengths.max(initial=0)):
            starts = ends = self.first[lengths > offset] + offset
            nodes = np.zeros(len(starts), np.int64)
            while len(starts):
                nodes, exists = vocabulary.follow(nodes, data[ends])
                exists &= data[ends] != 0xFF
                starts = starts[exists]
                ends = ends[exists] + 1
                nodes = nodes[exists]
                pieces = vocabulary.piece_at[nodes]
                is_piece = pieces >= 0
                self.steps.append((starts[is_piece], ends[is_piece], pieces[is_piece]))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        forward = self._sweep(self.first, self.steps, log_probabilities)
        return np.bincount(self.word_of, forward[self.last])

    def expected_counts(
        self, log_probabilities: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        forward = self._sweep(self.first, self.steps, log_probabilities)
        reversed_steps = [
            (ends, starts, pieces) for starts, ends, pieces in reversed(self.steps)
        ]
        backward = self._sweep(self.last, reversed_steps, log_probabilities)
        starts, ends, pieces = map(np.concatenate, zip(*self.steps, strict=True))
        segment = np.searchsorted(self.last, ends)
        arc_log_probs = forward[starts] + log_probabilities[pieces] + backward[ends]
        arc_counts = (
            np.exp(arc_log_probs - forward[self.last][segment])
            * counts[self.word_of[segment]]
        )
        return np.bincount(pieces, arc_counts, len(log_probabilities))

    def _sweep(
        self, start_states: np.ndarray, steps: list, log_probabilities: np.ndarray
    ) -> np.ndarray:
        state_log_probs = np.full(self.states, -np.inf)
        state_log_probs[start_states] = 0
        for sources, targets, pieces in steps:
            incoming = state_log_probs[sources] + log_probabilities[pieces]
            state_log_probs[targets] = np.logaddexp(state_log_probs[targets], incoming)
        return state_log_probs


class LanguageModel(NamedTuple):
    """A log prior and a row of piece log probabilities for each language, sorted by name."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the most likely language of each text and its posterior probability.

        The posterior includes an extra "unknown" class with a uniform distribution over pieces, so
        text in a script not seen during training scores near 0.
        """
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))
        words = tokenize_words(texts)
        lattice = Lattice(words.distinct, self.vocabulary)
        vocab_size = len(self.vocabulary.pieces)
        log_joint = np.append(self.log_priors, math.log(_UNKNOWN_PRIOR))[:, None] + [
            np.bincount(
                words.rows, lattice.log_likelihoods(log_probs)[words.codes], len(texts)
            )
            for log_probs in (
                *self.log_probabilities,
                np.full(vocab_size, -math.log(vocab_size)),
            )
        ]
        known_log_joint = log_joint[:-1]
        best = pa.array(self.languages).take(known_log_joint.argmax(axis=0))
        posterior = np.exp(known_log_joint.max(axis=0) - np.logaddexp.reduce(log_joint))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return pc.if_else(has_letter, best, UNDETERMINED), pc.if_else(
            has_letter, posterior, 0.0
        )


def fit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    iterations: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities by expectation-maximisation (EM) over all segmentations.

    Training uses the full text of up to ``docs_per_language`` IDs per language, sampled by hash.
    Duplicate IDs count once toward that limit, as do null IDs. Priors are computed from all
    labelled rows. Rows with a null language are ignored; if none remain, the model has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.select(
        F.xxhash64(named(doc_id)).alias("lot"),
        named(lang).cast("string").alias("lang"),
        sanitize_text(text).alias("text"),
    ).filter(F.isnotnull("lang"))
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("lot").alias("lots"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"{lang} holds more than {MAX_LANGUAGES} languages.")
    id_counts = {stats.lang: stats.lots for stats in lang_stats}
    languages = list(id_counts)
    priors = np.array([stats.rows for stats in lang_stats], float)

    sampled_hashes = _sample_per_language(
        labelled.drop("text"), id_counts, docs_per_language
    )
    sample = labelled.join(F.broadcast(sampled_hashes), ["lang", "lot"], "left_semi")
    word_counts = checkpointed(
        with_arrow_columns(
            sample,
            F.col("text"),
            _extract_word_lists,
            "words array<binary>",
            keep=["lang"],
        )
        .select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    vocab_size = len(vocabulary.pieces)
    uniform = np.full((len(languages), vocab_size), -np.log(vocab_size), np.float32)
    model = LanguageModel(vocabulary, languages, np.log(priors / priors.sum()), uniform)
    for _ in range(iterations):
        model = _run_em_iteration(model, word_counts)
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus ``lang_pred`` and its posterior ``score``.

    Every row gets a prediction, including duplicates. It is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties are broken by language name.
    """
    prediction_schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs, sanitize_text(text), model.predict, prediction_schema, keep
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages in the model.
    """
    packed = docs.select(
        F.struct(*map(named, docs.columns)).alias("row"), named(text).alias("text")
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return (
        identify_languages(packed, model, keep=["row"])
        .filter(is_accepted)
        .select("row.*")
    )


def _sample_per_language(
    id_hashes: DataFrame, id_counts: dict[str, int], n: int
) -> DataFrame:
    """Return each language's ``n`` lowest ID hashes, pruning much higher ones before shuffling."""
    lang_pos = F.array_position(
        F.lit(list(id_counts)).cast("array<string>"), F.col("lang")
    ).cast("int")
    id_count = F.get(F.lit(list(id_counts.values())).cast("array<long>"), lang_pos - 1)
    expected_rank = (F.col("lot") / 2.0**64 + 0.5) * id_count
    candidates = id_hashes.filter(expected_rank <= n + 10 * math.sqrt(n)).distinct()
    return top_n_per_group(candidates, ["lang"], ["lot"], n, "place")


def _extract_word_lists(texts: pa.Array) -> list[pa.Array]:
    words = tokenize_words(texts)
    offsets = lengths_to_offsets(np.bincount(words.rows, minlength=len(texts)))
    return [pa.ListArray.from_arrays(offsets, words.distinct.take(words.codes))]


def _run_em_iteration(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration: compute expected piece counts per task, then sum and normalise them."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_idx = model.languages.index(lang.as_py())
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                counts = Lattice(lang_batch["word"], model.vocabulary).expected_counts(
                    model.log_probabilities[lang_idx], lang_batch["count"].to_numpy()
                )
                piece_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": lang_idx * len(counts) + piece_ids,
                        "uses": counts[piece_ids],
                    }
                )

    totals = (
        word_counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    piece_counts = np.full(model.log_probabilities.shape, _SMOOTHING)
    piece_counts.flat[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
    return model._replace(log_probabilities=np.log(probs).astype(np.float32))
