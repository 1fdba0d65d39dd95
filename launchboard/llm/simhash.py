"""Near-duplicate detection with 64-bit SimHash fingerprints.

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component is a group. Fingerprints are deduplicated before the search, so copies are never paired.

A null text or a text without words has fingerprint zero and is linked like any other. Rows with the
same id and text are treated as one document. Null ids sort last.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from launchboard.llm.batches import with_arrow_columns
from launchboard.llm.columns import document_key, select_documents_by_key, sanitize_text
from launchboard.llm.hamming import NUM_BANDS, find_neighbor_edges
from launchboard.operators.components import connected_components
from launchboard.operators.groups import join_skewed
from launchboard.storage.scratch import checkpointed

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_MAX_SHINGLES_PER_BATCH = 65_535


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed fingerprint of the bits that are set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    repeated shingle is counted. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _MAX_SHINGLES_PER_BATCH):
        shifted_words = (
            words[offset : offset + _MAX_SHINGLES_PER_BATCH]
            for offset in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    num_bands: int = NUM_BANDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the group, and that document is the one kept. ``num_bands``
    tunes the search and never changes the result; see :mod:`launchboard.llm.hamming`.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, doc_id, text)
    components = checkpointed(
        _with_component_roots(fingerprints, max_distance, num_bands)
    )
    return join_skewed(components, _select_canonical_docs(components), ["root"]).select(
        "document.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("document") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    num_bands: int = NUM_BANDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns."""
    fingerprints = _compute_fingerprints(docs, shingle_words, doc_id, text)
    canonical_docs = _select_canonical_docs(
        _with_component_roots(fingerprints, max_distance, num_bands)
    )
    return select_documents_by_key(docs, canonical_docs.select("keeper"), doc_id, text)


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = texts.cast(pa.binary()).to_pylist()
        return [
            pa.array(
                [compute_simhash(text_bytes, shingle_words) for text_bytes in encoded],
                pa.int64(),
            )
        ]

    texts = docs.select(
        document_key(doc_id, text).alias("document"), sanitize_text(text).alias("text")
    )
    fingerprints = with_arrow_columns(
        texts, F.col("text"), hash_batch, "fingerprint long", keep=["document"]
    )
    return checkpointed(fingerprints.distinct())


def _with_component_roots(
    fingerprints: DataFrame, max_distance: int, num_bands: int
) -> DataFrame:
    """Add a ``root`` column with the smallest fingerprint in each document's connected component."""
    edges = find_neighbor_edges(
        fingerprints.select("fingerprint"), max_distance, num_bands
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    return join_skewed(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _select_canonical_docs(components: DataFrame) -> DataFrame:
    canonical_key = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    return components.groupBy("root").agg(canonical_key.alias("keeper"))
