"""Exact deduplication using content-defined chunking and built-in Spark functions.

Chunk boundaries depend on content, so a passage yields the same chunks wherever it appears. Each
distinct chunk gets an identifier that is verified against its bytes, and a document's recipe is its
ordered list of chunk identifiers. Two texts are equal if and only if their recipes are. Chunks are
shuffled once, after map-side deduplication; every later step shuffles only identifiers.

Null text is treated as the empty string. Rows with the same id and text count as one document. Null
ids sort first.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions import bind_once
from launchboard.llm.columns import document_key, select_documents_by_key, sanitize_text
from launchboard.operators.groups import join_skewed
from launchboard.storage.scratch import checkpointed, materialize

# A phrase runs from one period or newline to the next, up to a maximum of 256 characters.
_PHRASE_PATTERN = r"(?s).[^.\n]{0,255}"
PHRASES_PER_CHUNK = 32

DigestFn = Callable[[Column], Column]


def split_into_chunks(
    text: Column, phrases_per_chunk: int = PHRASES_PER_CHUNK
) -> Column:
    """Split text into content-defined chunks. Empty text yields no chunks.

    A chunk ends after each phrase whose hash is a multiple of ``phrases_per_chunk``.
    """

    def group_phrases(phrases: Column) -> Column:
        def get_chunk_end(phrase: Column, index: Column) -> Column:
            is_boundary = F.pmod(F.xxhash64(phrase), F.lit(phrases_per_chunk)) == 0
            return F.when(is_boundary | (index + 1 == F.size(phrases)), index + 1)

        def concat_phrases(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(phrases, start + 1, end - start))

        return bind_once(
            F.array_compact(F.transform(phrases, get_chunk_end)),
            lambda ends: F.transform(
                ends,
                lambda end, index: concat_phrases(
                    F.coalesce(F.get(ends, index - 1), F.lit(0)), end
                ),
            ),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(_PHRASE_PATTERN), 0), group_phrases
    )


def build_chunk_recipes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases_per_chunk: int = PHRASES_PER_CHUNK,
    digest: DigestFn = F.xxhash64,
) -> DataFrame:
    """Return one row per ``document`` with its ``recipe``, the ordered list of chunk identifiers.

    A chunk is identified by its digest alone if a byte comparison shows that no other chunk in the
    corpus shares it. Colliding chunks also include their bytes in the identifier, so a hash
    collision costs space but never causes a false match.
    """
    chunks = (
        docs.select(
            document_key(doc_id, text).alias("document"),
            sanitize_text(text).alias("text"),
        )
        .select(
            "document",
            F.posexplode_outer(
                split_into_chunks(F.col("text"), phrases_per_chunk)
            ).alias("place", "chunk"),
        )
        .withColumn("digest", digest(F.col("chunk")))
    )
    colliding_digests = (
        chunks.select("digest", "chunk")
        .distinct()
        .groupBy("digest")
        .agg((F.count("*") > 1).alias("is_ambiguous"))
        .filter("is_ambiguous")
        .hint("rebalance")
    )
    chunk_id = F.struct(
        "digest", F.when(F.col("is_ambiguous"), F.col("chunk")).alias("bytes")
    )
    ordered_chunks = F.sort_array(
        F.collect_set(F.struct("place", chunk_id.alias("identifier")))
    )
    return (
        chunks.join(
            materialize(colliding_digests, "ambiguous-digests"), "digest", "left"
        )
        .groupBy("document")
        .agg(ordered_chunks["identifier"].alias("recipe"))
    )


def find_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **chunking_options
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Among documents with identical text, the one with the largest id is kept. ``chunking_options``
    are forwarded to :func:`build_chunk_recipes`.
    """
    return _with_canonical_docs(
        build_chunk_recipes(docs, doc_id, text, **chunking_options)
    ).select(
        "document.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
        F.lower(F.hex("document.sha256")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **chunking_options
) -> DataFrame:
    """Deduplicate ``docs``, returning the full rows that :func:`find_duplicate_groups` keeps."""
    groups = _group_by_recipe(
        build_chunk_recipes(docs, doc_id, text, **chunking_options)
    )
    return select_documents_by_key(docs, groups.select("keeper"), doc_id, text)


def _group_by_recipe(recipes: DataFrame) -> DataFrame:
    return recipes.groupBy("recipe").agg(
        F.max("document").alias("keeper"), F.count("*").alias("group_size")
    )


def _with_canonical_docs(recipes: DataFrame) -> DataFrame:
    recipes = checkpointed(recipes)
    return join_skewed(recipes, _group_by_recipe(recipes), ["recipe"])
