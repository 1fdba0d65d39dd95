"""Document fingerprinting with spot signatures, using built-in Spark functions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Anchor words such as articles are
frequent in prose and rare in menus and banners. A signature is an anchor plus the chain of content
words that follows it, and a fingerprint is a text's set of signatures. Similar sets must have similar
lengths, so sets are bucketed by length and most pairs are never intersected.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.functions import with_pushdown_barrier, bind_once
from launchboard.llm.columns import document_key, sanitize_text
from launchboard.operators.groups import join_skewed
from launchboard.storage.scratch import checkpointed

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHOR_WORDS = """
    a an the is are was were be been has have had
    der die das den dem des ein eine einer ist sind war hat haben
    le la les un une du est sont était ont
    el los las una del es son era ha han
""".split()
# Other function words in those languages. Chains skip both these and the anchors.
STOP_WORDS = """
    and or but of to in on at by for from with as that this it not
    und oder aber von zu im auf an für mit als sich auch nicht
    et ou mais de à en dans sur par pour avec que qui ce ne pas
    y o pero al con por para se lo su no
""".split()

CHAIN_LENGTH = 3
SPOT_DISTANCE = 1
SIMILARITY_THRESHOLD = 0.8
# A segment of at least this many words without an anchor is treated as content (e.g. a list), not a menu.
LONG_SEGMENT_THRESHOLD = 24

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Floating-point tolerance for bounds computed from the threshold.
_EPSILON = 1e-9
_POSTINGS_PER_BLOCK = 1000


def compute_spot_signatures(
    text: Column, chain_length: int = CHAIN_LENGTH, spot_distance: int = SPOT_DISTANCE
) -> Column:
    """Return the sorted, distinct 64-bit signatures of a whole text. The result is never empty.

    A chain takes every ``spot_distance``-th content word after its anchor, and is truncated at the end
    of the text. Case and punctuation are ignored. In a segment without anchors that has at least
    ``LONG_SEGMENT_THRESHOLD`` words or is the whole text, every word starts a chain of the words after
    it. A text without words is hashed as a single signature; null is treated as the empty string.
    """
    text = F.coalesce(text, F.lit(""))
    chain_offsets = [spot_distance * step - 1 for step in range(1, chain_length + 1)]

    def hash_chain(anchor: Column, words: Column, start: Column) -> Column:
        return F.xxhash64(
            anchor, *(F.get(words, start + offset) for offset in chain_offsets)
        )

    def build_anchored_signatures(words: Column, is_common: Column) -> Column:
        positions = F.array_compact(
            F.transform(is_common, lambda flag, pos: F.when(flag, pos))
        )

        # ``rank`` common words precede ``pos``, so the next content word has index ``pos - rank``.
        def hash_if_anchor(content_words: Column, pos: Column, rank: Column) -> Column:
            word = F.get(words, pos)
            return F.when(
                word.isin(ANCHOR_WORDS), hash_chain(word, content_words, pos - rank)
            )

        return bind_once(
            F.filter(words, lambda _, pos: ~F.get(is_common, pos)),
            lambda content_words: F.array_compact(
                F.transform(
                    positions,
                    lambda pos, rank: hash_if_anchor(content_words, pos, rank),
                )
            ),
        )

    def build_unanchored_signatures(words: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(ANCHOR_WORDS), pos)
        )
        min_segment_length = F.least(F.lit(LONG_SEGMENT_THRESHOLD), F.size(words))

        def get_segment_positions(ends: Column, end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1) + 1, F.lit(0))
            return F.when(end - start >= min_segment_length, F.sequence(start, end - 1))

        segments = bind_once(
            F.array_append(F.array_compact(anchor_positions), F.size(words)),
            lambda ends: F.transform(
                ends, lambda end, index: get_segment_positions(ends, end, index)
            ),
        )
        positions = F.flatten(F.array_compact(segments))
        return F.transform(
            positions, lambda pos: hash_chain(F.get(words, pos), words, pos + 1)
        )

    def build_signatures(words: Column) -> Column:
        common_mask = F.transform(
            words, lambda word: word.isin(ANCHOR_WORDS + STOP_WORDS)
        )
        signatures = F.concat(
            bind_once(
                common_mask,
                lambda is_common: build_anchored_signatures(words, is_common),
            ),
            build_unanchored_signatures(words),
        )
        return F.when(F.size(words) > 0, signatures).otherwise(
            F.array(F.xxhash64(text))
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    return F.sort_array(F.array_distinct(bind_once(words, build_signatures)))


def length_bucket(length: Column, threshold: float = SIMILARITY_THRESHOLD) -> Column:
    """Bucket a set's length so that sets with similarity >= ``threshold`` are at most one bucket apart."""
    return F.floor(F.log(length) / (_EPSILON - math.log(threshold)))


def likeness(
    left: Column, right: Column, threshold: float = SIMILARITY_THRESHOLD
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    The sets are intersected only if their length buckets and length ratio can meet the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_size, max_size = (
        fn(F.size(left), F.size(right)) for fn in (F.least, F.greatest)
    )
    bucket_distance = length_bucket(max_size, threshold) - length_bucket(
        min_size, threshold
    )
    jaccard = bind_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    pruned = F.when(
        (bucket_distance <= 1) & (min_size / max_size >= threshold), jaccard
    )
    return bind_once(
        pruned, lambda value: F.when(value >= threshold, value).otherwise(0.0)
    )


def assign_fingerprint_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **signature_options
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` and ``class_id``.

    ``class_id`` is the smallest id with the same fingerprint. Rows with the same id and text are one
    document. ``signature_options`` are passed to :func:`compute_spot_signatures`.
    """
    fingerprints = checkpointed(
        docs.select(
            document_key(doc_id, text).alias("document"),
            compute_spot_signatures(sanitize_text(text), **signature_options).alias(
                "fingerprint"
            ),
        ).distinct()
    )
    digest = F.sha2(F.col("fingerprint").cast("string"), 256)
    fingerprints = fingerprints.select(
        "document.doc_id", "fingerprint", digest.alias("digest")
    )
    classes = fingerprints.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    return join_skewed(fingerprints, classes, ["digest"]).drop("digest")


def find_similar_class_pairs(
    classes: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all class pairs from :func:`assign_fingerprint_classes` with similarity >= ``threshold``.

    The columns are ``class_id``, the greater ``other_id`` and their ``likeness``. Duplicates are not
    expanded into pairs, and classes with only null ids are excluded. Uses prefix filtering: each set is
    indexed under the shortest prefix of its rarest signatures that any match must overlap, and is joined
    only to sets in its own length bucket and the next. Frequent signatures are thus rarely join keys.
    """
    signature_sets = checkpointed(
        classes.filter(F.col("doc_id") == F.col("class_id")).select(
            "class_id",
            "fingerprint",
            F.xxhash64("class_id", "fingerprint").alias("set"),
        )
    )
    postings = signature_sets.select(
        F.struct("class_id", "set").alias("holder"),
        F.explode("fingerprint").alias("signature"),
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))
    size = F.size("ordered")
    prefix_length = size - F.ceil(size * threshold - _EPSILON) + 1
    prefix_index = checkpointed(
        join_skewed(postings, postings.groupBy("signature").count(), ["signature"])
        .groupBy("holder")
        .agg(rarest_first.alias("ordered"))
        .select(
            F.struct(size.alias("size"), "holder").alias("own"),
            length_bucket(size, threshold).alias("partition"),
            F.inline(F.slice("ordered", 1, prefix_length)),
        )
        .filter("count > 1")
    )
    # Salt the join: split long posting lists into blocks so that each is joined in a separate task.
    num_blocks = F.ceil(F.col("count") / _POSTINGS_PER_BLOCK)
    shorter_side = (
        prefix_index.withColumn(
            "partition", F.explode(F.array("partition", F.col("partition") + 1))
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select("signature", "partition", "block", F.col("own").alias("shorter"))
    )
    longer_side = prefix_index.withColumn("block", F.pmod("own.holder.set", num_blocks))
    pairs = (
        shorter_side.join(longer_side, ["signature", "partition", "block"])
        .filter(F.col("shorter") < F.col("own"))
        .filter(F.col("shorter.size") / F.col("own.size") >= threshold)
        .select(
            F.col("shorter.holder").alias("left"), F.col("own.holder").alias("right")
        )
        .distinct()
    )
    for side in ("left", "right"):
        keyed_sets = signature_sets.select(F.struct("class_id", "set"), "fingerprint")
        pairs = join_skewed(pairs, keyed_sets.toDF(side, f"{side}_set"), [side])
    id_columns = ("left.class_id", "right.class_id")
    similarity = likeness(F.col("left_set"), F.col("right_set"), threshold)
    return pairs.select(
        F.least(*id_columns).alias("class_id"),
        F.greatest(*id_columns).alias("other_id"),
        with_pushdown_barrier(similarity).alias("likeness"),
    ).filter("likeness > 0")
