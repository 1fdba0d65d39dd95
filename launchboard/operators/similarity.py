"""Find the rated releases most similar to each upcoming title, by Jaccard similarity of tags.

Nearly all titles share some tag, so joining on tags would approach a cross join. Instead, each tag
set is randomly permuted several times, and every prefix of a permutation becomes a blocking key
(MinHash as in Bawa, Condie and Ganesan, "LSH Forest", 2005). Similar sets share long prefixes.

Among the candidates with a given key, those with the fewest tags are the most similar to any title
that shares only that key's tags with them. Each key therefore keeps a shortlist of its smallest
candidates, and a title is scored exactly against the shortlists of its own keys. This pass is
linear in the total number of tags across distinct sets.

A larger set can miss every shortlist, so the first pass only establishes a similarity threshold.
Any candidate above it must contain one of the query set's rarest tags (prefix filtering). A second
pass searches those candidates in blocks: shared tag counts are vectorized over a whole block, and
only the block's top matches are materialized as rows.
"""

from collections.abc import Callable
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from launchboard.functions.dates import is_upcoming
from launchboard.functions.measures import positive_or_null
from launchboard.functions.tags import TAG_LISTS, qualified_names
from launchboard.operators.groups import top_n_per_group, join_skewed
from launchboard.storage.scratch import checkpointed

MATCHES_PER_TITLE = 5
NUM_PERMUTATIONS = 16

_CANDIDATES_PER_BLOCK = 65_536
_SETS_PER_BLOCK = 16_384
# A tag on at least 1 in N of a block's candidates is faster to count with a dense indicator vector.
_DENSE_TAG_RATIO = 64


def find_comparable_titles(
    snapshot: DataFrame, top_k: int = MATCHES_PER_TITLE, orders: int = NUM_PERMUTATIONS
) -> DataFrame:
    """Return the ``top_k`` most similar released, rated titles for each upcoming title.

    Similarities are exact, and a title gets fewer than ``top_k`` matches only if no other candidate
    shares a tag with it. No better match is missed: raising ``orders``, the number of MinHash
    permutations, only reduces the number of blocks to search.
    """
    is_candidate = ~is_upcoming() & F.isnotnull(positive_or_null("rating"))
    titles = checkpointed(
        snapshot.filter(is_upcoming() | is_candidate).select(
            "game_id",
            "rating",
            is_candidate.alias("is_candidate"),
            qualified_names(*TAG_LISTS).alias("tags"),
        )
    ).filter(F.size("tags") > 0)
    upcoming = titles.filter("NOT is_candidate")

    # Titles with identical tags score identically, so top_k candidates per tag set are enough.
    rated = top_n_per_group(
        titles.filter("is_candidate"), ["tags"], ["game_id"], top_k, "no"
    )
    upcoming_sets = upcoming.select("is_candidate", "tags").distinct()
    encoded = _encode_tag_sets(
        rated.drop("no").unionByName(upcoming_sets, allowMissingColumns=True)
    )
    query_sets = encoded.filter("NOT is_candidate").select(
        "set_id", "tags", "size", "codes"
    )
    candidates = (
        encoded.filter("is_candidate")
        .select("game_id", "rating", "tags", "size", "codes")
        .toDF("match_id", "match_rating", "tags", "match_size", "match_codes")
    )

    candidate_keys = _explode_blocking_keys(candidates, orders)
    shortlist_order = ["match_size", F.xxhash64("key", "match_id")]
    shortlists = top_n_per_group(candidate_keys, ["key"], shortlist_order, top_k, "no")
    # Hint a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    pairs = join_skewed(
        _explode_blocking_keys(query_sets, orders).hint("merge"), shortlists, ["key"]
    )
    initial_matches = checkpointed(
        _select_top_matches(
            _repartition_for_parallelism(_with_jaccard_similarity(pairs), "set_id"),
            top_k,
        )
    )
    # A set with fewer than top_k matches hit no full shortlist, so all its candidates are scored.
    thresholds = initial_matches.filter(F.col("place") == top_k).selectExpr(
        "set_id", "similarity AS bar"
    )
    better_matches = _find_matches_above_threshold(
        query_sets.drop("tags").join(thresholds, "set_id"),
        candidates.drop("tags"),
        top_k,
    )
    top_matches = _select_top_matches(
        initial_matches.drop("place").unionByName(better_matches), top_k
    )
    title_set_ids = join_skewed(upcoming, query_sets, ["tags"]).select(
        "set_id", "game_id"
    )
    return join_skewed(title_set_ids, top_matches, ["set_id"]).drop("set_id")


def _encode_tag_sets(tag_sets: DataFrame) -> DataFrame:
    """Add ``set_id``, ``size`` and ``codes``, the integer-encoded tags by descending frequency."""
    unique_id = F.monotonically_increasing_id()
    tag_sets = checkpointed(tag_sets.withColumn("set_id", unique_id))
    tags = tag_sets.select("set_id", F.explode("tags").alias("tag"))
    vocabulary = checkpointed(tags.groupBy("tag").count().withColumn("code", unique_id))
    codes_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "code")), asc=False
    )["code"]
    codes = (
        join_skewed(tags, vocabulary, ["tag"])
        .groupBy("set_id")
        .agg(F.count("*").cast("int").alias("size"), codes_by_frequency.alias("codes"))
    )
    return checkpointed(tag_sets.join(codes, "set_id"))


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to an explicit count so AQE does not coalesce small, compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _with_jaccard_similarity(pairs: DataFrame) -> DataFrame:
    overlap = F.size(F.array_intersect("codes", "match_codes"))
    return pairs.withColumn(
        "similarity", overlap / (F.col("size") + F.col("match_size") - overlap)
    )


def _select_top_matches(scored_pairs: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` distinct matches of each tag set, with their rank in ``place``."""
    rank_window = Window.partitionBy("set_id").orderBy(F.desc("similarity"), "match_id")
    return (
        scored_pairs.withColumn("place", F.dense_rank().over(rank_window))
        .filter(F.col("place") <= top_k)
        .select("set_id", "place", "match_id", "similarity", "match_rating")
        .distinct()
    )


def _find_matches_above_threshold(
    query_sets: DataFrame, candidates: DataFrame, top_k: int
) -> DataFrame:
    """Return each tag set's ``top_k`` matches per block that exceed its threshold, ``bar``."""
    # Prefix filter: if a tag is the rarest one two sets share, they share none after it in codes,
    # so its position gives an upper bound on their similarity.
    query_tags = checkpointed(
        query_sets.select("*", F.posexplode("codes").alias("commoner", "code"))
        .filter((F.col("commoner") + 1) / F.col("size") > F.col("bar"))
        .drop("commoner")
    )
    candidate_tags = candidates.distinct().withColumn("code", F.explode("match_codes"))

    def count_blocks(df: DataFrame, block_size: int, block_col: str) -> DataFrame:
        return df.groupBy("code").agg(
            F.ceil(F.count("*") / block_size).alias(f"{block_col}s")
        )

    block_counts = checkpointed(
        count_blocks(query_tags, _SETS_PER_BLOCK, "block").join(
            count_blocks(candidate_tags, _CANDIDATES_PER_BLOCK, "match_block"), "code"
        )
    )

    def group_by_block_pair(
        df: DataFrame, id_col: str, block_col: str, other_block_col: str
    ) -> GroupedData:
        """Hash each row to one block on its side and replicate it to every block on the other."""
        group_keys = ("code", "block", "match_block")
        replicated = (
            join_skewed(df, block_counts, ["code"])
            .withColumn(block_col, F.pmod(F.xxhash64(id_col), F.col(f"{block_col}s")))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)),
            )
            .drop("blocks", "match_blocks")
        )
        return _repartition_for_parallelism(replicated, *group_keys).groupBy(
            *group_keys
        )

    def search_block_pair(query_block: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(query_block, block, top_k)

    return (
        group_by_block_pair(query_tags, "set_id", "block", "match_block")
        .cogroup(
            group_by_block_pair(candidate_tags, "match_id", "match_block", "block")
        )
        .applyInArrow(
            search_block_pair,
            "match_id long, match_rating double, set_id long, similarity double",
        )
    )


def _search_block(query_sets: pa.Table, block: pa.Table, top_k: int) -> pa.Table:
    """Return each set's ``top_k`` matches above its threshold, breaking ties by lowest id."""
    query_sets = query_sets.sort_by([("size", "ascending"), ("bar", "ascending")])
    block = block.sort_by("match_id", null_placement="at_start")
    match_sizes = block["match_size"].to_numpy()
    count_dtype = np.min_scalar_type(match_sizes.max(initial=0))
    count_shared_tags = _make_shared_tag_counter(
        block["match_codes"].combine_chunks(), count_dtype
    )

    set_ids, match_indices, similarities = [], [], []
    rows = query_sets.select(["set_id", "size", "bar", "codes"]).to_pylist()
    for (size, threshold), group in groupby(
        rows, lambda row: (row["size"], row["bar"])
    ):
        overlap_cutoff = np.minimum(
            (size + match_sizes) * threshold / (1 + threshold), match_sizes
        ).astype(count_dtype)
        for row in group:
            overlap = count_shared_tags(row["codes"])
            if len(hits := np.flatnonzero(overlap > overlap_cutoff)):
                similarity = overlap[hits] / (size + match_sizes[hits] - overlap[hits])
                top_indices = np.argsort(-similarity, kind="stable")[:top_k]
                top_indices = top_indices[similarity[top_indices] > threshold]
                set_ids += [row["set_id"]] * len(top_indices)
                match_indices += hits[top_indices].tolist()
                similarities += similarity[top_indices].tolist()
    return (
        block.select(["match_id", "match_rating"])
        .take(pa.array(match_indices, pa.int64()))
        .append_column("set_id", pa.array(set_ids, pa.int64()))
        .append_column("similarity", pa.array(similarities, pa.float64()))
    )


def _make_shared_tag_counter(
    code_lists: pa.Array, count_dtype: np.dtype
) -> Callable[[list[int]], np.ndarray]:
    """Return a function that counts how many of the given codes each of ``code_lists`` contains."""
    codes = pc.list_flatten(code_lists).to_numpy()
    row_indices = pc.list_parent_indices(code_lists).to_numpy()[np.argsort(codes)]
    unique_codes, counts = np.unique(codes, return_counts=True)
    inverted_index = dict(
        zip(
            unique_codes.tolist(),
            np.split(row_indices, counts.cumsum())[:-1],
            strict=True,
        )
    )
    dense_indicators = {
        code: np.bincount(inverted_index[code], minlength=len(code_lists)).astype(
            count_dtype
        )
        for code in unique_codes[counts * _DENSE_TAG_RATIO >= len(code_lists)].tolist()
    }

    def count_shared_tags(query_codes: list[int]) -> np.ndarray:
        overlap = np.zeros(len(code_lists), count_dtype)
        for code in query_codes:
            if code in dense_indicators:
                overlap += dense_indicators[code]
            elif code in inverted_index:
                overlap[inverted_index[code]] += 1
        return overlap

    return count_shared_tags


def _explode_blocking_keys(tag_sets: DataFrame, orders: int) -> DataFrame:
    """Return one row per set and blocking ``key``: a hash of a permutation prefix or single tag."""

    def prepend_prefix_hash(acc: Column, tag: Column) -> Column:
        return F.array_prepend(acc, F.coalesce(F.get(acc, 0).bitwiseXOR(tag), tag))

    def hash_prefixes(seed: Column) -> Column:
        permuted = F.sort_array(
            F.transform(
                "hashes", lambda tag: F.struct(F.xxhash64(tag, seed), tag.alias("tag"))
            )
        )
        return F.aggregate(
            permuted["tag"], F.array().cast("array<long>"), prepend_prefix_hash
        )

    prefix_keys = F.flatten(
        F.transform(F.sequence(F.lit(1), F.lit(orders)), hash_prefixes)
    )
    hashed = tag_sets.withColumn(
        "hashes", F.transform("tags", lambda tag: F.xxhash64(tag))
    )
    return (
        _repartition_for_parallelism(hashed.drop("tags"), "hashes")
        .withColumn("key", F.explode(F.array_union("hashes", prefix_keys)))
        .drop("hashes")
    )
