"""Suggest a genre for titles that have none, based on their name, platforms and stores.

The model is naive Bayes, stored as a table with one weight per co-occurring token and genre. The
most frequent tokens appear in most titles and with nearly every genre, so a bounded number of
their weights is broadcast. All other weights are joined to the titles, so the model scales to
high-cardinality tokens and genres. Each title's scores are summed locally and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchboard.functions.tags import GENRES, PLATFORMS, STORES, qualified_names
from launchboard.learning import features
from launchboard.operators.groups import join_skewed
from launchboard.storage.scratch import checkpointed

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Pseudo-count that smooths each token's genre distribution towards the overall distribution.
_PRIOR_EXAMPLES = 10

_MAX_BROADCAST_TOKENS = 4096
_SHARED_WEIGHTS = 1_000_000
_MAX_SCORES_PER_BATCH = 1_000_000


def suggest_genres(snapshot_df: DataFrame) -> DataFrame:
    """Predict each title's most likely genre and flag whether it is one of its actual genres.

    Ties are broken by genre name.
    """
    # Uppercasing first also case-folds letters that expand to two, such as sharp s (U+00DF).
    casefolded_name = F.lower(F.upper(F.coalesce("name", F.lit(""))))
    words = F.regexp_extract_all(casefolded_name, F.lit(_WORD_PATTERN), 0)
    tokens = F.concat(F.array_distinct(words), qualified_names(PLATFORMS, STORES))
    titles_df = checkpointed(
        features.repartition_evenly(snapshot_df).select(
            "game_id", GENRES.names().alias("genres"), tokens.alias("tokens")
        )
    ).withColumn("split", features.assign_split(F.size("genres") > 0))

    is_actual_genre = F.coalesce(
        F.array_contains("genres", F.col("suggested_genre")), F.lit(False)
    )
    is_hit = F.when(F.size("genres") > 0, is_actual_genre)
    return titles_df.join(_predict_top_genres(titles_df), "game_id").select(
        "game_id", "split", "suggested_genre", is_hit.alias("is_hit")
    )


def _predict_top_genres(titles_df: DataFrame) -> DataFrame:
    # A title contributes one training example per genre.
    examples_df = features.filter_training_rows(titles_df).select(
        "tokens", F.explode("genres").alias("genre")
    )
    genre_sizes_df = examples_df.groupBy("genre").agg(F.count("*").alias("size"))
    total_examples, max_genre_size, top_genre = genre_sizes_df.agg(
        F.sum("size"), F.max("size"), _argmax_genre("size")
    ).first()
    pseudo_count = _PRIOR_EXAMPLES * F.col("size") / F.lit(total_examples)
    counts_df = (
        examples_df.withColumn("token", F.explode("tokens"))
        .groupBy("token", "genre")
        .count()
    )
    term = _term_struct(
        F.col("genre"), F.col("size"), F.log1p(F.col("count") / pseudo_count)
    )
    weights_df = checkpointed(
        join_skewed(counts_df, genre_sizes_df, ["genre"]).select("token", "count", term)
    )

    frequent_tokens_df = F.broadcast(
        checkpointed(_select_most_frequent_tokens(weights_df))
    )
    broadcast_weights = titles_df.sparkSession.sparkContext.broadcast(
        _group_terms_by_token(
            weights_df.join(frequent_tokens_df, "token", "left_semi")
        ).toArrow()
    )
    tokens_df = titles_df.select("game_id", F.explode("tokens").alias("token"))
    joined_terms_df = join_skewed(
        tokens_df.join(frequent_tokens_df, "token", "left_anti"),
        _group_terms_by_token(weights_df),
        ["token"],
    ).drop("token")
    # Genres with no matching token score only their prior, so only the most frequent one can win.
    fallback_term = _term_struct(
        F.lit(top_genre).cast("string"), F.lit(max_genre_size or 1), F.lit(0)
    )
    scoring_input_df = (
        titles_df.select("game_id", "tokens", F.array(fallback_term).alias("terms"))
        .unionByName(joined_terms_df, allowMissingColumns=True)
        .repartition("game_id")
        .groupBy("game_id")
        .agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("tokens", "terms")
            )
        )
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_genre_batches(batch, broadcast_weights.value)

    return scoring_input_df.mapInArrow(
        predict_partition, "game_id long, suggested_genre string"
    )


def _term_struct(genre: Column, size: Column, weight: Column) -> Column:
    """Build a struct of a ``genre``, its log ``prior`` and a token ``weight``, in fixed point."""
    fields = {
        "genre": genre,
        "prior": _to_fixed_point(F.log(size)),
        "weight": _to_fixed_point(weight),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "term"
    )


def _group_terms_by_token(weights_df: DataFrame) -> DataFrame:
    return (
        weights_df.repartition("token")
        .groupBy("token")
        .agg(F.collect_list("term").alias("terms"))
    )


def _select_most_frequent_tokens(weights_df: DataFrame) -> DataFrame:
    """Select the most frequent tokens that fit the broadcast limits on tokens and weights."""
    frequency_order = [F.desc("uses"), "token"]
    return (
        weights_df.groupBy("token")
        .agg(F.sum("count").alias("uses"), F.count("*").alias("weights"))
        .orderBy(*frequency_order)
        .limit(_MAX_BROADCAST_TOKENS)
        .withColumn("weights", F.sum("weights").over(Window.orderBy(*frequency_order)))
        .filter(F.col("weights") <= _SHARED_WEIGHTS)
        .select("token")
    )


def _score_genre_batches(
    batch: pa.RecordBatch, broadcast_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each title's top genre, using its joined ``terms`` and its tokens' broadcast terms."""
    joined_terms = pc.list_flatten(batch["terms"])
    broadcast_term_lists = broadcast_table["terms"].combine_chunks()
    broadcast_terms = pc.list_flatten(broadcast_term_lists)
    term_genres = pa.concat_arrays(
        [joined_terms.field("genre"), broadcast_terms.field("genre")]
    )
    genres = term_genres.unique().sort()
    genre_indices = pc.index_in(term_genres, genres).to_numpy()
    weight, prior = (
        np.concatenate([joined_terms.field(name), broadcast_terms.field(name)])
        for name in ("weight", "prior")
    )
    # Map each broadcast token to the indices of its terms in the arrays above.
    broadcast_indices = np.arange(len(joined_terms), len(term_genres))
    indices_by_token = pa.ListArray.from_arrays(
        broadcast_term_lists.offsets, broadcast_indices
    )
    chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(genres))
    joined_offset = 0

    for start in range(0, len(batch), chunk_size):
        chunk = batch.slice(start, chunk_size)
        joined_rows = pc.list_parent_indices(chunk["terms"]).to_numpy()
        matches = indices_by_token.take(
            pc.index_in(pc.list_flatten(chunk["tokens"]), broadcast_table["token"])
        )
        matched_rows = pc.list_parent_indices(chunk["tokens"]).take(
            pc.list_parent_indices(matches)
        )
        term_indices = np.concatenate(
            [joined_offset + np.arange(len(joined_rows)), pc.list_flatten(matches)]
        )
        score_indices = (
            np.concatenate([joined_rows, matched_rows]) * len(genres)
            + genre_indices[term_indices]
        )
        joined_offset += len(joined_rows)

        scores = np.full(len(chunk) * len(genres), -1)
        scores[score_indices] = prior[term_indices]
        np.add.at(scores, score_indices, weight[term_indices])
        top_genres = genres.take(scores.reshape(len(chunk), -1).argmax(axis=1))
        yield pa.record_batch(
            {"game_id": chunk["game_id"], "suggested_genre": top_genres}
        )


def _argmax_genre(metric_col: str) -> Column:
    return F.min(F.struct(-F.col(metric_col), "genre"))["genre"]


def _to_fixed_point(weight: Column) -> Column:
    """Convert a weight to a fixed-point integer so that sums are order-independent."""
    return (weight * 10**features.ROUNDING_DECIMALS).cast("long")
