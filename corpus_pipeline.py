"""Pipeline that turns raw documents into an ordered stream of training tokens.

Each stage consumes the previous stage's output. Results are materialized as Parquet on shared
storage and read back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from launchboard.llm import bpe, exact_dedup, language_id, mixing, simhash
from launchboard.llm.inputs import read_table, resolve_tokenizer_path
from launchboard.llm.queries import TRAINING_TOKENIZER, train_language_model
from launchboard.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with probability above 0.5."""
    return language_id.filter_by_language(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the smallest id in each connected component."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by target weight, dropping documents beyond each source's quota."""
    return mixing.mix(docs, mixing.compute_damped_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and decoded text, and add its position in the mix."""
    tokenizer = bpe.BpeTokenizer(resolve_tokenizer_path(TRAINING_TOKENIZER))
    docs = mixing.with_positions(docs)
    return bpe.encode(
        docs, tokenizer, keep=docs.drop("text").columns, with_decoded=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
