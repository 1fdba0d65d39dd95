"""Queries that run the operators with production settings on a data directory's full text tables.

Each query takes a Spark session and the directory, and returns one row per document or page.
Large results such as token ids are returned as digests, which is enough to compare two runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard.llm import (
    bpe,
    capture_index,
    exact_dedup,
    language_id,
    mixing,
    personal_data,
    secret_scan,
    simhash,
    warc,
)
from launchboard.llm.columns import format_spans
from launchboard.llm.inputs import read_table, resolve_tokenizer_path
from launchboard.storage.scratch import checkpointed, make_scratch_path

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"

# DuckDB equivalent of ``exact_duplicates`` that compares the texts directly instead of their hashes.
EXACT_DUPLICATES_SQL = """
    SELECT
        doc_id,
        max(doc_id) OVER same_text AS keep_id,
        count(*) OVER same_text AS group_size,
        doc_id = max(doc_id) OVER same_text AS kept,
        sha256(ifnull(text, '')) AS text_sha256
    FROM documents
    WINDOW same_text AS (PARTITION BY ifnull(text, ''))
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and locate each record in the merged index.

    The table has no capture timestamps, so captures of the same URL are ordered by id.
    """
    archive_dir = make_scratch_path(spark, "archives")
    warc.write_warc_files(read_table(spark, data_dir, "pages"), archive_dir)
    index = checkpointed(
        capture_index.build_index(warc.read_warc_files(spark, archive_dir))
    )
    return warc.resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "captured_at",
        F.col("position").alias("index_position"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix schedule that downweights oversized sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.build_mix_schedule(docs, mixing.compute_damped_weights(docs))


def train_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Train the language identification model on the corpus, excluding the 20% holdout set."""
    vocabulary = language_id.Vocabulary.from_rank_file(
        resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    return language_id.fit(docs.filter(~_is_held_out()), vocabulary)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The ``held_out`` rows can be used to measure accuracy.

    Documents with a null id are held out.
    """
    docs = read_table(spark, data_dir, "documents")
    flagged_docs = docs.withColumn("held_out", _is_held_out())
    return language_id.identify_languages(
        flagged_docs, train_language_model(docs), keep=["doc_id", "held_out"]
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document, and which of them appear to be live.

    Each document is treated as a repository, and its source as the owner.
    """
    docs = read_table(spark, data_dir, "documents")
    scan_results = secret_scan.find_secrets(docs, repository="doc_id", owner="source")
    rule_findings = F.filter(
        "findings", lambda finding: finding.kind != secret_scan.OPAQUE_TOKEN_RULE.kind
    )
    live_spans, example_spans = (
        _filter_spans(F.col("findings"), "verdict", verdict)
        for verdict in ("live", "example")
    )
    return scan_results.select(
        "doc_id",
        *(_count_spans(rule_findings, rule.kind) for rule in secret_scan.SECRET_RULES),
        F.sha2(format_spans(rule_findings), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
        format_spans(live_spans).alias("live_spans"),
        format_spans(example_spans).alias("example_spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_duplicate_groups(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer(resolve_tokenizer_path(TRAINING_TOKENIZER))
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, tokenizer, keep=["doc_id"], with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of those that match a strict pattern."""
    scan_results = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    base_spans = _filter_spans(F.col("spans"), "is_base", True)
    return scan_results.select(
        "doc_id",
        *(_count_spans(base_spans, kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _is_held_out() -> Column:
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % 5 == 0


def _filter_spans(spans: Column, field: str, value: object) -> Column:
    return F.filter(spans, lambda span: span[field] == value)


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(_filter_spans(spans, "kind", kind)).cast("long").alias(f"n_{kind}")
