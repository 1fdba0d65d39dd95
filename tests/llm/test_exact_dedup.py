"""Test that chunk-based deduplication groups documents if and only if their texts are identical."""

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from launchboard.llm import exact_dedup, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)

pytestmark = pytest.mark.usefixtures("only_spark_functions")


def test_sample_matches_full_text_comparison(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
        result_df = queries.exact_duplicates(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [
        generate_text(1, 9000),
        f"Put in front. {generate_text(1, 9000)}",
        *EDGE_CASE_TEXTS[1:],
    ]
    chunked_df = create_documents_df(spark, texts).withColumn(
        "chunks", exact_dedup.split_into_chunks(F.col("text"))
    )
    rows = index_by_key(chunked_df)
    assert all("".join(row.chunks) == row.text for row in rows.values())
    assert len(rows[0].chunks) > 20
    assert set(rows[0].chunks[1:]) <= set(rows[1].chunks)


@pytest.mark.parametrize("digest", [F.xxhash64, lambda chunk: F.length(chunk) % 2])
def test_groups_only_identical_texts_despite_hash_collisions(spark, many_tasks, digest):
    texts = [
        ".a.b",
        ".b.a",
        ".a.b",
        ".a.b.b",
        ".a.B",
        ".a.b ",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_colliding_columns(create_documents_df(spark, texts))
    rows = index_by_key(
        exact_dedup.find_duplicate_groups(docs, phrases_per_chunk=1, digest=digest)
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        group_ids = [
            other_id
            for other_id in range(len(texts))
            if (texts[other_id] or "") == text
        ]
        text_digest = sha256(text.encode()).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            group_ids[-1],
            len(group_ids),
            doc_id == group_ids[-1],
            text_digest,
        )


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark):
    texts = ["a", "a", "a", "b", "c", "c", "d"]
    ids = [1, 1, None, None, None, None, 1]
    docs = with_colliding_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = exact_dedup.drop_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    pairs = sorted((row.text, row.doc_id) for row in deduplicated_df.collect())
    assert pairs == [("a", 1), ("b", None), ("c", None), ("d", 1)]
    group_sizes = [
        row.group_size for row in exact_dedup.find_duplicate_groups(docs).collect()
    ]
    assert sorted(group_sizes) == [1, 1, 1, 2, 2]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_duplicate_groups(create_documents_df(spark, [])).isEmpty()
