"""Test the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from launchboard.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    with_colliding_columns,
)


def test_each_stage_drops_only_expected_rows(spark):
    clean_texts = [generate_text(seed, 1500) for seed in range(1, 45)]
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} again",
        *EDGE_CASE_TEXTS[:4],
    ]
    sources = ["large"] * 36 + ["a", "b", "c", None] * 2 + ["large"] * 6
    docs = with_colliding_columns(
        create_documents_df(spark, texts, lang=["xx"] * len(texts), source=sources)
    )
    docs, ids_by_stage = docs.union(docs.filter("doc_id = 5")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, ""), name)
        assert result_df.dtypes == docs.dtypes and result_df.exceptAll(docs).isEmpty()
        docs = result_df
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage[0] == sorted([*range(46), 5])
    assert ids_by_stage[1] == list(range(1, 46))
    assert ids_by_stage[2] == list(range(1, 45))

    encoded = index_by_key(corpus_pipeline.STAGES[-1][1](spark, docs, ""))
    assert sorted(encoded) == ids_by_stage[3]
    source_counts = Counter(row.source for row in encoded.values())
    # The large source has weight 18 and gets three more slots before a small source is due again.
    assert source_counts == {"large": 21, "a": 2, "b": 2, "c": 2, None: 2}
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in encoded.values())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, [], lang=[], source=[]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
