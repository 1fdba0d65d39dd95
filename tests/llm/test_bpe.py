"""Test that BPE token IDs and decoded texts match the ``tokenizers`` library."""

import json
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from launchboard.llm import bpe, queries
from launchboard.llm.inputs import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    read_sample_rows,
    with_colliding_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "\x1f",
    "\x85",
    "'s",
    "'",
    "a",
    "aaa",
    "!",
    "Σ",
    "́",
    "7",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    path = resolve_tokenizer_path(request.param)
    return bpe.BpeTokenizer(path), Tokenizer.from_file(path)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS + SPECIAL_TOKENS) | st.text(max_size=4)
        ).map("".join)
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encode_and_decode_handle_edge_case_rows(spark, tokenizers):
    tokenizer, reference = tokenizers
    texts = [*EDGE_CASE_TEXTS, "One"]
    docs = with_colliding_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (len(ids), pack_token_ids(ids))
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert reference.decoder is None or row.decoded == (row.text or "")
    assert bpe.encode(create_documents_df(spark, []), tokenizer).isEmpty()


def test_decode_skips_unknown_and_null_ids(spark, tokenizers):
    tokenizer, reference = tokenizers
    ids = [300, 4_000_000_000, 301]
    df = spark.range(2).withColumn(
        "token_ids", F.when(F.col("id") == 0, F.lit(pack_token_ids(ids)))
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == [
        reference.decode(ids),
        "",
    ]


def test_sample_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    actual = index_by_key(queries.document_tokens(spark, sample_dir))
    for row in read_sample_rows(sample_dir):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        digests = sha256(pack_token_ids(ids)).hexdigest(), sha256(decoded).hexdigest()
        assert actual[row["doc_id"]][1:] == (len(ids), *digests)


def test_rejects_out_of_order_merges(tmp_path):
    with open(resolve_tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="order of their ranks"):
        bpe.BpeTokenizer(str(tmp_path / "reversed.json"))
