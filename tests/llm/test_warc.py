"""Test the WARC write/read round trip and the sort order of the merged capture index."""

import base64
import gzip
import random
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from launchboard.llm import capture_index, queries, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    read_sample_rows,
    with_colliding_columns,
)


def create_pages_df(
    spark, bodies: list, ids: list | None = None, urls: list | None = None
):
    urls = urls or ["http://example.org/"] * len(bodies)
    return with_colliding_columns(
        create_documents_df(spark, bodies, ids, url=urls).toDF("page_id", "html", "url")
    )


def test_duplicate_payloads_become_revisits_of_first_response(
    spark, sample_dir, tmp_path
):
    # Synthetic edge cases: a payload that looks like a WARC record and a URL that looks like a header.
    bodies = [row["html"] for row in read_sample_rows(sample_dir, "pages")]
    bodies += [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ] * 2 + bodies[:3]
    edge_case_urls = [None, "", "http://é.example/a b\r\nWARC-Type: x"]
    urls = [edge_case_urls[i % 3] for i in range(len(bodies))]
    create_pages_df(spark, bodies, urls=urls).write.parquet(f"{tmp_path}/pages.parquet")
    rows = index_by_key(queries.archived_pages(spark, str(tmp_path)), "page_id")
    payloads = [(body or "").encode() for body in bodies]
    for page_id, payload in enumerate(payloads):
        first_page_id = payloads.index(payload)
        digest = base64.b32encode(sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        assert rows[page_id][:5] == (page_id, len(payload), digest, *type_and_ref)
    assert sorted(row.index_position for row in rows.values()) == list(
        range(len(bodies))
    )


def test_offsets_locate_records_and_orphan_files_are_ignored(spark, tmp_path):
    bodies = [f"<p>{i}</p>" * 50 for i in range(30)]
    warc.write_warc_files(
        create_pages_df(spark, bodies), str(tmp_path), file_bytes=1000
    )
    (tmp_path / "left-by-a-lost-executor.warc.gz").write_bytes(b"\x1f\x8b")
    rows = index_by_key(
        warc.read_warc_files(spark, str(tmp_path), with_payloads=True), "page_id"
    )
    assert [rows[page_id].payload.decode() for page_id in range(30)] == bodies
    assert len({row.file for row in rows.values()}) > 8
    for row in rows.values():
        record = gzip.decompress(
            (tmp_path / row.file).read_bytes()[row.offset :][: row.length]
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )

    truncated_file = tmp_path / rows[0].file
    truncated_file.write_bytes(truncated_file.read_bytes()[:-20])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_handles_small_payloads_null_ids_and_duplicate_rows(
    spark, many_tasks, tmp_path
):
    pages_df = create_pages_df(
        spark, ["long", "long", "long", "long", "abc", "abc"], [2, 2, 3, None, 4, 5]
    )
    warc.write_warc_files(pages_df, str(tmp_path), min_revisit_bytes=4)
    records_df = warc.resolve_revisits(warc.read_warc_files(spark, str(tmp_path)))
    result_df = records_df.orderBy("page_id").select(
        "page_id", "record_type", "refers_to", "payload_bytes"
    )
    assert result_df.collect() == [
        (None, "revisit", 2, 4),
        (2, "response", None, 4),
        (2, "response", None, 4),
        (3, "revisit", 2, 4),
        (4, "response", None, 3),
        (5, "response", None, 3),
    ]


def test_index_is_sorted_by_url_key_and_capture_time(spark, many_tasks, tmp_path):
    rng = random.Random(2)
    hosts = rng.choices(["busy"] * 10 + list("abcdefghij"), k=600)
    hours = [datetime(2024, 3, 10, hour, tzinfo=UTC) for hour in range(24)]
    capture_times = rng.choices([None, *hours], k=len(hosts))
    ids = range(-300, 300)
    urls = [f"https://www.{host}.example/" for host in hosts]
    pages_table = pa.table(
        {"page_id": list(ids), "url": urls, "html": hosts, "seen": capture_times}
    )
    warc.write_warc_files(
        spark.createDataFrame(pages_table), str(tmp_path), captured_at="seen"
    )
    records_df = with_colliding_columns(warc.read_warc_files(spark, str(tmp_path)))
    index_df = capture_index.build_index(records_df, run_length=25)
    warc_dates = [
        f"{time:%Y-%m-%dT%H:%M:%SZ}" if time else warc.UNKNOWN_TIME
        for time in capture_times
    ]
    expected = sorted(
        zip([f"example,{host})/" for host in hosts], warc_dates, ids, strict=True)
    )
    rows = (
        index_df.withColumn("task", F.spark_partition_id())
        .orderBy("position")
        .collect()
    )
    assert [(row.url_key, row.captured_at, row.page_id) for row in rows] == expected
    hot_key_rows = [row for row in rows if row.url_key == "example,busy)/"]
    assert len({row.task for row in hot_key_rows}) > 2
    summary = index_by_key(capture_index.summarize_captures(index_df), "url_key")[
        "example,busy)/"
    ]
    assert summary[1:] == (
        hot_key_rows[0].position,
        len(hot_key_rows),
        hot_key_rows[0].captured_at,
        hot_key_rows[-1].captured_at,
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(
        item for run in runs for item in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/A/b?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://m.example.org.:8080": "org,example,m:8080)/",
        "example.org?": "org,example)/",
        None: ")/",
    }
    result_df = create_documents_df(spark, list(expected_keys)).select(
        "text", capture_index.url_key(F.col("text"))
    )
    assert dict(result_df.collect()) == expected_keys


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
