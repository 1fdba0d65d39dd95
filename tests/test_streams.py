"""Tests that streaming output matches batch output regardless of arrival order, batching or restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from launchboard.cli import STREAMS
from launchboard.plans.cross_check import get_query_sql
from launchboard.sources.tables import read_table, stream_table
from launchboard.storage.scratch import checkpointed
from launchboard.storage.warehouse import Warehouse
from launchboard.streaming.snapshots import SnapshotIngestStream
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, connect_duckdb
from tests.rows import (
    NOON,
    create_arrow_table,
    list_parquet_files,
    date_at_offset,
    make_api_page,
    result,
    title,
    values,
)


@pytest.fixture
def land(spark, warehouse, tmp_path):
    """Return a helper that adds a Parquet file to a job's input and returns a new job and its stream."""

    def add_input_file(job_cls, rows: list[dict]):
        input_dir = tmp_path / f"{job_cls.input_table}.parquet"
        input_dir.mkdir(exist_ok=True)
        file = input_dir / f"part-{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(job_cls.input_table, rows), file)
        job = job_cls(Warehouse(spark, warehouse.root))
        return job, stream_table(
            spark, str(tmp_path), job.input_table, files_per_batch=1
        )

    return add_input_file


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, warehouse, awkward_dir, land, monkeypatch, name
):
    job_cls = STREAMS[name]
    monkeypatch.setattr(job_cls, "fold_every", 1)
    rows = generate_edge_case_tables()[job_cls.input_table]
    random.Random(name).shuffle(rows)
    warehouse.import_ledger(read_table(spark, awkward_dir, "ingestion_runs"))

    job, stream_df = land(job_cls, rows[10::2])
    job.catch_up(stream_df)

    class CrashesBeforeCommit(job_cls):
        def store(self, changes, batch_id):
            super().store(changes, batch_id)
            raise OSError("stopped")

    job, stream_df = land(CrashesBeforeCommit, rows[11::2])
    with pytest.raises(StreamingQueryException, match="OSError: stopped"):
        job.catch_up(stream_df)

    job, stream_df = land(job_cls, rows[:14])
    sql = get_query_sql(f"stream_{name}")
    with connect_duckdb(awkward_dir) as connection:
        columns = connection.sql(sql).columns
    assert_matches_sql(job.catch_up(stream_df).select(*columns), sql, awkward_dir)


def test_late_pages_can_complete_then_invalidate_a_run(land):
    def ingest_and_get_game_ids(*pages: dict) -> list[int]:
        job, stream_df = land(SnapshotIngestStream, list(pages))
        return values(job.catch_up(stream_df), "game_id")

    assert ingest_and_get_game_ids(
        make_api_page("a", 1, [result(1)], more=True),
        make_api_page("a", 3, [result(3)]),
    ) == [1]
    assert ingest_and_get_game_ids(make_api_page("a", 2, [result(2)], more=True)) == [
        1,
        2,
        3,
    ]
    assert ingest_and_get_game_ids(make_api_page("b", 1, [result(3)])) == []


def test_batch_rewrites_only_superseded_pages(land):
    job, stream_df = land(SnapshotIngestStream, [make_api_page("a", 1, [result(1)])])
    job.catch_up(stream_df)
    initial_files = list_parquet_files(job.folder)
    land(SnapshotIngestStream, [make_api_page("b", 1, [result(2)], attempt=2)])
    job, stream_df = land(
        SnapshotIngestStream,
        [make_api_page("b", 1, [result(3)]), make_api_page("a", 1, [result(1)])],
    )
    assert values(job.catch_up(stream_df), "game_id") == [1, 3]
    assert initial_files < list_parquet_files(job.folder)


def test_includes_legacy_pages_without_reading_no_column(land):
    job, stream_df = land(
        SnapshotIngestStream, [make_api_page("a", 1, [result(1)], more=True)]
    )
    legacy_fields = [
        field for field in job.candidates.schema if field.name != "reading_no"
    ]
    job.catch_up(stream_df)
    stored_df = checkpointed(job.candidates.read())
    job.candidates.schema = StructType(legacy_fields)
    job.candidates.replace_slices(stored_df)
    job, stream_df = land(SnapshotIngestStream, [make_api_page("a", 2, [result(2)])])
    assert values(job.catch_up(stream_df), "game_id") == [1, 2]


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "api_pages")


def edit(number: int) -> dict:
    """Build a title update row. Updates are an hour apart, and even-numbered ones share a game_id."""
    updated_at = NOON + timedelta(hours=number)
    time_fields = {
        "updated": updated_at,
        "received_at": updated_at,
        "released": str(date_at_offset(number)),
    }
    return {
        "update_id": number,
        "game_id": number % 2 * number,
        "added": number,
    } | time_fields


ROW_BUILDERS = {
    "calendar_refresh": title,
    "snapshot_ingest": lambda number: make_api_page(
        f"run-{number}", 1, [result(number)]
    ),
    "release_date_changes": edit,
    "trending_titles": edit,
}


@pytest.mark.parametrize("name", ROW_BUILDERS)
def test_small_late_batch_appends_few_rows_without_rewriting_files(land, name):
    def list_state_files() -> set:
        return {
            file
            for file in list_parquet_files(job.folder)
            if "/charts" not in str(file)
        }

    rows = list(map(ROW_BUILDERS[name], range(2000)))
    job, stream_df = land(STREAMS[name], rows[:700] + rows[704:])
    job.catch_up(stream_df)
    files_before = list_state_files()
    job, stream_df = land(STREAMS[name], rows[698:704])
    job.catch_up(stream_df)
    assert files_before < list_state_files()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_state_files() - files_before
        )
        <= 16
    )
