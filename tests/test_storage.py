"""Tests for table storage and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.operators import catalog, ledger
from launchboard.operators.groups import make_upsert
from launchboard.sources.tables import read_table
from launchboard.storage import files
from launchboard.storage.logged import MergeOnReadTable
from launchboard.storage.merging import HashBucketedTable
from launchboard.storage.scratch import get_shared_folder, staged
from tests.compare import assert_same_rows
from tests.rows import (
    list_parquet_files,
    date_at_offset,
    create_input_df,
    run,
    snapshots,
    title,
    values,
)

COUNTS_SCHEMA = schemas.struct_of(id=schemas.LONG, count=schemas.INT)


def create_counts_df(spark, ids: range, count: int):
    return spark.range(ids.start, ids.stop).withColumn("count", F.lit(count))


@pytest.fixture
def table(spark, tmp_path) -> HashBucketedTable:
    table = HashBucketedTable(
        spark, str(tmp_path), "counts", COUNTS_SCHEMA, "id", buckets=4
    )
    table.create(create_counts_df(spark, range(40), 0))
    return table


def test_merge_rewrites_only_affected_buckets(spark, table):
    files_before = list_parquet_files(table.path)
    table.merge(create_counts_df(spark, range(7, 8), 1), make_upsert("id"))
    assert (
        len({path.parent for path in files_before ^ list_parquet_files(table.path)})
        == 1
    )
    assert values(table.read(), "id", "count") == [
        (key, int(key == 7)) for key in range(40)
    ]


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path, table):
    reopened_table = HashBucketedTable(
        spark, str(tmp_path), "counts", COUNTS_SCHEMA, "id", buckets=7
    )
    assert reopened_table.buckets == table.buckets


def test_writes_one_file_per_bucket(spark, tmp_path):
    table = HashBucketedTable(
        spark, str(tmp_path), "counts", COUNTS_SCHEMA, "id", buckets=11
    )
    table.create(create_counts_df(spark, range(900), 0).repartition(5))
    table.merge(create_counts_df(spark, range(800, 1000), 1), make_upsert("id"))
    assert (len(list_parquet_files(table.path)), table.read().count()) == (11, 1000)


def test_create_does_not_overwrite_existing_table(spark, table):
    with pytest.raises(FileExistsError):
        table.create(create_counts_df(spark, range(1), 1))
    assert table.read().count() == 40


def test_merge_can_delete_all_rows_in_a_bucket(spark, table):
    deletes_df = create_counts_df(spark, range(1, 40), 0)
    table.merge(
        deletes_df,
        lambda stored_df, changes_df: stored_df.join(changes_df, "id", "anti"),
    )
    assert values(table.read(), "id") == [0]


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_interrupted_merge_recovers_without_data_loss(
    spark, tmp_path, table, monkeypatch, renames
):
    allowed_moves = [files.move] * renames
    with monkeypatch.context() as patcher, pytest.raises(IndexError):
        patcher.setattr(files, "move", lambda *paths: allowed_moves.pop()(*paths))
        table.merge(create_counts_df(spark, range(20), 1), make_upsert("id"))

    reopened_table = HashBucketedTable(
        spark, str(tmp_path), "counts", COUNTS_SCHEMA, "id"
    )
    expected_rows = [(key, int(key < 20)) for key in range(40)]
    assert values(reopened_table.read(), "id", "count") == expected_rows
    reopened_table.merge(create_counts_df(spark, range(1), 1), make_upsert("id"))
    assert values(spark.read.parquet(table.path), "id", "count") == expected_rows


def test_ledger_merge_rewrites_only_old_and_new_date_partitions(spark, warehouse):
    existing_runs = [
        run("idle", snapshot_date=date_at_offset(-9)),
        run("moved", snapshot_date=date_at_offset(-1)),
    ]
    warehouse.import_ledger(create_input_df(spark, "ingestion_runs", existing_runs))
    unaffected_files = list_parquet_files(
        f"{warehouse.ledger.path}/bucket={date_at_offset(-9)}"
    )
    event = run("moved", snapshot_date=date_at_offset(0), event_id=1)
    warehouse.ledger.merge(
        create_input_df(spark, "run_events", [event]), ledger.apply_events
    )
    assert values(warehouse.runs(), "snapshot_date") == [
        date_at_offset(-9),
        date_at_offset(0),
    ]
    assert len(unaffected_files & list_parquet_files(warehouse.ledger.path)) == 1


def test_latest_returns_max_snapshot_date_regardless_of_load_order(spark, warehouse):
    history = warehouse.history
    assert history.latest().isEmpty()
    history.replace_dates(
        snapshots(spark, title(1, on=date_at_offset(0)), title(2, on=date_at_offset(1)))
    )
    history.replace_dates(snapshots(spark, title(3, on=date_at_offset(-9))))
    assert values(history.latest(), "game_id") == [2]


def test_catalog_merge_is_order_independent_and_idempotent(
    spark, warehouse, awkward_dir
):
    updates_df = read_table(spark, awkward_dir, "title_updates")
    warehouse.import_catalog(read_table(spark, awkward_dir, "title_catalog"))
    single_batch_df = catalog.apply_updates(warehouse.catalog.read(), updates_df).drop(
        "action"
    )
    expected_rows = single_batch_df.collect()
    for predicate in ("update_id % 2 = 1", "update_id % 2 = 0"):
        warehouse.catalog.merge(updates_df.filter(predicate), catalog.apply_updates)
    merged_rows = warehouse.catalog.read().collect()
    assert_same_rows(
        [row[:-1] for row in merged_rows], expected_rows, single_batch_df.columns
    )

    warehouse.catalog.merge(updates_df, catalog.apply_updates)
    assert_same_rows(
        warehouse.catalog.read().collect(), merged_rows, schemas.STORED_CATALOG.names
    )


def test_event_log_replay_is_idempotent(spark, warehouse, awkward_dir):
    events_df = read_table(spark, awkward_dir, "run_events")
    warehouse.import_ledger(read_table(spark, awkward_dir, "ingestion_runs"))
    warehouse.ledger.merge(events_df, ledger.apply_events)
    rows_before_replay = warehouse.runs().collect()
    warehouse.ledger.merge(events_df, ledger.apply_events)
    assert_same_rows(
        warehouse.runs().collect(), rows_before_replay, schemas.INGESTION_RUNS.names
    )


def test_staged_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with staged(spark, spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.parent.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_failed_write_text_preserves_existing_content(spark, tmp_path):
    path = str(tmp_path / "note")
    for text in ("first", "second"):
        files.write_text(spark, path, text)
    with pytest.raises(UnicodeEncodeError):
        files.write_text(spark, path, "\ud800")
    assert files.read_text(spark, path) == "second"


def test_path_without_scheme_resolves_to_default_filesystem(
    spark, tmp_path, monkeypatch
):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    monkeypatch.setattr(
        files, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=str))
    )
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./work", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert (
            files.resolve_arrow_path(spark, "/work/pages")
            == "viewfs://cluster/work/pages"
        )
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_merge_on_read_table_returns_current_and_pre_batch_state(spark, tmp_path):
    schema = schemas.struct_of(COUNTS_SCHEMA, batch=schemas.LONG)
    table = MergeOnReadTable(
        HashBucketedTable(spark, str(tmp_path), "counts", schema, "id"), ["id"], 2
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.put(create_counts_df(spark, range(batch_id, 6), batch_id), batch_id)
    assert values(table.read(), "count") == [0, 1, 2, 3, 4, 4]
    assert values(table.read(before=4, among=spark.range(2, 5)), "count") == [2, 3, 3]
    assert files.list_names(spark, table.log_path) == ["4"]
