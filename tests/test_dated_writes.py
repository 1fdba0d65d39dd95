"""Tests that date-partitioned snapshot writes do not buffer a task's rows in memory."""

import pytest

from launchboard.plans.registry import discover_queries
from tests.compare import assert_same_rows
from tests.rows import (
    date_at_offset,
    make_api_page,
    result,
    snapshots,
    title,
    write_input_tables,
)
from tests.tasks import recorded_tasks

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
JOBS = [
    "catch_up_run",
    "daily_release_run",
    "scheduled_run_restart",
    "warehouse_data_tests",
]


@pytest.fixture(autouse=True)
def untouched_session(spark):
    spark.conf.unset(MAX_WRITERS_CONF_KEY)
    yield
    spark.conf.unset(MAX_WRITERS_CONF_KEY)


def make_snapshot_history(num_days: int) -> list[dict]:
    return [
        title(game_id, on=date_at_offset(-1 - game_id % num_days))
        for game_id in range(1200)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_copy_history_without_buffering_rows(spark, tmp_path, name):
    landed_pages = [make_api_page("run", 1, [result(1)])]
    input_dir = write_input_tables(
        tmp_path, game_snapshots=make_snapshot_history(5), api_pages=landed_pages
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        assert discover_queries()[name](spark, input_dir).collect()
    assert [task.peak_memory for task in tasks if task.rows_written == 1200] == [0]


def test_history_with_many_dates_is_written_by_multiple_tasks(
    spark, warehouse, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    snapshots_df = snapshots(spark, *make_snapshot_history(60)).coalesce(1)
    with recorded_tasks(spark, tmp_path) as tasks:
        warehouse.import_history(snapshots_df)
    assert max(task.rows_written for task in tasks) < 400
    assert_same_rows(
        warehouse.history.read().collect(), snapshots_df.collect(), snapshots_df.columns
    )


def test_import_history_preserves_caller_max_writers_setting(spark, warehouse):
    spark.conf.set(MAX_WRITERS_CONF_KEY, 0)
    warehouse.import_history(snapshots(spark, *make_snapshot_history(5)))
    assert spark.conf.get(MAX_WRITERS_CONF_KEY) == "0"
    assert warehouse.history.read().count() == 1200


def test_replace_dates_does_not_buffer_rows(spark, warehouse, tmp_path):
    snapshots_df = snapshots(spark, *make_snapshot_history(2)).coalesce(1)
    with recorded_tasks(spark, tmp_path) as tasks:
        warehouse.history.replace_dates(snapshots_df)
    assert [task.peak_memory for task in tasks if task.rows_written] == [0]
    assert_same_rows(
        warehouse.history.read().collect(), snapshots_df.collect(), snapshots_df.columns
    )
