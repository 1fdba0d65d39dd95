"""Tests that loading landed API pages does not buffer a task's results in memory."""

from pathlib import Path

from pyspark.sql import functions as F

from launchboard.jobs import ingest
from launchboard.storage.warehouse import Warehouse
from tests.rows import make_api_page, create_api_pages_df, result, values
from tests.tasks import recorded_tasks

PAGES, PER_PAGE, LONG_NAME = 100, 20, 40_000
TITLE_COUNT = PAGES * PER_PAGE


def measure_load_memory(spark, work_dir: Path, name_length: int) -> int:
    """Load one page chain with the given title name length and return summed peak task memory."""
    titles = [result(game_id, name="@") for game_id in range(TITLE_COUNT)]
    page_chain = [
        make_api_page("run", i + 1, titles[i::PAGES], more=i + 1 < PAGES)
        for i in range(PAGES)
    ]
    body = F.replace("body", F.lit("@"), F.lit("x" * name_length))
    pages_df = (
        create_api_pages_df(spark, *page_chain).repartition(1).withColumn("body", body)
    )
    work_dir.mkdir()
    history = Warehouse(spark, str(work_dir)).history
    with recorded_tasks(spark, work_dir) as tasks:
        ingest.load_pages(history, pages_df)
    loaded_df = history.read().withColumn("length", F.length("name"))
    assert values(loaded_df, "game_id", "length") == [
        (game_id, name_length) for game_id in range(TITLE_COUNT)
    ]
    return sum(task.peak_memory for task in tasks)


def measure_name_memory_ratio(spark, work_dir: Path) -> float:
    short_name_memory = measure_load_memory(spark, work_dir / "short", 1)
    long_name_memory = measure_load_memory(spark, work_dir / "long", LONG_NAME)
    return (long_name_memory - short_name_memory) / (TITLE_COUNT * LONG_NAME)


def test_attempt_selection_does_not_buffer_results(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    assert measure_name_memory_ratio(spark, tmp_path) < 0.1


def test_accepted_results_are_written_without_buffering(
    spark, tmp_path, configure, many_tasks
):
    configure({"spark.sql.shuffle.partitions": 1})
    assert measure_name_memory_ratio(spark, tmp_path) < 0.1


def test_deduplicates_pages_and_retries_across_partitions(spark, warehouse, many_tasks):
    first_page = make_api_page("run", 1, [result(1), result(2)], more=True, attempt=2)
    last_page = make_api_page("run", 2, [result(3)])
    # The truncated body and the unparseable id are synthetic.
    truncated_page = make_api_page("run", 1, [], body='{"results": [')
    redundant_retry = make_api_page("run", 1, [result(3), result("none")], attempt=3)
    pages_df = create_api_pages_df(
        spark, truncated_page, *[first_page, last_page, redundant_retry] * 3
    ).repartition(5)
    run_status_df = ingest.load_pages(warehouse.history, pages_df)
    assert values(run_status_df, "status", "pages_fetched", "rows_loaded") == [
        ("succeeded", 2, 3)
    ]
    assert values(warehouse.history.read(), "game_id", "page_number") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
