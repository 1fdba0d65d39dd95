"""Test operators that split large groups across tasks against simple reference implementations."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from launchboard.operators import catalog, ordering
from launchboard.operators.competition import release_competition
from launchboard.operators.components import MAX_EDGES_PER_BATCH, connected_components
from launchboard.plans import inputs
from launchboard.plans.cross_check import get_query_sql
from launchboard.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import AS_OF, values

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed toward key 0, with duplicate, negative and null values."""
    row_id = F.col("id")
    return spark.range(3000).select(
        "id",
        F.when(row_id % 2 == 0, 0).otherwise(row_id % 7).alias("key"),
        F.when(row_id % 11 != 0, (F.hash(row_id) % 900) / 4).alias("value"),
    )


def test_number_rows_matches_window_row_number(skewed):
    order_by = [F.desc_nulls_last("value"), "id"]
    window = Window.partitionBy("key")
    position = F.row_number().over(window.orderBy(*order_by))
    group_size = F.count("*").over(window)
    expected_df = skewed.withColumns({"position": position, "group_size": group_size})
    actual_df = ordering.number_rows(skewed, ["key"], order_by)
    columns = ("id", "position", "group_size")
    assert values(actual_df, *columns) == values(expected_df, *columns)


def test_with_previous_row_matches_window_lag(skewed):
    previous_row = F.lag(F.struct("value")).over(
        Window.partitionBy("key").orderBy("id")
    )
    actual_df = ordering.with_previous_row(skewed, ["key"], ["id"], ["value"])
    expected_df = skewed.withColumn("previous", previous_row)
    assert values(actual_df, "id", "previous") == values(expected_df, "id", "previous")


def test_exact_percentiles_match_builtin_percentile(skewed):
    fractions = {"least": 0.0, "median": 0.5, "p95": 0.95, "greatest": 1.0}
    histogram_df = skewed.groupBy("key", "value").count()
    actual_df = ordering.compute_exact_percentiles(
        histogram_df, ["key"], "value", fractions
    )
    expected_df = skewed.groupBy("key").agg(
        *(F.percentile("value", p) for p in fractions.values())
    )
    assert_same_rows(actual_df.collect(), expected_df.collect(), actual_df.columns)


@pytest.mark.parametrize("edges_at_once", [MAX_EDGES_PER_BATCH, 2])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, configure, edges_at_once
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once})
    node_ids = random.Random(5).sample(range(-(10**12), 10**12), 1000)
    chain = node_ids[:600]
    star = node_ids[600:990]
    cycle = node_ids[990:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    edge_table = pa.table(
        dict(zip(("one", "other"), zip(*edges, strict=True), strict=True))
    )
    expected = {
        node: min(component)
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    }
    actual_df = connected_components(spark.createDataFrame(edge_table), edges_at_once)
    assert values(actual_df, "node", "root") == sorted(expected.items())


@pytest.mark.parametrize("within_days", [0, 2, 40])
def test_release_competition_matches_pairwise_sql_for_any_window_size(
    spark, data_dir, within_days
):
    actual_df = release_competition(
        inputs.read_current_snapshot(spark, data_dir), within_days
    )
    pairwise_sql = get_query_sql("release_competition").replace(
        "<= 7 AND", f"<= {within_days} AND"
    )
    assert_matches_sql(actual_df, pairwise_sql, data_dir)


def test_paginate_is_consistent_for_small_and_large_max_pages(spark, sample_dir):
    segments_df = catalog.assign_segments(
        read_table(spark, sample_dir, "title_catalog"), AS_OF
    )
    columns = ("segment", "place", "page_number", "game_id")
    large_limit_df = catalog.paginate(segments_df, max_pages=500).filter(
        "page_number <= 3"
    )
    assert values(large_limit_df, *columns) == values(
        catalog.paginate(segments_df, max_pages=3), *columns
    )
