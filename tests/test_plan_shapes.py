"""Test the physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.operators import pages
from launchboard.operators.groups import join_skewed
from launchboard.plans.registry import discover_queries
from launchboard.sinks.digest import build_digest_lines
from tests.rows import AS_OF

QUERIES = discover_queries()

# Queries with only narrow transformations, mapped to the number of JSON columns each parses.
NARROW_QUERIES = {
    "base_games": 1,
    "platform_bridge": 1,
    "genre_bridge": 1,
    "store_bridge": 1,
    "release_cohorts": 1,
    "platform_summary": 1,
    "genre_summary": 1,
    "platform_rank": 1,
    "calendar_display": 0,
    "window_slice": 0,
    "catalog_segments": 0,
}
JSON_COLUMN_COUNTS = NARROW_QUERIES | {
    "window_summary": 0,
    "headline_metrics": 0,
    "platform_mix": 1,
    "genre_mix": 1,
    "genre_leaders": 1,
    "shape_records": 1,
    "malformed_records": 1,
    "snapshot_key_conflicts": 1,
    "payload_key_drift": 1,
    "typed_cast_audit": 1,
    "slip_rate_by_platform": 1,
    "monthly_release_rollup": 1,
    "store_platform_coverage": 2,
    "platform_port_lag": 1,
    "daily_release_load": 1,
    "critic_user_agreement": 1,
    "tag_dimensions": 4,
    "approx_title_reach": 1,
    "approx_common_lineups": 2,
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, excluding subquery plans."""
    plan_lines, subquery_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        if subquery_depth is None or depth <= subquery_depth:
            subquery_depth = depth if line[depth:].startswith("Subquery") else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.fixture
def plan(spark, sample_dir, configure):
    configure(
        {
            "spark.sql.debug.maxToStringFields": 999,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_narrow_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", JSON_COLUMN_COUNTS)
def test_json_columns_are_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson(") == JSON_COLUMN_COUNTS[name]
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


@pytest.mark.parametrize("name", ["snapshot_diff", "release_date_moves"])
def test_history_queries_shuffle_by_game_id_once(plan, name):
    assert plan(name).count("Exchange hashpartitioning(game_id") == 1


@pytest.mark.parametrize(
    "name",
    ["highlight_tables", "genre_leaders", "top_title_movement", "catalog_segment_cap"],
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan(name))


def test_digest_scans_calendar_twice(spark, sample_dir):
    calendar_df = QUERIES["release_calendar"](spark, sample_dir)
    lines_df = build_digest_lines(
        calendar_df, spark.createDataFrame([], schemas.TOP_TITLES)
    )
    assert get_physical_plan(lines_df).count("FileScan") == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("catalog_segments")
    assert (
        "GreaterThanOrEqual(released,2023-03-05), LessThanOrEqual(released,2025-03-04)"
        in plan_text
    )
    assert "ReadSchema: struct<game_id:bigint,name:string,released:string>" in plan_text


def test_skewed_partition_is_split_when_joined_to_own_aggregate(
    spark, many_tasks, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(100_000, numPartitions=8).select("id", skewed_key)
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_long_page_chain_is_distributed_across_partitions(spark, many_tasks):
    chain_df = spark.range(1, 30_001).select(
        F.lit(AS_OF).alias("snapshot_date"),
        F.lit("run").alias("run_id"),
        F.lit("recent").alias("segment"),
        F.col("id").alias("page_number"),
        F.when(F.col("id") == 29_000, "last").otherwise("more").alias("outcome"),
    )
    filtered_df = pages.filter_to_stop_page(chain_df, pages.find_stop_pages(chain_df))
    partition_sizes = [
        count
        for _, count in filtered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 29_000
    assert max(partition_sizes) < 10_000
