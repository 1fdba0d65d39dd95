"""Test that data quality rules and audits detect violations injected into synthetic data."""

import json
from datetime import date, timedelta

import pyarrow as pa
import pytest

from launchboard.operators import profiling, quality
from launchboard.operators.rules import QUALITY_GATE_RULES, MODEL_RULES, SOURCE_RULES
from launchboard.plans.cross_check import get_query_sql
from launchboard.plans.quality import data_test_failures
from tests.compare import connect_duckdb
from tests.rows import create_input_df, snapshots, title, values

RULES = [
    *quality.define_rules(
        "child",
        not_null=["id"],
        unique=["id"],
        accepted_values={"kind": ["a"]},
        relationships={"id": "parent"},
        non_empty=True,
        key_nulls=["id", "kind"],
        unique_key=["id", "kind"],
    ),
    *quality.define_rules("nothing", non_empty=True),
]


@pytest.fixture
def relations(spark):
    ids = [1, 1, 1, 2, 9, 9, None, None]
    kinds = ["a", "a", "A", None, "", "A", "a", None]
    child_df = spark.createDataFrame(pa.table({"id": ids, "kind": kinds}))
    parent_df = spark.createDataFrame(pa.table({"id": [1, 2, 2, 3, None]}))
    return {"child": child_df, "parent": parent_df, "nothing": parent_df.limit(0)}


def test_counts_failures_and_affected_rows(relations):
    results_df = quality.evaluate_rules(RULES, relations)
    assert values(results_df, "relation", "rule", "failures", "rows_affected") == [
        ("child", "accepted_values", 2, 3),
        ("child", "key_nulls", 3, 3),
        ("child", "non_empty", 0, 0),
        ("child", "not_null", 2, 2),
        ("child", "relationships", 2, 2),
        ("child", "unique", 2, 5),
        ("child", "unique_key", 1, 2),
        ("nothing", "non_empty", 1, 0),
    ]


def test_reports_failing_values(relations):
    failures_df = quality.find_failing_values(RULES, relations)
    assert values(failures_df, "rule", "bad_value", "rows_affected") == [
        ("accepted_values", "", 1),
        ("accepted_values", "A", 2),
        ("key_nulls", None, 3),
        ("not_null", None, 2),
        ("relationships", "9", 2),
        ("unique", "1", 3),
        ("unique", "9", 2),
        ("unique_key", '{"id":1,"kind":"a"}', 2),
    ]


def test_rule_sets_have_expected_distinct_counts():
    assert [
        len(set(rules)) for rules in (SOURCE_RULES, MODEL_RULES, QUALITY_GATE_RULES)
    ] == [18, 59, 26]


def test_every_failed_data_test_reports_failing_values(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        results = [
            row
            for name in ("source_data_tests", "model_data_tests")
            for row in connection.sql(get_query_sql(name)).fetchall()
        ]
    reported_failures = values(
        data_test_failures(spark, data_dir), "relation", "rule", "column_name"
    )
    assert set(reported_failures) == {row[:3] for row in results if row[3] > 0}


def test_cast_audit_finds_all_invalid_platform_dates(spark):
    date_strings = [
        f"{year}-{month:02}-{day:02}"
        for year in ("0000", "2023", "2024")
        for month in range(14)
        for day in range(33)
    ]
    payloads = [
        json.dumps([{"released_at": date_string}]) for date_string in date_strings
    ]
    payloads += ['[{"released\\u005fat": "escaped"}]', '[{"released_at" :\n7}]']
    history_df = snapshots(
        spark, *(title(i, platforms_json=payload) for i, payload in enumerate(payloads))
    )
    valid_dates = {str(date(2023, 1, 1) + timedelta(days)) for days in range(731)}
    failed_casts_df = profiling.audit_failed_casts(
        history_df, create_input_df(spark, "title_catalog", [])
    )
    assert (
        set(values(failed_casts_df, "bad_value"))
        == {*date_strings, "escaped", "7"} - valid_dates
    )
