"""Unit tests for column expressions. Malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions import dates, json_values, measures, tags, text
from launchboard.functions.display import format_value
from tests.rows import make_tag


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on ``value`` maps inputs to expected outputs."""

    def assert_expression_results(expression, cases: dict) -> None:
        df = spark.createDataFrame(pa.table({"value": list(cases)}))
        actual = (
            df.withColumn("genres_json", F.col("value")).select(expression).collect()
        )
        assert dict(zip(cases, (row[0] for row in actual), strict=True)) == cases

    return assert_expression_results


def test_parse_strict_date(check):
    rejected = [
        "2023-02-29",
        "2025",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01\n",
        "0000-01-01",
        "",
    ]
    check(
        text.parse_strict_date("value"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(rejected),
    )


def test_parse_strict_timestamp_ignores_session_time_zone(check):
    rejected = [
        "2024-03-10",
        "2024-03-10 02:30:00",
        "2024-03-10T24:00:00",
        "2024-03-10T02:30:00Z",
    ]
    accepted = {"2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(text.parse_strict_timestamp("value"), accepted | dict.fromkeys(rejected))


def test_parse_strict_integer(check):
    rejected = ["1.5", "1e3", " 7", "", "9" * 20]
    check(
        text.parse_strict_integer("value"),
        {"-7": -7, "5000000000": 5e9} | dict.fromkeys(rejected),
    )


def test_parse_strict_number(check):
    rejected = ["1,204", "NaN", "Infinity", "4.5f", "0x10", ""]
    check(
        text.parse_strict_number("value"),
        {"4.50": 4.5, "1e3": 1000} | dict.fromkeys(rejected),
    )


def test_split_comma_separated(check):
    cases = {"\tHack , Slash ,, ": ["Hack", "Slash"], " ": [], None: None}
    check(text.split_comma_separated("value"), cases)


def test_tag_names_are_distinct_untrimmed_and_sorted_by_code_point(check):
    cases = {
        '[{"name": "a"}, {"name": "Z"}, {"name": "a"}, {"name": " "}]': [" ", "Z", "a"],
        '[{"name": "\\ud83d\\ude00"}, {"name": "\\uffee"}]': ["￮", "😀"],
        '[7, null, {"name": ""}, {"more": {"name": "x"}}, {"name": "kept"}]': ["kept"],
        '[{"name": "first", "name": "last"}]': ["last"],
    }
    check(tags.GENRES.names(), cases)


def test_tag_names_are_empty_for_invalid_json_arrays(check):
    invalid_inputs = [
        None,
        "",
        '{"name": "x"}',
        '[{"name": "x"}',
        '[{"name": "x"}]]',
        "[{'name': 'x'}]",
    ]
    check(tags.GENRES.names(), {value: [] for value in invalid_inputs})


@pytest.mark.parametrize("tag_list", tags.TAG_LISTS, ids=lambda tag_list: tag_list.kind)
def test_tag_names_match_full_parse_for_valid_and_mutated_json(spark, tag_list):
    def make_element(name: str) -> dict:
        wrapper = {tag_list.kind: make_tag(name)} | dict.fromkeys(
            tag_list.details, "name"
        )
        return wrapper if tag_list.wrapped else make_tag(name)

    elements = [make_element(name) for name in ("name", "É, {x}: ]", "")]
    base_json = json.dumps(elements, ensure_ascii=False)
    json_strings = [
        json.dumps(elements),
        json.dumps(elements * 5000, ensure_ascii=False),
    ]
    for serialized in (base_json, base_json.replace(", ", ",").replace(": ", ":")):
        for position, char, num_deleted in product(
            range(len(serialized) + 1), ' "\\,]}0\n', (0, 1, 2)
        ):
            json_strings.append(
                serialized[:position] + char + serialized[position + num_deleted :]
            )

    df = spark.createDataFrame(pa.table({tag_list.column: json_strings}))
    actual = df.select(
        tag_list.names(), tag_list.tag_of(tag_list.elements())["name"]
    ).collect()
    for names, parsed_names in actual:
        assert names == sorted(set(filter(None, parsed_names or [])))


def test_canonical_json_sorts_keys_recursively(check):
    cases = {
        '[{"b": {"z": 1, "a": 2}, "a": "é"}, 1]': '[{"a":"é","b":{"a":2,"z":1}},1]'
    }
    expression = json_values.canonical_json(F.parse_json("value"), "[]")
    check(expression, cases | {"null": "[]", None: "[]"})


def test_snapshot_window_uses_days_not_calendar_years(check):
    cases = {date(2024, 3, 1): [date(2023, 3, 2), date(2025, 3, 1)]}
    check(F.array(*dates.snapshot_window("value").values()), cases)


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            schemas.DOUBLE,
            {2.0: "2", 1320.0: "1,320", 1234.5: "1234.5", 2.675: "2.67", 3.999: "4"},
        ),
        (
            schemas.DOUBLE,
            {-0.0: "0", 0.125: "0.12", 0.001: "0", float("nan"): "n/a", None: "n/a"},
        ),
        (schemas.LONG, {-1320: "-1,320", 0: "0", None: "n/a"}),
        (schemas.BOOLEAN, {True: "True", False: "False"}),
        (schemas.STRING, {"": "", " a ": " a ", None: "n/a"}),
        (schemas.TIMESTAMP, {datetime(2024, 3, 1): "2024-03-01"}),
        (
            schemas.TIMESTAMP,
            {datetime(2024, 3, 1, microsecond=5): "2024-03-01 00:00:00"},
        ),
    ],
)
def test_format_value(check, data_type, cases):
    check(format_value("value", data_type), cases)


def test_format_value_matches_python_float_rounding(check):
    rng = random.Random(3)
    numbers = [step / 1000 for step in range(5001)] + [
        rng.uniform(0, 900) for _ in range(2000)
    ]
    cases = {number: f"{round(number, 2):g}" for number in numbers}
    check(format_value("value", schemas.DOUBLE), cases)


def test_zero_null_and_nan_ratings_are_unrated(spark):
    ratings_df = spark.createDataFrame(
        pa.table({"rating": [0.0, 4.0, 5.0, None, float("nan")]})
    )
    aggregates = (measures.positive_mean("rating"), measures.positive_count("rating"))
    assert tuple(ratings_df.agg(*aggregates).first()) == (4.5, 2)
    assert tuple(ratings_df.filter("rating = 0").agg(*aggregates).first()) == (None, 0)
