"""Test that mixing is earliest-deadline-first and keeps each source within a block of its share."""

import random
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from launchboard.llm import deadlines, mixing, queries
from launchboard.storage.scratch import materialize
from tests.llm.corpus import index_by_key, create_documents_df, with_colliding_columns

pytestmark = pytest.mark.usefixtures("only_spark_functions")


def create_documents_by_source(spark, sizes: dict, ids=None):
    sources = list(Counter(sizes).elements())
    return create_documents_df(spark, [None] * len(sources), ids, source=sources)


def simulate_mixing(weights: dict, sizes: dict, block_size: int) -> list[str]:
    """Return the source at each position, scheduling slot by slot until a source cannot fill one."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    block_counts, order = Counter(), []
    while True:
        released = [
            name
            for name in shares
            if floor(block_counts[name] / shares[name]) <= block_counts.total()
        ]
        next_source = min(
            released,
            key=lambda name: (ceil((block_counts[name] + 1) / shares[name]), name),
        )
        remaining = sizes.get(next_source, 0) - block_counts[next_source] * block_size
        order += [next_source] * min(remaining, block_size)
        if remaining < block_size:
            return order
        block_counts[next_source] += 1


@pytest.mark.parametrize("block_size", [1, 3])
def test_order_matches_simulation_and_stays_within_one_block_of_shares(
    spark, many_tasks, block_size
):
    # Ordering by deadline alone would let the heavy source run five blocks ahead.
    weights = {"heavy": 13, "medium": 3, **{f"light{i}": 1 for i in range(9)}}
    sizes = {name: 11 * weight + 2 for name, weight in weights.items()} | {"heavy": 400}
    rows = mixing.build_mix_schedule(
        create_documents_by_source(spark, sizes), weights, block_size
    ).collect()
    mixed = sorted((row for row in rows if row.in_mix), key=lambda row: row.position)
    assert len(rows) == sum(sizes.values())
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert [row.source for row in mixed] == simulate_mixing(weights, sizes, block_size)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    for prefix_length in range(len(mixed)):
        source_counts = Counter(row.source for row in mixed[:prefix_length])
        assert all(
            abs(source_counts[name] - prefix_length * weights[name] / 25) < block_size
            for name in weights
        )


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 4096, "b": 1},
        {"heavy": 2777, **{f"s{i}": 1 + i**3 // 100 for i in range(30)}},
        {"a": 3 * 10**17 + 1, "b": 2 * 10**17, "c": 10**17 - 7},
    ],
)
def test_long_periods_match_simulation(spark, monkeypatch, weights):
    monkeypatch.setattr(deadlines, "_SLOTS_PER_TASK", 300)
    sizes = {name: min(weight + 2, 4200) for name, weight in weights.items()}
    rows = mixing.build_mix_schedule(
        create_documents_by_source(spark, sizes), weights
    ).collect()
    mixed = sorted((row.position, row.source) for row in rows if row.in_mix)
    assert mixed == list(enumerate(simulate_mixing(weights, sizes, 1)))
    assert all(row.release <= row.slot < row.deadline for row in rows)


@pytest.mark.parametrize("block_size", [1, 3])
def test_sources_below_average_size_keep_all_rows(spark, block_size):
    rng = random.Random(1)
    sizes = {"hot": 20_000, **{f"s{i}": rng.randint(5, 40) for i in range(1000)}}
    docs = create_documents_by_source(spark, sizes)
    weights = mixing.compute_damped_weights(docs, block_size=block_size)
    rows = (
        mixing.build_mix_schedule(docs, weights, block_size).filter("in_mix").collect()
    )
    del sizes["hot"]
    assert Counter(row.source for row in rows if row.source != "hot") == sizes
    assert len({row.position for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_positions_do_not_depend_on_partitioning(spark, configure, sample_dir):
    baseline = index_by_key(queries.source_mix(spark, sample_dir))
    configure({"spark.sql.shuffle.partitions": 3})
    assert index_by_key(queries.source_mix(spark, sample_dir)) == baseline


def test_positions_are_recovered_from_materialized_mix(spark, many_tasks):
    docs = with_colliding_columns(
        create_documents_by_source(spark, {"a": 300, "b": 200})
    )
    weights = {"a": 2, "b": 1}
    expected_df = (
        mixing.build_mix_schedule(docs, weights)
        .filter("in_mix")
        .select("doc_id", "position")
    )
    reloaded_df = mixing.with_positions(materialize(mixing.mix(docs, weights), "mix"))
    assert index_by_key(reloaded_df.select("doc_id", "position")) == index_by_key(
        expected_df
    )


def test_damping_downweights_only_the_large_source(spark):
    docs = create_documents_by_source(
        spark, {"large": 400, "a": 40, "b": 40, "c": 19, None: 1}
    )
    weights = dict(mixing.compute_damped_weights(docs).collect())
    assert weights == {"large": 200, "a": 40, "b": 40, "c": 19, None: 1}


def test_many_small_sources_keep_individual_weights(spark):
    docs = create_documents_by_source(
        spark, {"large": 3000, **{f"small{i}": 1 for i in range(6000)}}
    )
    weights = mixing.compute_damped_weights(docs)
    assert dict(weights.collect()) == {
        "large": 68,
        **{f"small{i}": 1 for i in range(6000)},
    }
    assert mixing.mix(docs, weights).filter("source != 'large'").count() == 6000


def test_tiny_sources_get_their_own_slots_under_skew(spark, many_tasks):
    sizes = {"hot": 30_000, "a": 3000, "b": 3000, "tiny": 2, None: 1}
    docs = create_documents_by_source(spark, sizes)
    weights = mixing.compute_damped_weights(docs)
    rows = mixing.build_mix_schedule(docs, weights).filter("in_mix").collect()
    del sizes["hot"]
    assert Counter(row.source for row in rows if row.source != "hot") == sizes
    assert sorted(row.position for row in rows) == list(range(len(rows)))
    assert all(row.release <= row.slot < row.deadline for row in rows)
    total_weight = sum(row.weight for row in weights.collect())
    assert {row.share for row in rows if row.source == "tiny"} == {2 / total_weight}


def test_excludes_unweighted_sources_and_assigns_positions_to_null_and_duplicate_ids(
    spark,
):
    sizes = {"a": 4, "zero": 1, "unlisted": 1, None: 1}
    ids = [None, None, 7, 7, 1, 2, 3]
    docs = with_colliding_columns(create_documents_by_source(spark, sizes, ids))
    rows = mixing.build_mix_schedule(docs, {"a": 1, "zero": 0}).collect()
    assert sorted(row.position for row in rows if row.in_mix) == [0, 1, 2, 3]
    assert [(row.position, row.in_mix) for row in rows if row.source != "a"] == [
        (None, False)
    ] * 3
    mixed_df = mixing.mix(docs, {"a": 2, "zero": 0, mixing.OTHER_SOURCES: 1})
    assert mixed_df.columns == docs.columns
    assert [row.source == "a" for row in mixed_df.collect()] == [True, True, False] * 2


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_by_source(spark, {})
    assert mixing.mix(docs, mixing.compute_damped_weights(docs)).isEmpty()


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        mixing.build_mix_schedule(create_documents_by_source(spark, {"a": 1}), weights)
