"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from launchboard.llm import hamming, queries, simhash
from launchboard.llm.hamming import Band
from launchboard.operators.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    brute_force_connected_components,
    generate_text,
    read_sample_rows,
    with_colliding_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    hash_array = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hash_array >> bit & 1).sum() > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def create_values_df(spark, values: list[int]):
    return spark.createDataFrame(pa.table({"value": pa.array(values, pa.int64())}))


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(sample_dir)
    }
    roots = brute_force_connected_components(
        list(fingerprints), lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 4
    )
    expected = {
        doc_id: (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id in fingerprints
    }
    assert index_by_key(queries.near_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize("number", range(len(EDGE_CASE_TEXTS) + 1))
def test_edge_case_fingerprints_match_reference(number):
    text = [*EDGE_CASE_TEXTS, "two shingles TIE on\x1fhalf bits"][number]
    assert simhash.compute_simhash(
        (text or "").encode()
    ) % 2**64 == reference_simhash(text)


UNEVEN_PARTS = [
    Band(tuple(range(start, 64, 3)), threshold)
    for start, threshold in enumerate([2, -1, 1])
]


@pytest.mark.parametrize("plan", [2, hamming.NUM_BANDS, UNEVEN_PARTS])
def test_preserves_components_in_skewed_buckets_and_at_max_distance(
    spark, many_tasks, plan
):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.choice([4, 4, 5]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [values[0] ^ rng.getrandbits(24) for _ in range(300)]
    values = list({value - 2**63 for value in values})
    edges_df = hamming.find_neighbor_edges(
        create_values_df(spark, values), 4, plan, block_size=8
    )
    roots = brute_force_connected_components(values, lambda a, b: distance(a, b) <= 4)
    expected = {value: root for value, root in roots.items() if value != root}
    assert dict(connected_components(edges_df).collect()) == expected


def test_correlated_bits_form_unprobed_band(spark):
    rng = random.Random(5)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(3000)
    ]
    plan = hamming.plan_search(
        create_values_df(spark, [value - 2**63 for value in values]), 4, parts=4
    )
    assert sorted(bit for band in plan for bit in band.bits) == list(range(64))
    assert sum(band.threshold + 1 for band in plan) == 5
    assert set(plan[0].bits) <= set(range(0, 64, 4)) and plan[0].threshold == -1


def test_threshold_allocation_minimizes_cost():
    costs = [
        [0, *np.cumsum(row)] for row in np.random.default_rng(2).integers(1, 99, (4, 5))
    ]
    valid_allocations = (
        allocation
        for allocation in product(range(-1, 5), repeat=4)
        if sum(allocation) == 1
    )
    total_costs = {
        allocation: sum(
            costs[band][threshold + 1] for band, threshold in enumerate(allocation)
        )
        for allocation in valid_allocations
    }
    cost, thresholds = hamming.allocate_thresholds(costs)
    assert cost == total_costs[thresholds] == min(total_costs.values())


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = generate_text(4, 3000)
    texts = [long_text, f"{long_text} more", long_text, long_text, None, " ", "alone"]
    ids = [None, 5, 9, 9, 3, 2, None]
    docs_df = with_colliding_columns(create_documents_df(spark, texts, ids))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {
        doc_id: row.text for doc_id, row in index_by_key(deduplicated_df).items()
    } == {
        5: f"{long_text} more",
        2: " ",
        None: "alone",
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
