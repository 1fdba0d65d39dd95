"""Hamming-distance similarity join on 64-bit values, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are split into ``m``
bands whose thresholds sum to ``distance - m + 1``. Any two values within the distance are then
within the threshold in at least one band. A band with threshold -1 is not probed.

Every such plan finds all matches, so the data statistics affect only performance, not correctness.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchboard.llm.batches import lengths_to_offsets
from launchboard.operators.components import EDGE_SCHEMA, to_star_edges
from launchboard.storage.scratch import checkpointed, materialize

NUM_BITS = 64
NUM_BANDS = 3
BLOCK_SIZE = 256

# Cost of shuffling one probe, relative to verifying one candidate pair.
_PROBE_COST = 2.0
_HISTOGRAM_BITS = 8
_MAX_PAIRS_PER_BATCH = 1 << 20


class Band(NamedTuple):
    """A set of bit positions and the maximum Hamming distance on them for a candidate pair."""

    bits: tuple[int, ...]
    threshold: int


def find_neighbor_edges(
    values: DataFrame,
    max_distance: int,
    parts: int | Sequence[Band] = NUM_BANDS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``values`` has one bigint column. ``parts`` is either a search plan or the number of bands to
    pass to :func:`plan_search`. Values with the same band key form a bucket. Buckets larger than
    ``block_size`` are salted into blocks of about that size to spread them across tasks. Blocks are
    compared in NumPy, which emits a spanning forest instead of every matching pair.
    """
    if not 0 <= max_distance < NUM_BITS:
        raise ValueError(f"The distance must be from 0 to {NUM_BITS - 1}.")
    values = checkpointed(values.toDF("value").distinct())
    plan = plan_search(values, max_distance, parts) if isinstance(parts, int) else parts
    plan = [band for band in plan if band.threshold >= 0]
    band_keys = F.array(
        *(F.col("value").bitwiseAND(_bit_mask(band.bits)) for band in plan)
    )
    entries = values.select("value", F.posexplode(band_keys).alias("part", "key"))
    skewed_buckets = materialize(
        entries.groupBy("part", "key")
        .agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
        .filter("blocks > 1")
        .hint("rebalance"),
        "crowded-buckets",
    )
    block_count = F.coalesce("blocks", F.lit(1))
    blocks = (
        entries.join(skewed_buckets, ["part", "key"], "left")
        .groupBy("part", "key", F.pmod(F.hash("value"), block_count).alias("block"))
        .agg(F.collect_list("value").alias("members"))
    )
    flip_masks = F.array(
        *(F.array(*map(_bit_mask, _enumerate_bit_flips(band))) for band in plan)
    )
    block_id = F.struct("key", "block")
    # Compare each pair of neighbouring blocks once: the higher block ID probes the lower one.
    should_probe = (block_id < F.col("home")) | (
        (block_id == F.col("home")) & (F.size("askers") > 1)
    )
    probes = (
        blocks.select("part", block_id.alias("home"), F.col("members").alias("askers"))
        .withColumn("flip", F.explode(F.get(flip_masks, "part")))
        .withColumn("key", F.col("home.key").bitwiseXOR(F.col("flip")))
        .filter(F.col("key") <= F.col("home.key"))
        .join(skewed_buckets, ["part", "key"], "left")
        .withColumn("block", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .filter(should_probe)
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _iter_pair_batches(batch["askers"], batch["members"]):
                distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                yield to_star_edges(pairs[:, distances <= max_distance])

    candidates = probes.join(blocks, ["part", "key", "block"]).select(
        "askers", "members"
    )
    return candidates.mapInArrow(verify_candidates, EDGE_SCHEMA)


def plan_search(
    values: DataFrame, max_distance: int, parts: int = NUM_BANDS
) -> list[Band]:
    """Choose ``parts`` bands and thresholds that minimise the estimated cost for column ``value``.

    Fewer, wider bands produce fewer false-positive candidates but need more probes. At distance 4,
    three bands take about 24 probes per value and compare it with 1 in 130,000 other values. Two
    bands take 280 probes and compare it with 1 in 15 million, which is cheaper above roughly
    100 million values.
    """
    num_values, correlations = _compute_bit_correlations(values)
    bit_groups = group_correlated_bits(correlations, parts)
    bit_chunks = [
        chunk for bits in bit_groups for chunk in batched(bits, _HISTOGRAM_BITS)
    ]
    distributions = _compute_distance_distributions(values, bit_chunks)

    def estimate_costs(bits: tuple[int, ...]) -> list[float]:
        """Estimate the probe and verification cost per value for each threshold, starting at -1."""
        probs = reduce(
            np.convolve, (distributions[c] for c in batched(bits, _HISTOGRAM_BITS))
        )
        marginal_costs = [
            _PROBE_COST * comb(len(bits), distance)
            + num_values * probs[distance : distance + 1].sum()
            for distance in range(max_distance + 1)
        ]
        return [0.0, *np.cumsum(marginal_costs)]

    _, thresholds = allocate_thresholds([estimate_costs(bits) for bits in bit_groups])
    return [Band(*band) for band in zip(bit_groups, thresholds, strict=True)]


def group_correlated_bits(
    correlations: np.ndarray, parts: int
) -> list[tuple[int, ...]]:
    """Greedily group the most correlated bits into ``parts`` bands of near-equal width.

    This concentrates skew in a few bands, which can then be given a low threshold or skipped.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(NUM_BITS))
    remaining, groups = list(range(NUM_BITS)), []
    for width in map(len, np.array_split(remaining, parts)):
        group = []
        while len(group) < width:
            affinity = abs_correlations[np.ix_(remaining, group or remaining)].sum(
                axis=1
            )
            group.append(remaining.pop(affinity.argmax()))
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]],
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its per-band thresholds, using dynamic programming.

    ``costs[band][t + 1]`` is the cost of threshold ``t``, for ``t`` from -1 to the distance. Each
    threshold covers ``t + 1`` differing bits, and together they must cover the distance plus one.
    """
    required_bits = len(costs[0]) - 1
    best = [(cost, (covered - 1,)) for covered, cost in enumerate(costs[0])]
    for band_costs in costs[1:]:
        best = [
            min(
                (best[covered - k][0] + band_costs[k], (*best[covered - k][1], k - 1))
                for k in range(covered + 1)
            )
            for covered in range(required_bits + 1)
        ]
    return best[required_bits]


def _bit_mask(bits: Sequence[int]) -> Column:
    return F.lit(
        sum(-(1 << bit) if bit == NUM_BITS - 1 else 1 << bit for bit in bits)
    ).cast("long")


def _enumerate_bit_flips(band: Band) -> list[tuple[int, ...]]:
    return [
        bits
        for size in range(band.threshold + 1)
        for bits in combinations(band.bits, size)
    ]


def _compute_bit_correlations(values: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and bit correlation matrix. Each task emits one partial count matrix."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((NUM_BITS + 1, NUM_BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), NUM_BITS + 1))
            bits[:, :NUM_BITS] = (
                batch["value"].to_numpy()[:, None] >> np.arange(NUM_BITS) & 1
            )
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"bit": np.arange(NUM_BITS + 1), "counts": list(cooccurrences)}
        )

    sums = F.expr(
        f"array({', '.join(f'sum(counts[{bit}])' for bit in range(NUM_BITS + 1))})"
    )
    totals = (
        values.mapInArrow(count_cooccurrences, "bit long, counts array<double>")
        .groupBy("bit")
        .agg(sums)
    )
    cooccurrences = np.zeros((NUM_BITS + 1, NUM_BITS + 1))
    for bit, counts in totals.collect():
        cooccurrences[bit] = counts
    # The extra bit is always set, so its row holds the marginal counts.
    num_values = int(cooccurrences[NUM_BITS, NUM_BITS])
    joint_probs = cooccurrences / max(num_values, 1)
    means = joint_probs[NUM_BITS, :NUM_BITS]
    stddevs = np.sqrt(means * (1 - means))
    scale = np.outer(stddevs, stddevs)
    # Treat constant bits as perfectly correlated: like duplicated bits, they add no information.
    both_constant = np.outer(stddevs == 0, stddevs == 0).astype(float)
    covariances = joint_probs[:NUM_BITS, :NUM_BITS] - np.outer(means, means)
    return num_values, np.divide(covariances, scale, out=both_constant, where=scale > 0)


def _compute_distance_distributions(
    values: DataFrame, bit_chunks: list[tuple[int, ...]]
) -> dict:
    """Return the distribution of pairwise Hamming distances within each small chunk of bits."""
    patterns = F.array(
        *(F.col("value").bitwiseAND(_bit_mask(bits)) for bits in bit_chunks)
    )
    exploded = values.select(F.posexplode(patterns).alias("section", "pattern"))
    histograms = exploded.groupBy("section", "pattern").count().toArrow()
    chunk_ids, pattern, count = (column.to_numpy() for column in histograms.columns)
    distributions = {}
    for i, bits in enumerate(bit_chunks):
        observed = pattern[chunk_ids == i].view(np.uint64)
        counts = count[chunk_ids == i]
        probs = counts / counts.sum()
        distances = np.bitwise_count(observed[:, None] ^ observed).ravel()
        pair_probs = np.outer(probs, probs).ravel()
        distributions[bits] = np.bincount(distances, pair_probs, len(bits) + 1)
    return distributions


def _iter_pair_batches(left: pa.ListArray, right: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the Cartesian product of each row's left and right lists in bounded-size batches."""
    left_sizes, right_sizes = (
        side.value_lengths().to_numpy() for side in (left, right)
    )
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    left_starts = lengths_to_offsets(left_sizes)
    right_starts = lengths_to_offsets(right_sizes)
    pair_offsets = lengths_to_offsets(left_sizes.astype(np.int64) * right_sizes)
    for start in range(0, pair_offsets[-1], _MAX_PAIRS_PER_BATCH):
        pair_ids = np.arange(start, min(start + _MAX_PAIRS_PER_BATCH, pair_offsets[-1]))
        rows = np.searchsorted(pair_offsets, pair_ids, side="right") - 1
        left_idx, right_idx = np.divmod(
            pair_ids - pair_offsets[rows], right_sizes[rows]
        )
        yield np.stack(
            [
                left_values[left_starts[rows] + left_idx],
                right_values[right_starts[rows] + right_idx],
            ]
        )
