"""Build a globally sorted index of web archive captures with an external merge sort.

Each task sorts its captures into runs of bounded length and range-partitions every run on the same
bounds. All slices of a range are shuffled to one task and merged with a loser tree (Knuth, "The Art
of Computer Programming", volume 3, 5.4.1). Range bounds are full sort keys, so even a single URL
with many captures is spread across tasks.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from launchboard.functions import bind_once
from launchboard.llm.batches import lengths_to_offsets
from launchboard.llm.columns import named
from launchboard.storage.scratch import checkpointed

RUN_LENGTH = 100_000
RANGE_SIZE = 200_000

_SAMPLES_PER_RANGE = 16
_KEY_SEPARATOR = "\x00"
# Skips the scheme and user info, then captures host, port, path and query. Ignores the fragment.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """The URL in the sort-friendly form of web archives: ``org,example)/path?a=1&b=2``.

    Scheme, user, ``www.``, default ports, fragment, case and the order of parameters are ignored.
    """

    def to_surt(lowercase_url: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(lowercase_url, _URL_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
        sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
        return F.concat(
            F.array_join(F.reverse(labels), ","),
            F.regexp_replace(port, "^:(80|443)?$", ""),
            F.lit(")"),
            F.regexp_replace(path, "^$", "/"),
            F.regexp_replace(sorted_query, "^(?=.)", "?"),
        )

    return bind_once(F.lower(F.coalesce(url, F.lit(""))), to_surt)


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree (stable k-way merge). Ties go to the earlier run.

    Each internal node stores the run that lost the comparison at that node. When the winning run
    advances, only its path to the root is re-evaluated, at one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def next_head(run_index: int) -> tuple:
        for item in iterators[run_index]:
            return False, item, run_index
        return True, run_index

    heads = [next_head(run_index) for run_index in range(num_runs)]
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        sorted_pair = sorted(winners[2 * node : 2 * node + 2], key=heads.__getitem__)
        winners[node], losers[node] = sorted_pair
    winner = winners[1] if num_runs else None
    while winner is not None and not heads[winner][0]:
        yield heads[winner][1]
        heads[winner] = next_head(winner)
        node = (winner + num_runs) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def build_index(
    records: DataFrame, run_length: int = RUN_LENGTH, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Add a ``url_key`` and a zero-based index ``position`` to each archive record.

    The index is sorted by URL key, ``captured_at`` and ``page_id`` (null ids last), with ``file``
    and ``offset`` as tiebreakers. A task holds about ``run_length`` records while sorting and about
    ``range_size`` while merging. A null URL or timestamp is treated as an empty string.
    """
    records = records.drop("position").withColumn("url_key", url_key(F.col("url")))
    entries = checkpointed(
        records.select(
            _sort_key().alias("key"),
            F.struct(*map(named, records.columns)).alias("record"),
        )
    )
    range_bounds = _sample_range_bounds(entries, range_size)

    def sort_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run in _build_sorted_runs(batches, run_length):
            range_ids = (
                bisect_left(range_bounds, key) for key in run["key"].to_pylist()
            )
            sizes = {
                range_id: len(list(group)) for range_id, group in groupby(range_ids)
            }
            run_slices = pa.ListArray.from_arrays(
                lengths_to_offsets([*sizes.values()]), run.to_struct_array()
            )
            yield pa.record_batch({"range": list(sizes), "slice": run_slices})

    def merge_range(slices: pa.Table) -> pa.Table:
        run_slices = slices["slice"].combine_chunks()
        flattened = run_slices.flatten()
        offsets = lengths_to_offsets(run_slices.value_lengths().to_numpy()).tolist()
        keys = flattened.field("key").to_pylist()
        runs = [
            zip(keys[start:stop], range(start, stop), strict=True)
            for start, stop in pairwise(offsets)
        ]
        order = [row_index for _, row_index in merge_runs(runs)]
        first_position = slices["first_position"][0].as_py()
        positions = pa.array(range(first_position, first_position + len(order)))
        return pa.table(
            {"record": flattened.field("record").take(order), "position": positions}
        )

    slice_schema = (
        StructType().add("range", "long").add("slice", ArrayType(entries.schema))
    )
    slices = checkpointed(entries.mapInArrow(sort_and_partition, slice_schema))
    # The unpartitioned window only sees one row per merge task.
    range_offset = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    range_starts = (
        slices.groupBy("range")
        .agg(F.sum(F.size("slice")).alias("size"))
        .select("range", range_offset.alias("first_position"))
    )
    output_schema = StructType([entries.schema["record"]]).add("position", "long")
    by_range = slices.join(F.broadcast(range_starts), "range").groupBy("range")
    return by_range.applyInArrow(merge_range, output_schema).select(
        "record.*", "position"
    )


def summarize_captures(index: DataFrame) -> DataFrame:
    """Return the first index position, capture count and time range for each URL key."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("captures"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )


def _sort_key() -> Column:
    """Build the binary sort key. Flipping the sign bit makes hex integers sort in numeric order."""
    string_cols = (F.coalesce(name, F.lit("")) for name in ("url_key", "captured_at"))
    page_id_hex, offset_hex = (
        F.coalesce(
            F.lpad(F.hex(F.col(name).bitwiseXOR(F.lit(-(1 << 63)))), 16, "0"),
            F.lit("~"),
        )
        for name in ("page_id", "offset")
    )
    return F.concat_ws(
        _KEY_SEPARATOR, *string_cols, page_id_hex, "file", offset_hex
    ).cast("binary")


def _sample_range_bounds(entries: DataFrame, range_size: int) -> list[bytes]:
    """Estimate bounds for evenly sized ranges by sampling a few keys per merge task."""
    num_entries = entries.count()
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(4 * num_partitions, num_entries // range_size)
    sample_modulus = max(num_entries // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample = entries.select("key").filter(
        F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0
    )
    return (
        sample.toArrow()["key"]
        .sort()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        .to_pylist()
    )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_length: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), run_length):
            buffer.append(batch[start : start + run_length])
            if sum(map(len, buffer)) >= run_length:
                yield pa.concat_batches(buffer).sort_by("key")
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer).sort_by("key")
