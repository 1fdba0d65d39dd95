"""Mix sources to target weights with proportionate-fair scheduling, using built-in Spark functions.

Based on Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation"
(1996). The mix is a sequence of slots, each holding one block of documents. For a source with share
``w``, block ``j`` (zero-based) is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so
in any prefix of the mix every source deviates from its target share by less than one block.

With integer weights the schedule is periodic, and the period is the sum of the weights. It is
computed for one period, and each document's slot is derived from its rank within its source.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchboard.llm.columns import named
from launchboard.llm.deadlines import schedule_earliest_deadline_first, int_div
from launchboard.operators.ordering import number_rows_in_blocks
from launchboard.storage.scratch import materialize

OTHER_SOURCES = None
_SLOTS_PER_ROW = 1024

# A weights DataFrame has one row per ``source``, with an integer ``weight``.
Weights = Mapping[str | None, int] | DataFrame


def compute_damped_weights(
    docs: DataFrame, source: str = "source", block_size: int = 1
) -> DataFrame:
    """Compute weights that downsample large sources without oversampling any source.

    A larger-than-average source is weighted by the geometric mean of its size and the average size.
    Any other source is weighted by its size, so it is included in full. Weights are measured in
    blocks, and the last block may be partial. Every source, including the null source, gets its own
    positive weight. The weights are not collected to the driver.
    """
    sizes = materialize(
        docs.groupBy(named(source).cast("string").alias("source")).count(), "sources"
    )
    size = F.col("count")
    quota = F.least(size, F.ceil(F.sqrt(size * sizes.agg(F.avg(size)).scalar())))
    return sizes.select("source", _num_blocks(quota, block_size).alias("weight"))


def build_mix_schedule(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Assign each row a position in the mix, ordering documents pseudo-randomly within each source.

    Adds the source's target ``share``, the row's ``block`` within its source, that block's
    ``release``, ``deadline`` and ``slot``, the row's zero-based ``position``, and ``in_mix``.
    The mix ends at the first position whose source has run out of documents; later rows are not in
    the mix. However, a source whose block count equals its weight has met its quota even if its
    last block is partial: the remaining positions in that block are left unused.

    Null sources and sources without a weight are grouped under ``OTHER_SOURCES``. If that has no
    weight either, or a weight is 0, the rows get nulls and are not in the mix. Deadline ties are
    broken by source name. Rows with duplicate or null IDs each get a position, but their relative
    order is nondeterministic.
    """
    if block_size < 1:
        raise ValueError("A block holds at least one document.")
    lanes = _assign_lanes(docs.sparkSession, weights)
    total_weight, fallback_lane = lanes.agg(
        F.sum("weight"), F.max(F.when(F.isnull("source"), F.col("lane")))
    ).first()
    period = F.lit(total_weight or 1).cast("long")
    weight = F.col("weight")

    packed = docs.select(
        F.struct(*map(named, docs.columns)).alias("row"),
        named(source).cast("string").alias("source"),
        F.xxhash64(named(doc_id), F.lit(seed)).alias("lot"),
    )
    lane = F.coalesce("lane", F.lit(fallback_lane), F.lit(-1))
    packed = packed.join(lanes, "source", "left").select(
        "row", lane.alias("lane"), "lot"
    )
    ranked, lane_sizes = _rank_within_lanes(packed, F.col("row")[doc_id])

    active_lanes = lanes.filter("weight > 0").select("lane", "weight")
    size = F.zeroifnull("size")
    first_missing_rank = F.when(
        _num_blocks(size, block_size) == weight, weight * block_size
    ).otherwise(size)
    lane_ends = materialize(
        active_lanes.join(lane_sizes, "lane", "left").withColumn(
            "rank", first_missing_rank
        ),
        "gaps",
    )
    block = int_div(F.col("rank"), F.lit(block_size))
    horizon = lane_ends.agg(
        F.least(F.max(_deadline_slot(block, weight, period)), period)
    ).first()[0]
    period_slots = _schedule_period(active_lanes, period, horizon)

    def with_slot(df: DataFrame) -> DataFrame:
        joined = df.withColumn("turn", block % weight).join(
            period_slots, ["lane", "turn"], "left"
        )
        return joined.withColumn(
            "slot", int_div(block, weight) * period + F.col("slot")
        )

    position = F.col("slot") * block_size + F.col("rank") % block_size
    end_position = with_slot(lane_ends).agg(F.min(position)).first()[0] or 0
    schedule_cols = {
        "share": weight / period,
        "block": block,
        "release": _release_slot(block, weight, period),
        "deadline": _deadline_slot(block, weight, period),
        "slot": F.col("slot"),
        "position": position,
    }
    return with_slot(ranked.join(active_lanes, "lane", "left")).select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.drop(*schedule_cols, "in_mix").columns
        ),
        *(
            F.when(F.isnotnull(weight), value).alias(name)
            for name, value in schedule_cols.items()
        ),
        (F.isnotnull(weight) & (position < end_position)).alias("in_mix"),
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    doc_id: str = "doc_id",
    source: str = "source",
    **options
) -> DataFrame:
    """Return the rows selected by :func:`build_mix_schedule`, unchanged and in mix order."""
    packed = docs.select(
        F.struct(*map(named, docs.columns)).alias("document"),
        named(doc_id).alias("doc_id"),
        named(source).alias("source"),
    )
    mixed = (
        build_mix_schedule(packed, weights, **options)
        .filter("in_mix")
        .orderBy("position")
    )
    return mixed.select("document.*")


def with_positions(mixed: DataFrame) -> DataFrame:
    """Add a ``position`` column to :func:`mix` output that was written to files and read back.

    Spark may read files in any order, but file names and in-file row order preserve the mix order.
    """
    file_name = F.input_file_name()
    split = F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    packed = mixed.select(
        F.struct(*map(named, mixed.drop("position").columns)).alias("row"),
        split.alias("split"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered = number_rows_in_blocks(packed, [], "split", "serial")
    return numbered.select("row.*", (F.col("position") - 1).alias("position"))


def _num_blocks(size: Column, block_size: int) -> Column:
    return int_div(size + block_size - 1, F.lit(block_size))


def _wide_multiply(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return left.cast("decimal(19, 0)") * right


def _release_slot(block: Column, weight: Column, period: Column) -> Column:
    return int_div(_wide_multiply(block, period), weight)


def _deadline_slot(block: Column, weight: Column, period: Column) -> Column:
    return int_div(_wide_multiply(block + 1, period) + weight - 1, weight)


def _assign_lanes(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return each ``source`` with its ``weight`` and ``lane``, a numeric ID ordered by name."""
    if isinstance(weights, Mapping):
        if any(
            not isinstance(weight, int) or weight < 0 for weight in weights.values()
        ):
            raise ValueError(
                "Weights are whole numbers from 0, such as parts per thousand."
            )
        pairs = F.arrays_zip(
            F.lit(list(weights)).cast("array<string>").alias("source"),
            F.lit(list(weights.values())).cast("array<long>").alias("weight"),
        )
        weights = spark.range(1, numPartitions=1).select(F.inline(pairs))
    sorted_weights = weights.select("source", "weight").orderBy(
        F.asc_nulls_last("source")
    )
    return materialize(
        sorted_weights.withColumn("lane", F.monotonically_increasing_id()), "lanes"
    )


def _schedule_period(lanes: DataFrame, period: Column, horizon: int) -> DataFrame:
    """Assign a ``slot`` within one period to each (``lane``, ``turn``) due by ``horizon``.

    Turns with later deadlines have lower priority, so omitting them does not affect these slots.
    """
    weight = F.col("weight")
    turn = F.col("turn")
    start = F.col("start")
    last_turn = int_div(_wide_multiply(weight, F.lit(horizon)), period) - 1
    # Set the partition count so AQE does not coalesce small partitions just before the explode.
    num_partitions = int(lanes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = (
        lanes.filter(last_turn >= 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_turn, F.lit(_SLOTS_PER_ROW)))
        )
        .repartition(num_partitions, "lane", "start")
        .withColumn(
            "turn",
            F.explode(
                F.sequence(start, F.least(start + _SLOTS_PER_ROW - 1, last_turn))
            ),
        )
        .select(
            "lane",
            "turn",
            _release_slot(turn, weight, period).alias("release"),
            _deadline_slot(turn, weight, period).alias("deadline"),
        )
    )
    return materialize(
        schedule_earliest_deadline_first(turns, horizon).select("lane", "turn", "slot"),
        "period",
    )


def _rank_within_lanes(
    df: DataFrame, tiebreaker: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a zero-based ``rank`` by ``lot`` per lane, and each lane's ``size``.

    To avoid skew, the ``lot`` hash is bucketed into several ranges per shuffle partition, which
    spreads even the largest source across all tasks. Ranks within each range are then offset by the
    cumulative row count of the preceding ranges.
    """
    range_bits = (
        8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    df = df.withColumn("range", F.shiftright("lot", 64 - range_bits))
    offset = F.sum("count").over(Window.partitionBy("lane").orderBy("range")) - F.col(
        "count"
    )
    counts = materialize(
        df.groupBy("lane", "range").count().withColumn("before", offset), "ranges"
    )
    local_rank = F.row_number().over(
        Window.partitionBy("lane", "range").orderBy("lot", tiebreaker)
    )
    ranked = df.join(counts, ["lane", "range"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
    return ranked, counts.groupBy("lane").agg(F.sum("count").alias("size"))
