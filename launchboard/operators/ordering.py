"""Row numbers, lag values and percentiles for groups that are too large for a single task.

A window function sorts each group in one task. These operators split the sorted rows into blocks,
process the blocks in parallel, and combine the results using one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName
from launchboard.storage.scratch import checkpointed

_BLOCKS_PER_DOUBLING = 128


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``keys`` must have low, bounded cardinality, and ``order_by`` must not produce ties.
    """
    row_id = F.monotonically_increasing_id()
    blocks_df = checkpointed(
        _sort_into_blocks(df, keys, order_by).withColumn("serial", row_id)
    )
    return number_rows_in_blocks(blocks_df, keys, "block", "serial").drop(
        "block", "serial"
    )


def number_rows_in_blocks(
    df: DataFrame, keys: Sequence[str], block_col: str, serial_col: str
) -> DataFrame:
    """Like :func:`number_rows`, for rows that are already partitioned into ordered blocks.

    ``serial_col`` must be consecutive within a block. There is one block per task or file, so the
    broadcast summary is no larger than the task list Spark already keeps in memory.
    """
    group_window = Window.partitionBy(*keys)
    block_offset = F.sum("size").over(group_window.orderBy(block_col)) - F.col("size")
    block_summary_df = (
        df.groupBy(*keys, block_col)
        .agg(F.count("*").alias("size"), F.min(serial_col).alias("first_serial"))
        .select(
            *keys,
            block_col,
            (block_offset - F.col("first_serial") + 1).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    joined_df = df.join(F.broadcast(block_summary_df), [*keys, block_col])
    return joined_df.withColumn("position", F.col(serial_col) + F.col("shift")).drop(
        "shift"
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``lag_cols`` (null for a group's first row).

    ``order_by`` is ascending and must not produce ties.
    """
    blocks_df = checkpointed(_sort_into_blocks(df, keys, order_by))
    group_key = F.struct(*keys)
    lag_values = F.struct(*lag_cols)
    last_row = F.struct(group_key.alias("group"), lag_values.alias("values"))
    # One row per task, holding the last row of the preceding block.
    boundaries_df = (
        blocks_df.groupBy("block")
        .agg(F.max_by(last_row, F.struct(*keys, *order_by)).alias("last_row"))
        .select(
            "block", F.lag("last_row").over(Window.orderBy("block")).alias("handover")
        )
    )
    in_block_lag = F.lag(lag_values).over(
        Window.partitionBy("block", *keys).orderBy(*order_by)
    )
    cross_block_lag = F.when(
        F.col("handover.group") == group_key, F.col("handover.values")
    )
    return blocks_df.join(F.broadcast(boundaries_df), "block").select(
        *df.columns, F.coalesce(in_block_lag, cross_block_lag).alias("previous")
    )


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the number of rows ``below`` each histogram value, and the group's ``total``.

    ``histogram_df`` has a ``count`` per combination of the non-null ``keys`` and the numeric
    ``value_col``.
    """
    blocks_df = histogram_df.withColumn("block", _log_scale_block(value_col))
    group_window = Window.partitionBy(*keys)
    block_summary_df = (
        blocks_df.groupBy(*keys, "block")
        .agg(F.sum("count").alias("size"))
        .select(
            *keys,
            "block",
            (F.sum("size").over(group_window.orderBy("block")) - F.col("size")).alias(
                "before_block"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "block").orderBy(value_col)
    )
    return (
        blocks_df.withColumn("below", running_count - F.col("count"))
        .join(block_summary_df, [*keys, "block"])
        .withColumn("below", F.col("below") + F.col("before_block"))
        .drop("block", "before_block")
    )


def compute_exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, one column per named fraction.

    Nulls are ignored. The result matches Spark's ``percentile``, which holds all of a group's
    distinct values in the memory of a single task.
    """
    cumulative_df = with_cumulative_counts(
        histogram_df.filter(F.isnotnull(value_col)), keys, value_col
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("below") <= position, F.col(value_col).cast("double"))
        )

    def percentile(fraction: float) -> Column:
        position = (F.col("total") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_df.groupBy(*keys).agg(
        *(percentile(fraction).alias(name) for name, fraction in fractions.items())
    )


def _sort_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort rows into blocks of roughly equal size. Block boundaries are non-deterministic."""
    return df.orderBy(*keys, *order_by).withColumn("block", F.spark_partition_id())


def _log_scale_block(value_col: str) -> Column:
    """Return a block number that is non-decreasing in the value; each block spans about 0.5%."""
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BLOCKS_PER_DOUBLING)
