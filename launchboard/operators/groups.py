"""Skew-tolerant helpers for deduplication, upserts, top-N selection and joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values (nulls sort lowest).

    With map-side aggregation, each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("best")
    return df.groupBy(*keys).agg(max_row).select(*keys, "best.*").select(*df.columns)


def make_upsert(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that inserts new rows and replaces existing rows with the same keys."""

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            updates.withColumn("is_new", F.lit(True))
        )
        return get_max_row_per_key(combined, keys, ["is_new"]).drop("is_new")

    return upsert


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark pushes limits of up to 1,000 down before the shuffle, so a large group is never shuffled
    in full to one task. Use :func:`launchboard.operators.ordering.number_rows` for larger limits.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed join keys to a lookup table with one row per key.

    Adaptive query execution broadcasts ``lookup_df`` if it is small enough, and otherwise splits
    the skewed partitions of ``skewed_df``. Splitting requires both sides to be read directly from
    a shuffle, but a lookup aggregated by the join keys would reuse its existing partitioning. The
    rebalance hint forces a new shuffle.
    """
    return skewed_df.join(lookup_df.hint("rebalance"), list(keys), how)
