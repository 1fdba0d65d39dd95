"""Copy-on-write tables that merge changes by rewriting only the affected buckets.

A merge writes the new buckets once to a staging folder, records that folder in a pending marker and
renames the buckets into place. If the application fails between renames, readers follow the marker
and the next merge completes the commit. Replaced buckets are archived in ``<table>.work/retired``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchboard.storage import files
from launchboard.storage.tables import PartitionedTable

DEFAULT_BUCKETS = 4

_FILES_PER_TASK = 8
_EPOCH = date(1970, 1, 1)


class BucketedTable(PartitionedTable, ABC):
    """A table with one partition per bucket. Subclasses define the bucketing expression."""

    partition_column = "bucket"

    @abstractmethod
    def bucket(self) -> Column:
        """Return the expression that assigns a row to a bucket."""

    def buckets_of(self, df: DataFrame) -> list[str]:
        """Return the distinct bucket names for the rows in ``df``."""
        return df.agg(F.collect_set(self.bucket().cast("string"))).first()[0]

    def stored_buckets(self) -> set[str]:
        """Return the names of all existing buckets, including those in a pending commit."""
        paths = filter(None, (self.path, self._pending()))
        return {value for path in paths for value in self._partition_values(path)}

    def read(self) -> DataFrame:
        return (
            self.read_buckets(self.stored_buckets())
            if self._pending()
            else super().read()
        )

    def read_buckets(self, buckets: Iterable[str]) -> DataFrame:
        """Read the given buckets without listing files in any other bucket."""
        buckets = set(buckets)
        staging_path = self._pending()
        pending_buckets = buckets.intersection(
            self._partition_values(staging_path) if staging_path else ()
        )
        df = self._read_partitions(buckets - pending_buckets)
        if not pending_buckets:
            return df
        return df.union(
            self._scan(
                [self._partition_path(value, staging_path) for value in pending_buckets]
            )
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        moves_rows: bool = True,
    ) -> None:
        """Overwrite the affected buckets with ``merge_fn(existing_df, changes_df)``.

        ``changes_df`` is evaluated more than once, so it should be cheap to read. If no change can
        move a row to another bucket, pass ``moves_rows=False`` to skip the lookup for such rows.
        """
        self._publish_pending()
        if not self._partition_values(self.path):
            self.create(merge_fn(self._scan([]), changes_df))
            return
        affected_buckets = self.buckets_of(
            self._affected_rows(changes_df) if moves_rows else changes_df
        )
        if not affected_buckets:
            return
        with files.staging_folder(self.spark, self._work_folder) as staging_path:
            merged_df = merge_fn(self._read_partitions(affected_buckets), changes_df)
            self._writer(self._gathered(merged_df), "error").parquet(staging_path)
            for empty_bucket in set(affected_buckets).difference(
                self._partition_values(staging_path)
            ):
                files.make_folder(
                    self.spark, self._partition_path(empty_bucket, staging_path)
                )
            self._note_pending(staging_path)
            self._publish_pending()

    def retire(self, path: str) -> None:
        """Archive a superseded folder of this table. Archived folders are never deleted."""
        name = path.rpartition("/")[2]
        files.move(
            self.spark,
            path,
            files.make_unique_path(f"{self._work_folder}/retired", name),
        )

    @property
    def _work_folder(self) -> str:
        return f"{self.path}.work"

    def _affected_rows(self, changes_df: DataFrame) -> DataFrame:
        """Return rows covering every bucket that the changes may modify."""
        return changes_df

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` if needed to limit the number of output files."""
        return df

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn(self.partition_column, self.bucket())

    def _pending(self) -> str:
        """Return the staging path of the pending commit, or an empty string if there is none."""
        return files.read_text(self.spark, f"{self._work_folder}/pending")

    def _note_pending(self, staging_path: str) -> None:
        files.write_text(self.spark, f"{self._work_folder}/pending", staging_path)

    def _publish_pending(self) -> None:
        if staging_path := self._pending():
            for value in self._partition_values(staging_path):
                if files.exists(self.spark, target_path := self._partition_path(value)):
                    self.retire(target_path)
                files.move(
                    self.spark, self._partition_path(value, staging_path), target_path
                )
            self._note_pending("")


class HashBucketedTable(BucketedTable):
    """A table bucketed by a hash of ``key``, suited to changes that may affect any row.

    The number of buckets is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        key: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, root, name, schema)
        self._key = key
        self._buckets_if_new = buckets

    @property
    def buckets(self) -> int:
        """The persisted bucket count, or the configured count for a new table."""
        stored_count = files.read_text(self.spark, f"{self._work_folder}/buckets")
        return int(stored_count or self._buckets_if_new)

    def bucket(self) -> Column:
        return F.pmod(F.hash(self._key), F.lit(self.buckets))

    def create(self, df: DataFrame) -> None:
        files.write_text(self.spark, f"{self._work_folder}/buckets", str(self.buckets))
        super().create(self._gathered(df))

    def _gathered(self, df: DataFrame) -> DataFrame:
        if self.buckets <= _FILES_PER_TASK:
            return df
        return self._laid_out(df).hint("rebalance", self.partition_column)


class TimeBucketedTable(BucketedTable):
    """A table bucketed into ``days``-day periods of column ``time``, for mostly recent changes.

    If an update can change a row's time, set ``moving_key`` to the column that identifies the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        time: str,
        days: int,
        moving_key: str | None = None,
    ):
        super().__init__(spark, root, name, schema)
        self._time = time
        self._days = days
        self._moving_key = moving_key

    def bucket(self) -> Column:
        day = F.col(self._time).cast("date")
        return F.date_sub(day, F.pmod(F.unix_date(day), F.lit(self._days)))

    def read_dates(self, days: Collection[date]) -> DataFrame:
        """Read the given dates, scanning only the buckets that contain them."""
        buckets = {
            str(day - timedelta((day - _EPOCH).days % self._days)) for day in days
        }
        return self.read_buckets(buckets).filter(
            F.col(self._time).cast("date").isin(*days)
        )

    def _affected_rows(self, changes_df: DataFrame) -> DataFrame:
        if self._moving_key is None:
            return changes_df
        keys_df = changes_df.select(self._moving_key).distinct()
        existing_df = self.read().join(keys_df, self._moving_key, "left_semi")
        return existing_df.select(self._time).union(changes_df.select(self._time))
