"""Merge-on-read tables whose streaming write cost scales with batch size, not table size."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.operators.groups import get_max_row_per_key, join_skewed
from launchboard.storage import files
from launchboard.storage.merging import BucketedTable

BATCHES_PER_COMPACTION = 64


class MergeOnReadTable:
    """A bucketed base table plus a change log. Reads return the latest row per ``key``.

    Each batch writes only its inserted or updated rows, to its own log folder. Every
    ``compaction_interval`` batches, the log is compacted into the base table, which must have a
    ``batch`` column.
    """

    def __init__(
        self,
        base_table: BucketedTable,
        key: Sequence[str],
        compaction_interval: int = BATCHES_PER_COMPACTION,
    ):
        self.spark = base_table.spark
        self.folded = base_table
        self.log_path = f"{base_table.path}.log"
        self._key = key
        self._fold_every = compaction_interval

    def read(
        self,
        before: int | None = None,
        buckets: Iterable[str] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as of just ``before`` a possibly replayed batch.

        ``among`` filters the result to the given values of one or more key columns. Pass
        ``buckets`` to prune the base table scan when the relevant buckets are known.
        """
        log_paths = self._logged(before)
        buckets = self.folded.stored_buckets() if buckets is None else buckets
        df = self.folded.read_buckets(buckets).union(self._scan(log_paths))
        if among is not None:
            df = join_skewed(df, among.distinct(), among.columns, "left_semi")
        # Keys are unique within the base table and each batch, so only deduplicate across sources.
        if len(log_paths) + bool(self.folded.stored_buckets()) > 1:
            df = self._newest(df)
        return df.select(*self.folded.schema.names).drop("batch")

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Log a batch with at most one row per key. An already logged batch is not overwritten."""
        batch_path = f"{self.log_path}/{batch_id}"
        if not files.exists(self.spark, batch_path):
            temp_path = files.make_unique_path(self.log_path, "_draft")
            df.withColumn("batch", F.lit(batch_id)).to(
                self.folded.schema
            ).write.parquet(temp_path)
            files.move(self.spark, temp_path, batch_path)
        if len(prior_paths := self._logged(batch_id)) >= self._fold_every:
            self.folded.merge(
                self._scan(prior_paths), lambda old, new: self._newest(old.union(new))
            )
            for compacted_path in prior_paths:
                self.folded.retire(compacted_path)

    def _logged(self, before: int | None) -> list[str]:
        batches = map(
            int, filter(str.isdigit, files.list_names(self.spark, self.log_path))
        )
        return [
            f"{self.log_path}/{batch}"
            for batch in batches
            if before is None or batch < before
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.folded.read_buckets([])
        return self.spark.read.schema(self.folded.schema).parquet(*paths)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_max_row_per_key(versions_df, self._key, ["batch"])
