"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from launchboard.schemas import LONG, struct_of
from launchboard.storage.logged import BATCHES_PER_COMPACTION, MergeOnReadTable
from launchboard.storage.merging import HashBucketedTable, TimeBucketedTable
from launchboard.storage.scratch import staged
from launchboard.storage.warehouse import Warehouse


class StreamJob(ABC):
    """Streams one input table into output tables under ``<warehouse>/streams/<name>``."""

    name: str
    input_table: str
    is_stateful = False
    fold_every = BATCHES_PER_COMPACTION

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folder = f"{warehouse.root}/streams/{self.name}"

    def table_by_title(self, name: str, schema: StructType) -> MergeOnReadTable:
        """Return a hash-bucketed table for this job with one row per title."""
        storage_schema = struct_of(schema, batch=LONG)
        num_buckets = self.warehouse.buckets
        base_table = HashBucketedTable(
            self.spark, self.folder, name, storage_schema, "game_id", num_buckets
        )
        return MergeOnReadTable(base_table, ["game_id"], self.fold_every)

    def table_by_period(
        self,
        name: str,
        schema: StructType,
        key_cols: Sequence[str],
        time_col: str,
        days: int = 1,
    ) -> MergeOnReadTable:
        """Return a time-bucketed table keyed by ``key_cols``, which must include ``time_col``."""
        storage_schema = struct_of(schema, batch=LONG)
        base_table = TimeBucketedTable(
            self.spark, self.folder, name, storage_schema, time_col, days
        )
        return MergeOnReadTable(base_table, key_cols, self.fold_every)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit the groups each batch updated."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.is_stateful:
                self.store(batch_df, batch_id)
                return
            # Materialize the batch, or every action on it would reload and update the state store.
            with staged(self.spark, batch_df) as staged_df:
                self.store(staged_df, batch_id)

        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
