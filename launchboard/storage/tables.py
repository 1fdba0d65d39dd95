"""Single-writer tables, each stored as a plain Parquet folder that any engine can read."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchboard.session import enable_concurrent_writers
from launchboard.storage import files


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


class StoredTable:
    """A Parquet table at ``<root>/<name>``, read with an explicit schema."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        self.spark = spark
        self.path = f"{root}/{name}"
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self._scan([self.path] if files.exists(self.spark, self.path) else [])

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*paths).selectExpr(*self.schema.names)


class FullRefreshTable(StoredTable):
    """A table that is always rebuilt in full."""

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        df.to(self.schema).write.mode("overwrite").parquet(self.path)
        return self.read()


class PartitionedTable(StoredTable):
    """A table that is overwritten per partition, never as a whole."""

    partition_column: str
    inner_columns: tuple[str, ...] = ()

    def create(self, df: DataFrame) -> None:
        """Write the initial data. Raise ``FileExistsError`` if the table already has partitions."""
        if self._partition_values(self.path):
            raise FileExistsError(f"The table {self.path} already exists.")
        self._writer(df, "append").parquet(self.path)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = self._laid_out(df).write.partitionBy(
            self.partition_column, *self.inner_columns
        )
        return writer.mode(mode).option("partitionOverwriteMode", "dynamic")

    def _partition_path(self, value: object, base_path: str | None = None) -> str:
        return f"{base_path or self.path}/{self.partition_column}={value}"

    def _partition_values(self, base_path: str) -> list[str]:
        prefix = f"{self.partition_column}="
        names = files.list_names(self.spark, base_path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _read_partitions(self, values: Iterable[str]) -> DataFrame:
        existing_values = set(values).intersection(self._partition_values(self.path))
        return self._scan(
            [self._partition_path(value) for value in existing_values],
            basePath=self.path,
        )


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by snapshot date, so that each date can be overwritten independently.

    Tasks use concurrent writers, with one open file per date. Sorting by date first would make each
    task buffer all of its rows, at many times their Parquet size.
    """

    partition_column = "snapshot_date"

    def create(self, df: DataFrame) -> None:
        """Write the initial data, rebalancing if the date count reaches the open writer limit."""
        if df.select(
            self.partition_column
        ).distinct().count() >= enable_concurrent_writers(self.spark):
            df = df.hint("rebalance", self.partition_column)
        super().create(df)

    def dates(self) -> list[date]:
        """List the partition dates in ascending order without reading any data."""
        return [
            date.fromisoformat(value) for value in self._partition_values(self.path)
        ]

    def read_dates(self, days: Collection[date]) -> DataFrame:
        """Read the given dates without listing files in any other partition."""
        return self._read_partitions(map(str, days))

    def latest(self) -> DataFrame:
        """Read the latest date partition."""
        return self.read_dates(self.dates()[-1:])

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving all others untouched.

        Old data is removed only after all new files are complete, so a failed load can be rerun.
        """
        enable_concurrent_writers(self.spark)
        self._writer(df, "overwrite").parquet(self.path)


class BatchPartitionedTable(PartitionedTable):
    """A table partitioned by snapshot date and then by streaming ``batch`` ID."""

    partition_column = "snapshot_date"
    inner_columns = ("batch",)

    def read_dates(self, days: Collection[date]) -> DataFrame:
        """Read all batch partitions for the given dates."""
        return self._read_partitions(map(str, days))

    def replace_slices(self, df: DataFrame) -> None:
        """Overwrite the (date, batch) partitions present in ``df``."""
        self._writer(df, "overwrite").parquet(self.path)
