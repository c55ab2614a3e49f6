"""Parquet tables clustered by a composite key, so that range scans skip most of the data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import storage
from tallyhouse.sinks.commits import CommitLog


@dataclass(frozen=True)
class ClusteredTable:
    """A table in which each write adds files that are range-partitioned and sorted by `keys`.

    Keys need not be unique. Parquet min/max statistics serve as the index.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def create_if_absent(self) -> None:
        """Create an empty, readable table if it does not exist."""
        storage.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.spark.read.schema(self.schema).parquet(self._files())

    def append(self, df: DataFrame) -> None:
        """Append `df` without rewriting existing files."""
        self._sorted(df).write.parquet(self._files(), mode="append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from this table.

        A non-empty table gets a new version alongside the old data, visible only once committed.
        """
        if storage.list_names(self.spark, self.path):
            commit_log = CommitLog(self.spark, self.path)
            commit_log.publish(commit_log.next_number(), self._sorted(df))
        else:
            self.append(df)

    def _files(self) -> str:
        return CommitLog(self.spark, self.path).newest() or self.path

    def _sorted(self, df: DataFrame) -> DataFrame:
        # The two extra range columns spread a hot key across adjacent files: the hash separates
        # distinct rows, and the input partition ID separates exact duplicates.
        columns = self.schema.names
        return (
            df.select(*columns, F.spark_partition_id().alias("_input"))
            .repartitionByRange(*self.keys, F.xxhash64(*columns), "_input")
            .drop("_input")
            .sortWithinPartitions(*self.keys)
        )
