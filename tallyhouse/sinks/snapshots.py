"""A Parquet table with atomic writes and snapshot isolation for readers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import storage
from tallyhouse.operators.frames import empty_dataframe
from tallyhouse.operators.upsert import upsert_by_key
from tallyhouse.sinks.commits import CommitLog


class SnapshotTable:
    """A table that writes a full snapshot on every change; readers see the latest committed one.

    Suitable for small tables, such as a daily aggregate. Use `MergeOnReadTable` for large ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.versions = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.versions.newest() is not None

    def create_keyed(self, schema: StructType, keys: Sequence[str]) -> None:
        """Declare the upsert `keys`. Raise on duplicate keys or on a column or key mismatch."""
        keys_path = storage.join(self.path, "_keys")
        key_name = ",".join(keys)
        declared_keys = storage.list_names(self.spark, keys_path)
        if schema.names != self.schema.names or declared_keys not in ([], [key_name]):
            raise ValueError(
                f"{self.path} has other columns or another key than {key_name}"
            )
        if not declared_keys:
            if not self.read().groupBy(*keys).count().filter("count > 1").isEmpty():
                raise ValueError(f"{self.path} holds several rows for one {key_name}")
            storage.create_marker(self.spark, storage.join(keys_path, key_name))

    def read(self) -> DataFrame:
        """Return the latest snapshot (empty before the first write), unaffected by later writes."""
        snapshot_path = self.versions.newest()
        if snapshot_path is None:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(snapshot_path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating the table if it does not exist."""
        self.versions.publish(
            self.versions.next_number(), df.select(*self.schema.names)
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `updates` by `keys`, leaving all other rows unchanged."""
        self.replace(upsert_by_key(self.read(), updates, keys))
