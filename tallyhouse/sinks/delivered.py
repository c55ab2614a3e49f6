"""Merge-on-read upserts of late and corrected rows, without rewriting a large table each time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.frames import empty_dataframe, union_all
from tallyhouse.operators.upsert import latest_by_key, anti_join_by_key
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.changelog import BatchFolders


class MergeOnReadTable:
    """A table stored as an initial load, written once, plus the upserts from each delivery.

    The key is the schema's first column. Upserted rows keep their `batch_no` and `arrival_id`, and
    the highest pair supersedes all other rows for that key, even if deliveries arrive out of order.
    After `compact_every` deliveries the table is compacted into a full snapshot, so readers open a
    bounded number of directories. Each delivery is committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compact_every: int = 100,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = schema.names[:1]
        self.compact_every = compact_every
        self._stored_schema = schemas.with_delivery_fields(schema)
        self._folders = BatchFolders(spark, path)

    def exists(self) -> bool:
        """Return whether the initial load has been committed."""
        return self._folders.compacted.newest() is not None

    def create_if_absent(self, initial_load: DataFrame) -> None:
        """Create the table from `initial_load` if it does not exist."""
        if not self.exists():
            self._folders.compacted.publish(0, initial_load.select(*self.schema.names))

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later deliveries."""
        return self._current().select(*self.schema.names)

    def winners(self, deliveries: DataFrame) -> DataFrame:
        """Return the latest row per key in `deliveries`, unless the table has a newer version."""
        latest = latest_by_key(deliveries, self.keys, schemas.DELIVERY_ORDER)
        if not self._newest_number():
            return latest
        version = F.struct(*schemas.DELIVERY_ORDER)
        existing = self._delivered_rows(*self._folders.needed()).select(
            F.col(self.keys[0]).alias("held_key"), version.alias("held_version")
        )
        keys_match = F.col(self.keys[0]).eqNullSafe(F.col("held_key"))
        return latest.join(
            existing, keys_match & (F.col("held_version") > version), "left_anti"
        )

    def add(self, updates: DataFrame, initial_load: DataFrame | None = None) -> None:
        """Commit a delivery's `updates`, as returned by `winners`. This is idempotent.

        A missing table is created concurrently from `initial_load`, which is committed first.
        """
        if initial_load is None and not self.exists():
            raise ValueError("The table needs a first load before any delivery")
        version = self._newest_number() + 1
        commit_log = self._folders.changes
        attempt_name, _ = run_concurrently(
            self.spark,
            lambda: commit_log.write(
                version, updates.select(*self._stored_schema.names)
            ),
            lambda: self.create_if_absent(initial_load),
        )
        commit_log.commit(attempt_name)
        if len(self._folders.needed()[1]) >= self.compact_every:
            self._folders.compacted.publish(version, self._current())

    def _newest_number(self) -> int:
        return max(
            [0, *self._folders.changes.folders(), *self._folders.compacted.folders()]
        )

    def _current(self) -> DataFrame:
        snapshot_paths, change_paths = self._folders.needed()
        # Initial load rows have no version and are stored in separate files from upserted rows.
        initial_load = self._read(snapshot_paths).filter("batch_no IS NULL")
        updates = self._delivered_rows(snapshot_paths, change_paths)
        return union_all(
            [
                anti_join_by_key(initial_load, self._read(change_paths), self.keys),
                latest_by_key(updates, self.keys, schemas.DELIVERY_ORDER),
            ]
        )

    def _delivered_rows(
        self, snapshot_paths: list[str], change_paths: list[str]
    ) -> DataFrame:
        return self._read(snapshot_paths + change_paths).filter("batch_no IS NOT NULL")

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(*paths)
