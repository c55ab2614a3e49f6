"""Keyed Parquet tables for streaming, where each micro-batch appends only its changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import storage
from tallyhouse.operators.frames import empty_dataframe
from tallyhouse.sinks.commits import CommitLog

_BATCH = "_batch"


class BatchFolders:
    """Commit logs under `path` for per-batch `changes` and periodic `compacted` snapshots."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.changes = CommitLog(spark, storage.join(path, "changes"))
        self.compacted = CommitLog(spark, storage.join(path, "compacted"))

    def needed(self, before: int | None = None) -> tuple[list[str], list[str]]:
        """Return the latest snapshot path, if any, and later change paths below batch `before`."""
        end = float("inf") if before is None else before
        snapshots = self.compacted.folders()
        start = max((batch for batch in snapshots if batch < end), default=-1)
        changes = [
            path
            for batch, path in self.changes.folders().items()
            if start < batch < end
        ]
        return [snapshots[start]] if start >= 0 else [], changes

    def obsolete_paths(self) -> list[str]:
        """Return the paths not required by readers or by a replay of the last batch."""
        groups = (
            *self.needed(),
            *self.needed(before=max(self.changes.folders(), default=0)),
        )
        retained_paths = [path for group in groups for path in group]
        return self.compacted.all_except(retained_paths) + self.changes.all_except(
            retained_paths
        )


class ChangeLog:
    """A keyed change log in which the row from the latest batch is current for each key.

    Every `compact_every` batches the log is compacted into a full snapshot, so a reader opens at
    most that many directories however long the stream has run. `schema` is a DDL string. Files are
    sorted by `sort_by`, which enables data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        compact_every: int = 50,
    ) -> None:
        self.spark = spark
        self.keys = keys
        self.sort_by = sort_by
        self.compact_every = compact_every
        self._stored_schema = f"{schema}, {_BATCH} bigint"
        self._folders = BatchFolders(spark, path)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.current(self.versions())

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the unmerged row versions from batches with an ID below `before`.

        A batch that reads only earlier batches gets the same input on replay. Filter the result
        to the relevant keys before calling `current`, so that only those rows are shuffled.
        """
        snapshot_paths, change_paths = self._folders.needed(before)
        if not snapshot_paths + change_paths:
            return empty_dataframe(self.spark, self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(
            *snapshot_paths, *change_paths
        )

    def current(self, versions: DataFrame) -> DataFrame:
        """Merge `versions` into one row per key."""
        values = [name for name in versions.columns if name not in (*self.keys, _BATCH)]
        return versions.groupBy(*self.keys).agg(
            *(self._merge(name).alias(name) for name in values)
        )

    def publish(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes, one row per key. Republishing a batch is idempotent."""
        self._store(self._folders.changes, batch_id, changes)
        _, uncompacted_paths = self._folders.needed(before=batch_id + 1)
        if len(uncompacted_paths) >= self.compact_every:
            snapshot = self.current(self.versions(before=batch_id + 1))
            self._store(self._folders.compacted, batch_id, snapshot)

    def _merge(self, column: str) -> Column:
        return F.max_by(column, _BATCH)

    def _store(self, commit_log: CommitLog, batch_id: int, df: DataFrame) -> None:
        batch_df = df.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
        if self.sort_by:
            batch_df = batch_df.sortWithinPartitions(*self.sort_by)
        commit_log.publish(batch_id, batch_df)


class AdditiveChangeLog(ChangeLog):
    """A `ChangeLog` whose batches publish increments, which are summed per key on read."""

    def _merge(self, column: str) -> Column:
        return F.sum(column)
