"""Sessionization of logs by transaction to detect bursts of activity, such as retry storms.

Spark's session windows either drop events behind a watermark or re-emit every session after each
batch. This module uses the stored sessions as state instead: each batch is merged with the
sessions of its own transactions, and only changed sessions are written.
"""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import time_bucket_index
from tallyhouse.operators.frames import union_with_label
from tallyhouse.sinks.changelog import ChangeLog
from tallyhouse.streaming.runner import StreamSettings
from tallyhouse.workspace import Scratch

_SESSION_KEY = "transaction_id"
_MAX_DAY_RANGES = 8


class SessionStore:
    """Maintains the sessions of every transaction in `folder`.

    Inactivity longer than `gap` starts a new session. A late event may extend a session or merge
    two, regardless of their age. Do not change `gap` once `folder` contains sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        self.spark = spark
        self.gap = gap
        self.sessions = ChangeLog(
            spark,
            folder,
            f"{_SESSION_KEY} string, first_time timestamp_ntz, last_time timestamp_ntz, "
            "event_count bigint",
            keys=[_SESSION_KEY, "first_time"],
            sort_by=["first_time"],
        )

    def start(self, logs: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that updates the sessions from the `logs` stream."""
        return settings.start(self.spark, logs.writeStream.foreachBatch(self.add_batch))

    def read(self, min_events: int = 5) -> DataFrame:
        """Return the sessions with at least `min_events` events, including open sessions."""
        return self.sessions.read().filter(F.col("event_count") >= max(min_events, 1))

    def add_batch(self, logs: DataFrame, batch_id: int) -> None:
        """Merge one batch into the stored sessions. Replaying a batch is idempotent."""
        with Scratch(self.spark) as scratch:
            buckets, metrics = scratch.materialize_measured(
                self._slots(logs), days=F.collect_set(F.col("first_time").cast("date"))
            )
            candidates = self.sessions.versions(before=batch_id).filter(
                self._near(metrics["days"])
            )
            # Rows per transaction are bounded by the time span on both sides, so a plain join is
            # not skewed, and merging the versions can reuse its partitioning.
            matched = candidates.join(buckets, _SESSION_KEY, "left_semi")
            stored = self.sessions.current(matched).filter("event_count > 0")
            self.sessions.publish(self._changes(stored, buckets), batch_id)

    def _slots(self, logs: DataFrame) -> DataFrame:
        """Pre-aggregate events into time buckets of length `gap`, which cannot span two sessions.

        This limits a hot transaction to one row per time bucket before any sorting.
        """
        bucket = time_bucket_index("event_time", int(self.gap.total_seconds())).alias(
            "slot"
        )
        return (
            logs.dropna(subset=[_SESSION_KEY, "event_time"])
            .groupBy(_SESSION_KEY, bucket)
            .agg(
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                F.count("*").alias("event_count"),
            )
            .drop("slot")
        )

    def _near(self, days: list[date]) -> Column:
        """Build a predicate for sessions that could merge with a bucket starting on any of `days`.

        Sessions are stored in time order, so Parquet skips the history outside these ranges.
        """
        margin = 2 * self.gap
        overlaps = (
            (F.col("last_time") >= _midnight(start) - margin)
            & (F.col("first_time") <= _midnight(end) + (timedelta(days=1) + margin))
            for start, end in _coalesce_date_ranges(days)
        )
        return reduce(or_, overlaps, F.lit(False))

    def _changes(self, stored: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus a zero-count tombstone for each one merged away."""
        # On tied start times the stored row sorts first, so its key is updated, not also tombstoned.
        time_window = Window.partitionBy(_SESSION_KEY).orderBy(
            "first_time", F.col("origin") == "new"
        )
        prev_max_end = F.max("last_time").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = F.coalesce(
            F.col("first_time") > prev_max_end + self.gap, F.lit(True)
        )
        session_window = Window.partitionBy(_SESSION_KEY, "session_no")
        intervals = (
            union_with_label("origin", {"stored": stored, "new": buckets})
            .withColumn("opens", is_session_start)
            .withColumn("session_no", F.count_if("opens").over(time_window))
            .withColumns(
                {
                    "changed": F.bool_or(F.col("origin") == "new").over(session_window),
                    "session_end": F.max("last_time").over(session_window),
                    "session_events": F.sum("event_count").over(session_window),
                }
            )
        )
        return intervals.filter("changed AND (opens OR origin = 'stored')").selectExpr(
            _SESSION_KEY,
            "first_time",
            "if(opens, session_end, last_time) AS last_time",
            "if(opens, session_events, 0) AS event_count",
        )


def _coalesce_date_ranges(days: list[date]) -> list[tuple[date, date]]:
    """Cover `days` with at most `_MAX_DAY_RANGES` date ranges, split at the largest gaps."""
    sorted_days = sorted(days)
    if not sorted_days:
        return []
    gaps_by_size = sorted(
        zip(sorted_days, sorted_days[1:]), key=lambda pair: pair[0] - pair[1]
    )
    largest_gaps = sorted(gaps_by_size[: _MAX_DAY_RANGES - 1])
    bounds = [
        sorted_days[0],
        *(day for pair in largest_gaps for day in pair),
        sorted_days[-1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _midnight(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")
