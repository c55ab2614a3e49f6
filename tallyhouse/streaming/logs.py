"""Streaming jobs for log events: deduplication, hourly counts and a feed of fraud-related logs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.fingerprints import digest
from tallyhouse.functions.times import truncate_to_hour
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reports.transactions import IS_FRAUD
from tallyhouse.sinks.changelog import ChangeLog
from tallyhouse.streaming.runner import StreamSettings, create_parquet_stream_writer
from tallyhouse.workspace import materialize


def start_deduplication(
    logs: DataFrame, output_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Append the first occurrence of each distinct record to `output_dir` as Parquet.

    Duplicates are dropped no matter how late they arrive, so the on-disk state holds a SHA-256
    digest of all columns for every record. Each task deduplicates locally first, so a heavily
    duplicated record does not skew the partition that its digest is shuffled to.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    deduplicated = (
        logs.mapInArrow(deduplicate_locally, logs.schema)
        .withColumn("digest", digest(*logs.columns))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return settings.start(
        logs.sparkSession,
        create_parquet_stream_writer(deduplicated, output_dir),
        large_state=True,
    )


def start_fraud_feed(
    logs: DataFrame, transactions: DataFrame, output_dir: str, settings: StreamSettings
) -> StreamingQuery:
    """Append the logs of fraudulent transactions, with `user_id`, to `output_dir` as Parquet.

    `transactions` is a static table. It is aggregated to one row per fraudulent transaction, with
    the minimum `user_id`, once per job start rather than once per batch.
    """
    grouped = transactions.filter(IS_FRAUD).groupBy("transaction_id")
    fraud_lookup = materialize(grouped.agg(F.min("user_id").alias("user_id")))
    matched = lookup_join(logs, fraud_lookup, "transaction_id").select(
        *logs.columns, "user_id"
    )
    return settings.start(
        logs.sparkSession, create_parquet_stream_writer(matched, output_dir)
    )


class HourlyCounts:
    """Maintains log event counts per hour and category in `folder`.

    The state is one counter per hour and category, so no watermark is needed: late events are
    still counted, and an outlier timestamp in the far future evicts no state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.counts = ChangeLog(
            spark,
            folder,
            "hour_start timestamp_ntz, category string, event_count bigint",
            keys=["hour_start", "category"],
        )

    def start(self, logs: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that publishes the counts updated by each batch of `logs`."""
        counts = (
            logs.dropna(subset="event_time")
            .groupBy(truncate_to_hour("event_time").alias("hour_start"), "category")
            .agg(F.count("*").alias("event_count"))
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(
            self.counts.publish
        )
        return settings.start(self.spark, writer)

    def read(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        return self.counts.read()
