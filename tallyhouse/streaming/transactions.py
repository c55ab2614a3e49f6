"""Streaming jobs for transactions: file ingestion and incremental daily aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.replication import SERVING_KEY, KeyedTarget
from tallyhouse.reports.transactions import daily_aggregate
from tallyhouse.sources.delimited import (
    TRANSACTION_FEED,
    Feed,
    csv_options,
    text_schema,
    typed_columns,
)
from tallyhouse.sources.lines import source_file_name
from tallyhouse.streaming.runner import (
    StreamSettings,
    create_parquet_stream_writer,
    create_file_stream_reader,
)


def start_file_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: StreamSettings,
    feed: Feed = TRANSACTION_FEED,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each text file that arrives in `input_dir` into `output_dir` as Parquet, exactly once.

    Fields are cast as in `read_delimited`, and `source_file` holds the name of the input file.
    """
    reader = create_file_stream_reader(
        spark, input_dir, text_schema(feed.schema), files_per_batch
    )
    raw_df = reader.options(**csv_options(feed.sep, feed.header)).load(format="csv")
    typed_df = raw_df.select(
        *typed_columns(feed.schema), source_file_name().alias("source_file")
    )
    return settings.start(spark, create_parquet_stream_writer(typed_df, output_dir))


def start_daily_replica(
    transactions: DataFrame, target: KeyedTarget, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the daily aggregates updated by each batch into `target`.

    The state is one row of unrounded totals per date, so no watermark is needed and late rows are
    always counted. A replayed batch upserts the same rows again.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The upsert reads its input twice; without caching, each read would commit the state again.
        batch_df.persist()
        try:
            target.upsert(batch_df, SERVING_KEY)
        finally:
            batch_df.unpersist()

    writer = (
        daily_aggregate(transactions)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return settings.start(transactions.sparkSession, writer)
