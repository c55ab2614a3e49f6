"""Commands for the streaming jobs.

Without `--interval`, a command processes the available files, returns the current result and
exits. With `--interval`, it runs until stopped.
"""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.cli.command import (
    DATA_OPTION,
    OUTPUT_OPTION,
    Results,
    command,
    option,
    required_option,
    serving_options,
    get_serving_target,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.hidden import report_hidden_uploads
from tallyhouse.streaming.bursts import SessionStore
from tallyhouse.streaming.logs import (
    HourlyCounts,
    start_deduplication,
    start_fraud_feed,
)
from tallyhouse.streaming.orders import PaidProductRevenue, StatusTotals
from tallyhouse.streaming.runner import StreamSettings, read_parquet_stream
from tallyhouse.streaming.transactions import start_daily_replica, start_file_ingest

_REPORT_INTERVAL_SECONDS = 600

_STREAM_OPTIONS = (
    required_option("--inbox", "folder in which new files appear"),
    required_option("--checkpoint", "folder in which the stream keeps its progress"),
    option("--interval", "such as '1 minute'; default: catch up and end"),
    option("--files-per-batch", "most files to take at once", type=int),
    option("--state-partitions", "fixed at the first start", type=int),
)


@command(*_STREAM_OPTIONS, OUTPUT_OPTION)
def stream_ingest(spark: SparkSession, args: Namespace) -> Results:
    """Append incoming transaction CSV files to a typed table."""
    query = start_file_ingest(
        spark,
        args.inbox,
        args.output,
        _build_stream_settings(args),
        files_per_batch=args.files_per_batch,
    )
    _await_termination(spark, args, query)
    return {}


@command(*_STREAM_OPTIONS, serving_options)
def stream_daily(spark: SparkSession, args: Namespace) -> Results:
    """Update the serving table from incoming Parquet transaction files."""
    transactions = _read_inbox_stream(spark, args, schemas.TRANSACTIONS)
    target = get_serving_target(spark, args)
    _await_termination(
        spark,
        args,
        start_daily_replica(transactions, target, _build_stream_settings(args)),
    )
    return {}


@command(*_STREAM_OPTIONS, OUTPUT_OPTION)
def stream_dedup(spark: SparkSession, args: Namespace) -> Results:
    """Write deduplicated records from incoming Parquet log files."""
    logs = _read_inbox_stream(spark, args, schemas.LOGS)
    _await_termination(
        spark,
        args,
        start_deduplication(logs, args.output, _build_stream_settings(args)),
    )
    return {}


@command(*_STREAM_OPTIONS, DATA_OPTION, OUTPUT_OPTION)
def stream_fraud_feed(spark: SparkSession, args: Namespace) -> Results:
    """Write the incoming logs that belong to known fraudulent transactions."""
    logs = _read_inbox_stream(spark, args, schemas.LOGS)
    transactions = Dataset(spark, args.data).transactions
    _await_termination(
        spark,
        args,
        start_fraud_feed(logs, transactions, args.output, _build_stream_settings(args)),
    )
    return {}


@command(*_STREAM_OPTIONS, OUTPUT_OPTION)
def stream_hourly(spark: SparkSession, args: Namespace) -> Results:
    """Count incoming logs by hour and category."""
    job = HourlyCounts(spark, args.output)
    _await_termination(
        spark,
        args,
        job.start(
            _read_inbox_stream(spark, args, schemas.LOGS), _build_stream_settings(args)
        ),
    )
    return {"hourly_counts": job.read()}


@command(*_STREAM_OPTIONS, OUTPUT_OPTION)
def stream_bursts(spark: SparkSession, args: Namespace) -> Results:
    """Sessionize incoming logs by transaction to detect bursts of activity."""
    job = SessionStore(spark, args.output)
    _await_termination(
        spark,
        args,
        job.start(
            _read_inbox_stream(spark, args, schemas.LOGS), _build_stream_settings(args)
        ),
    )
    return {"bursts": job.read()}


@command(*_STREAM_OPTIONS, OUTPUT_OPTION)
def stream_status_totals(spark: SparkSession, args: Namespace) -> Results:
    """Maintain totals by payment status from incoming order updates."""
    job = StatusTotals(spark, args.output)
    _await_termination(
        spark,
        args,
        job.start(
            _read_inbox_stream(spark, args, schemas.ORDER_UPDATES),
            _build_stream_settings(args),
        ),
    )
    return {"status_totals": job.read()}


@command(
    *_STREAM_OPTIONS,
    required_option("--item-inbox", "like --inbox, for the order items"),
    OUTPUT_OPTION
)
def stream_product_revenue(spark: SparkSession, args: Namespace) -> Results:
    """Maintain paid revenue by product from incoming orders and items."""
    job = PaidProductRevenue(spark, args.output)
    items = read_parquet_stream(
        spark, args.item_inbox, schemas.ORDER_ITEMS, args.files_per_batch
    )
    query = job.start(
        _read_inbox_stream(spark, args, schemas.ORDERS),
        items,
        _build_stream_settings(args),
    )
    _await_termination(spark, args, query, args.item_inbox)
    return {"product_revenue": job.read()}


def _await_termination(
    spark: SparkSession, args: Namespace, query: StreamingQuery, *inboxes: str
) -> None:
    """Wait for the query to terminate, periodically reporting hidden files that it skips."""
    while not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
        for inbox in (args.inbox, *inboxes):
            report_hidden_uploads(spark, inbox)


def _build_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.state_partitions)


def _read_inbox_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> DataFrame:
    return read_parquet_stream(spark, args.inbox, schema, args.files_per_batch)
