"""Commands for the batch jobs: loading, publishing, replication and maintenance."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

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
from tallyhouse.plans import cleaning, corrections, order_upkeep, replication
from tallyhouse.plans.erasure import erase_inactive_users
from tallyhouse.plans.log_archive import LogArchive, maintain_archive
from tallyhouse.plans.nightly import NightlyLoad
from tallyhouse.plans.order_marts import (
    items_table,
    run_order_marts,
    write_sorted_tables,
)
from tallyhouse.plans.sales import publish_sales
from tallyhouse.plans.transaction_marts import run_transaction_marts
from tallyhouse.plans.warehouse_reports import run_warehouse_reports
from tallyhouse.quality.reconciliation import replica_drift
from tallyhouse.quality.validation import (
    quarantine_invalid_lines,
    find_duplicate_uploads,
)
from tallyhouse.reports.dashboard import build_dashboard as chart_datasets
from tallyhouse.sinks.commits import CommitLog
from tallyhouse.sinks.delivered import MergeOnReadTable
from tallyhouse.sinks.marts import publish_mart, publish_marts
from tallyhouse.sinks.retention import obsolete_paths
from tallyhouse.sources.catalog import create_parquet_table, load_table
from tallyhouse.sources.dataset import LOGS_TABLE, Dataset
from tallyhouse.sources.delimited import FEEDS
from tallyhouse.sources.lines import read_numbered_lines

_PAYMENT_FILE_OPTIONS = (
    required_option("--transactions", "uploaded transaction files"),
    required_option("--logs", "uploaded log files"),
)
_FEED_FILE_OPTIONS = (
    required_option("--files", "uploaded files"),
    required_option("--feed", "what the files hold", choices=FEEDS),
)
_DATE_KWARGS = {"type": date.fromisoformat}
_SOURCE_OPTION = required_option(
    "--source", "name of the catalog table of transactions"
)
_QUARANTINE_OPTION = required_option(
    "--quarantine", "folder for rows that cannot be used; it is overwritten"
)


@command(*_PAYMENT_FILE_OPTIONS, OUTPUT_OPTION)
def transaction_marts(spark: SparkSession, args: Namespace) -> Results:
    """Read transaction and log files and publish their marts."""
    published = run_transaction_marts(spark, args.transactions, args.logs, args.output)
    return {**published.marts, **published.reports}


@command(
    *_PAYMENT_FILE_OPTIONS,
    option("--table-prefix", "database and name prefix", default="default."),
    option("--location", "folder for tables that have to be created"),
)
def warehouse_reports(spark: SparkSession, args: Namespace) -> Results:
    """Reload the transaction and log tables from files and run the SQL reports."""
    input_paths = (args.transactions, args.logs)
    return run_warehouse_reports(spark, *input_paths, args.table_prefix, args.location)


@command(
    required_option("--orders", "uploaded order files"),
    required_option("--items", "uploaded item files"),
    DATA_OPTION,
)
def order_marts(spark: SparkSession, args: Namespace) -> Results:
    """Append order and item files to the sorted tables and run the order reports."""
    return run_order_marts(spark, args.orders, args.items, args.data).reports


@command(
    DATA_OPTION,
    OUTPUT_OPTION,
    option("--status", "may be repeated; default: all", action="append"),
)
def dashboard(spark: SparkSession, args: Namespace) -> Results:
    """Publish the three chart datasets of the order dashboard."""
    return publish_marts(
        chart_datasets(Dataset(spark, args.data).orders, args.status), args.output
    )


@command(_SOURCE_OPTION, OUTPUT_OPTION)
def export_daily(spark: SparkSession, args: Namespace) -> Results:
    """Export the daily transaction aggregate as one CSV file."""
    return {"daily": replication.export_daily(spark, args.source, args.output)}


@command(
    _SOURCE_OPTION,
    required_option("--staging", "folder for the CSV hand-off; it is overwritten"),
    serving_options,
    option(
        "--retries",
        "further attempts after a failure",
        type=int,
        default=replication.RETRIES,
    ),
    option(
        "--retry-seconds",
        "pause before each",
        type=float,
        default=replication.RETRY_SECONDS,
    ),
)
def replicate(spark: SparkSession, args: Namespace) -> Results:
    """Upsert the daily transaction aggregate into the serving table."""
    target = get_serving_target(spark, args)
    replication.with_retries(
        lambda: replication.replicate_daily(spark, args.source, args.staging, target),
        args.retries,
        args.retry_seconds,
    )
    return {}


@command(_SOURCE_OPTION, serving_options)
def check_replica(spark: SparkSession, args: Namespace) -> Results:
    """Reconcile the serving table with the source transactions and list mismatched dates."""
    return {
        "drift": replica_drift(
            spark.table(args.source), get_serving_target(spark, args).read()
        )
    }


@command(
    *_FEED_FILE_OPTIONS,
    required_option("--table", "name of the catalog table"),
    required_option(
        "--mode", "add to the rows or replace them", choices=["append", "overwrite"]
    ),
    option("--location", "folder for the table if it has to be created"),
)
def load(spark: SparkSession, args: Namespace) -> Results:
    """Load uploaded files into a catalog table, creating it as Parquet if it does not exist."""
    feed = FEEDS[args.feed]
    create_parquet_table(spark, args.table, feed.schema, args.location)
    load_table(spark, args.table, args.files, feed, args.mode)
    return {}


@command(*_FEED_FILE_OPTIONS, _QUARANTINE_OPTION)
def validate(spark: SparkSession, args: Namespace) -> Results:
    """Quarantine lines that do not match the feed schema and detect duplicate uploads."""
    uploads = {args.feed: read_numbered_lines(spark, args.files)}
    return {
        "faulty_lines": quarantine_invalid_lines(uploads, args.quarantine),
        "repeated_uploads": find_duplicate_uploads(uploads).filter(
            "repeated_lines > 0"
        ),
    }


@command(DATA_OPTION, OUTPUT_OPTION, _QUARANTINE_OPTION)
def merge_corrections(spark: SparkSession, args: Namespace) -> Results:
    """Merge late-arriving and corrected transactions into a versioned table.

    The first run starts from the transactions in --data, later runs from the table in --output.
    """
    dataset = Dataset(spark, args.data)
    target = MergeOnReadTable(spark, args.output, schemas.TRANSACTIONS)
    input_dfs = (dataset.transactions, dataset.deliveries)
    return {
        "changes": corrections.merge_corrections(*input_dfs, target, args.quarantine)
    }


@command(
    DATA_OPTION, required_option("--serving", "folder of the Parquet serving table")
)
def refresh_daily(spark: SparkSession, args: Namespace) -> Results:
    """Incrementally refresh the daily aggregate for the dates affected by corrections.

    --data must include every delivery not yet merged into its transactions table.
    """
    dataset = Dataset(spark, args.data)
    mart = replication.serving_table(spark, args.serving)
    return {
        "daily": corrections.refresh_daily_aggregate(
            dataset.transactions, dataset.deliveries, mart
        )
    }


@command(DATA_OPTION, OUTPUT_OPTION)
def update_orders(spark: SparkSession, args: Namespace) -> Results:
    """Apply incoming order updates to a versioned table.

    The first run starts from the orders in --data, later runs from the table in --output.
    """
    dataset = Dataset(spark, args.data)
    target = MergeOnReadTable(spark, args.output, schemas.ORDERS)
    order_upkeep.apply_order_updates(dataset.orders, dataset.order_updates, target)
    return {"orders": target.read()}


@command(DATA_OPTION, OUTPUT_OPTION)
def status_history(spark: SparkSession, args: Namespace) -> Results:
    """Write each order's payment status history as validity intervals."""
    dataset = Dataset(spark, args.data)
    history = order_upkeep.build_status_history(dataset.orders, dataset.order_updates)
    return {"history": publish_mart(history, args.output, single_file=False)}


@command(
    DATA_OPTION,
    required_option("--output", "data folder whose order items are overwritten"),
)
def remove_copies(spark: SparkSession, args: Namespace) -> Results:
    """Write the order items with exact duplicates from repeated loads removed."""
    items = Dataset(spark, args.data).items
    target = items_table(spark, args.output)
    return {
        "repeated": order_upkeep.deduplicate_table(items, target).filter("copies > 1")
    }


@command(
    DATA_OPTION,
    required_option(
        "--output", "another data folder, whose orders and items are overwritten"
    ),
)
def sort_tables(spark: SparkSession, args: Namespace) -> Results:
    """Rewrite orders and items sorted by key, after appends leave files with overlapping ranges."""
    write_sorted_tables(Dataset(spark, args.data), args.output)
    return {}


@command(
    DATA_OPTION,
    required_option(
        "--source",
        "versioned table of transactions; the first night fills it from --data",
    ),
    required_option(
        "--history", "folder for the figures that each night added or restated"
    ),
    required_option("--night", "number of the night, rising from 0", type=int),
    option(
        "--batch", "batch of the deliveries in --data to apply; default: none", type=int
    ),
    serving_options,
)
def serve_night(spark: SparkSession, args: Namespace) -> Results:
    """Run one nightly load: apply corrections, reload the serving table and record the changes."""
    dataset = Dataset(spark, args.data)
    source = MergeOnReadTable(spark, args.source, schemas.TRANSACTIONS)
    source.create_if_absent(dataset.transactions)
    job = NightlyLoad(
        source, get_serving_target(spark, args), CommitLog(spark, args.history)
    )
    batch_df = (
        None
        if args.batch is None
        else dataset.deliveries.filter(f"batch_no = {args.batch}")
    )
    job.run(args.night, batch_df)
    return {"changes": job.history().filter(f"night_no = {args.night}")}


@command(
    DATA_OPTION,
    OUTPUT_OPTION,
    _QUARANTINE_OPTION,
    option(
        "--first-day",
        "of the accepted period",
        default=cleaning.FIRST_ACCEPTED_DAY,
        **_DATE_KWARGS,
    ),
    option(
        "--last-day",
        "of the accepted period",
        default=cleaning.LAST_ACCEPTED_DAY,
        **_DATE_KWARGS,
    ),
)
def clean_transactions(spark: SparkSession, args: Namespace) -> Results:
    """Write one valid row per transaction and quarantine the rest with a rejection reason."""
    raw_df = Dataset(spark, args.data).transactions
    date_range = (args.first_day, args.last_day)
    _, rejected_df = cleaning.clean_transactions(
        raw_df, args.output, args.quarantine, *date_range
    )
    return {"rejected": rejected_df}


@command(DATA_OPTION, OUTPUT_OPTION, _QUARANTINE_OPTION)
def sales(spark: SparkSession, args: Namespace) -> Results:
    """Publish one row per order line, with the order total allocated across its lines."""
    dataset = Dataset(spark, args.data)
    return {
        "sales": publish_sales(
            dataset.orders, dataset.items, args.output, args.quarantine
        )
    }


@command(
    DATA_OPTION,
    required_option(
        "--output", "another data folder, whose four tables are overwritten"
    ),
    required_option(
        "--cutoff",
        "users stay if they have a row of this date or later",
        **_DATE_KWARGS,
    ),
)
def erase_inactive(spark: SparkSession, args: Namespace) -> Results:
    """Write the tables with inactive users removed, cascading to their logs and order items."""
    row_counts = erase_inactive_users(
        Dataset(spark, args.data), args.output, args.cutoff
    )
    return {"erased": row_counts.filter("erased_rows > 0")}


@command(
    required_option("--archive", "folder of the archive"),
    required_option("--files", "folder of uploaded log files; each name is added once"),
    required_option(
        "--keep-from", "any day of the first month whose logs are kept", **_DATE_KWARGS
    ),
    option("--data", "folder of Parquet tables whose logs are added, once"),
)
def archive_logs(spark: SparkSession, args: Namespace) -> Results:
    """Add logs to the monthly archive and roll up months past retention into daily counts.

    Prints the directories that can then be removed. Nothing is deleted.
    """
    archive = LogArchive(spark, args.archive)
    if args.data:
        archive.add_table(Dataset(spark, args.data).logs, LOGS_TABLE)
    overview = maintain_archive(archive, args.files, args.keep_from)
    for path in archive.obsolete_paths():
        print(path)
    return {"overview": overview}


@command(
    required_option(
        "--folder", "a versioned table, a serving folder or the output of a stream"
    )
)
def list_obsolete(spark: SparkSession, args: Namespace) -> Results:
    """Print the paths of old versions and aborted writes, one per line.

    Nothing is deleted. The paths can be removed, in the order given, while no job uses the folder.
    """
    for path in obsolete_paths(spark, args.folder):
        print(path)
    return {}
