"""Entry points for running the batch jobs on a directory of Parquet tables.

Each function writes to a new directory in the shared workspace and reads the result back, so
jobs can be tested on real data without touching a production location.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.frames import union_with_label
from tallyhouse.plans import corrections, order_marts, order_upkeep, transaction_marts
from tallyhouse.plans.cleaning import clean_transactions
from tallyhouse.plans.erasure import erase_inactive_users
from tallyhouse.plans.nightly import NightlyLoad
from tallyhouse.plans.sales import publish_sales
from tallyhouse.reports import dashboard
from tallyhouse.reports.logs import log_counts
from tallyhouse.reports.transactions import daily_aggregate, tx_daily_fraud
from tallyhouse.sinks import marts
from tallyhouse.sinks.clustered import ClusteredTable
from tallyhouse.sinks.commits import CommitLog
from tallyhouse.sinks.delivered import MergeOnReadTable
from tallyhouse.sources.dataset import TRANSACTIONS_TABLE, Dataset
from tallyhouse.workspace import new_temp_path

_EXCHANGE_FILE_COUNT = 4
_ACTIVE_SINCE = date(2025, 1, 1)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four transaction and log marts and return one row per mart and group."""
    data = Dataset(spark, data_dir)
    reports = transaction_marts.build_marts(data.transactions, data.logs)
    return transaction_marts.build_mart_overview(
        marts.publish_marts(reports, new_temp_path(spark, "marts"))
    )


def logs_per_tx_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish log counts per transaction without coalescing to a single file."""
    data = Dataset(spark, data_dir)
    counts_df = log_counts(data.transactions, data.logs)
    return marts.publish_mart(
        counts_df, new_temp_path(spark, "log-counts"), single_file=False
    )


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three chart datasets for paid and pending orders and return one row per point."""
    charts = dashboard.build_dashboard(
        Dataset(spark, data_dir).orders, dashboard.ACTIVE_ORDER_STATUSES
    )
    return dashboard.build_chart_points(
        marts.publish_marts(charts, new_temp_path(spark, "dashboard"))
    )


def clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sorted order and item tables and return row counts per table and sort key."""
    tables = order_marts.write_sorted_tables(
        Dataset(spark, data_dir), new_temp_path(spark, "sorted-tables")
    )
    return union_with_label(
        "table_name",
        {name: _count_by_sort_key(table) for name, table in tables.items()},
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders with their updates applied as last-write-wins upserts."""
    data = Dataset(spark, data_dir)
    table = MergeOnReadTable(spark, new_temp_path(spark, "orders"), schemas.ORDERS)
    order_upkeep.apply_order_updates(data.orders, data.order_updates, table)
    return table.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment status history of each order."""
    data = Dataset(spark, data_dir)
    history_df = order_upkeep.build_status_history(data.orders, data.order_updates)
    return marts.publish_mart(
        history_df, new_temp_path(spark, "status-history"), single_file=False
    )


def repeated_load_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order items without exact duplicates and return each with its `copies` count."""
    target = order_marts.items_table(spark, new_temp_path(spark, "cleaned"))
    return order_upkeep.deduplicate_table(Dataset(spark, data_dir).items, target)


def tx_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions with corrections merged in and return the change per delivered id."""
    data = Dataset(spark, data_dir)
    table = MergeOnReadTable(
        spark, new_temp_path(spark, "transactions"), schemas.TRANSACTIONS
    )
    quarantine_path = new_temp_path(spark, "quarantine")
    return corrections.merge_corrections(
        data.transactions, data.deliveries, table, quarantine_path
    )


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one valid row per transaction, quarantine the rest, and return each record's outcome."""
    output_paths = (new_temp_path(spark, "clean"), new_temp_path(spark, "quarantine"))
    clean_df, rejected_df = clean_transactions(
        Dataset(spark, data_dir).transactions, *output_paths
    )
    return clean_df.union(rejected_df)


def sales_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines with each order's billed amount allocated across them to the cent."""
    data = Dataset(spark, data_dir)
    output_paths = (new_temp_path(spark, "sales"), new_temp_path(spark, "quarantine"))
    return publish_sales(data.orders, data.items, *output_paths)


def inactive_user_erasure_job(
    spark: SparkSession, data_dir: str, cutoff: date = _ACTIVE_SINCE
) -> DataFrame:
    """Write the tables without users inactive since `cutoff`; return kept and erased counts by id."""
    return erase_inactive_users(
        Dataset(spark, data_dir), new_temp_path(spark, "erased"), cutoff
    )


def _count_by_sort_key(table: ClusteredTable) -> DataFrame:
    counts_df = table.read().groupBy(*table.keys).agg(F.count("*").alias("row_count"))
    key_exprs = (
        f"string({key}) AS key_{index}" for index, key in enumerate(table.keys, start=1)
    )
    return counts_df.selectExpr(*key_exprs, "row_count")
