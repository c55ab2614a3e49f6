"""Load uploaded transaction and log files into catalog tables and run the SQL reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import storage
from tallyhouse.operators.frames import union_with_label
from tallyhouse.reports.warehouse import run_sql_reports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import create_delimited_table, load_table
from tallyhouse.sources.dataset import LOGS_TABLE, TRANSACTIONS_TABLE
from tallyhouse.sources.delimited import LOG_FEED, TRANSACTION_FEED

_OVERVIEW_COLUMN_TYPES = {
    "key_1": "string",
    "key_2": "string",
    "row_count": "bigint",
    "total_amount": "double",
    "avg_amount": "double",
}

# Source columns for each report, in overview column order.
_OVERVIEW_SOURCES = {
    "currency": ("currency", "NULL", "tx_count", "total_amount", "avg_amount"),
    "fraud": ("is_fraud", "NULL", "tx_count", "total_amount", "avg_check"),
    "daily": ("transaction_date", "NULL", "tx_count", "daily_total", "daily_avg"),
    "calendar": ("tx_month", "day_of_week", "tx_count", "total_amount", "NULL"),
    "logs_per_tx": ("transaction_id", "currency", "log_count", "amount", "NULL"),
    "categories": ("category", "NULL", "event_count", "NULL", "NULL"),
    "fraud_categories": ("category", "is_fraud", "event_count", "NULL", "NULL"),
}


def run_warehouse_reports(
    spark: SparkSession,
    transaction_files: str,
    log_files: str,
    table_prefix: str = "default.",
    location: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite both text tables from the input files and return the reports keyed by name.

    The tables are `<table_prefix>transactions_v2` and `<table_prefix>logs_v2`. Missing tables are
    created under `location` or in the catalog's default location. The load is idempotent.
    """
    load_tasks = []
    for table, feed, files in (
        (TRANSACTIONS_TABLE, TRANSACTION_FEED, transaction_files),
        (LOGS_TABLE, LOG_FEED, log_files),
    ):
        qualified_name = table_prefix + table
        create_delimited_table(
            spark, qualified_name, feed, location and storage.join(location, table)
        )
        load_tasks.append(
            partial(load_table, spark, qualified_name, files, feed, "overwrite")
        )
    run_concurrently(spark, *load_tasks)
    return run_sql_reports(
        spark, table_prefix + TRANSACTIONS_TABLE, table_prefix + LOGS_TABLE
    )


def build_report_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the seven reports into a DataFrame with one row per report and group."""

    def align_schema(name: str) -> DataFrame:
        column_mappings = zip(_OVERVIEW_SOURCES[name], _OVERVIEW_COLUMN_TYPES.items())
        return reports[name].selectExpr(
            *(
                f"CAST({source} AS {data_type}) AS {target}"
                for source, (target, data_type) in column_mappings
            )
        )

    return union_with_label("report", {name: align_schema(name) for name in reports})
