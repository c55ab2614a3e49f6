"""Build and publish Parquet marts from uploaded transaction and log files."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import storage
from tallyhouse.operators.frames import union_with_label
from tallyhouse.quality.audit import audit_tables
from tallyhouse.reports.logs import (
    log_categories_by_fraud,
    logs_per_tx,
    top_log_categories,
)
from tallyhouse.reports.transactions import (
    tx_by_currency,
    tx_by_fraud_flag,
    tx_by_month_weekday,
    tx_daily,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.marts import publish_marts
from tallyhouse.sources.dataset import LOGS_TABLE, TRANSACTIONS_TABLE, register_views
from tallyhouse.sources.delimited import (
    LOG_FEED,
    TRANSACTION_FEED,
    Feed,
    read_delimited,
)
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)


class PublishedResults(NamedTuple):
    """The marts and reports written by a run, keyed by name."""

    marts: dict[str, DataFrame]
    reports: dict[str, DataFrame]


def build_marts(transactions: DataFrame, logs: DataFrame) -> dict[str, DataFrame]:
    """Build the four marts consumed by downstream teams, keyed by directory name."""
    return {
        "agg_currency": tx_by_currency(transactions),
        "agg_fraud": tx_by_fraud_flag(transactions),
        "agg_daily": tx_daily(transactions),
        "agg_top_categories": top_log_categories(logs, limit=None),
    }


def run_transaction_marts(
    spark: SparkSession,
    transaction_files: str,
    log_files: str,
    output_dir: str,
    view_prefix: str = "",
) -> PublishedResults:
    """Overwrite the marts in `output_dir`, and other reports and an audit in `<output_dir>/reports`.

    The input files are parsed once into Parquet, which all eight outputs then scan. The inputs are
    also registered as the SQL views `<view_prefix>transactions_v2` and `<view_prefix>logs_v2`.
    """

    def load_feed(path: str, feed: Feed) -> DataFrame:
        return materialize(
            read_delimited(spark, path, feed.schema, feed.sep, feed.header)
        )

    transactions, logs = run_concurrently(
        spark,
        lambda: load_feed(transaction_files, TRANSACTION_FEED),
        lambda: load_feed(log_files, LOG_FEED),
    )
    inputs = {TRANSACTIONS_TABLE: transactions, LOGS_TABLE: logs}
    register_views(**{view_prefix + name: df for name, df in inputs.items()})

    reports = {
        "inputs": audit_tables(inputs),
        "month_weekday": tx_by_month_weekday(transactions),
        "logs_per_tx": logs_per_tx(transactions, logs),
        "categories_by_fraud": log_categories_by_fraud(transactions, logs),
    }
    published = PublishedResults(
        *run_concurrently(
            spark,
            lambda: publish_marts(build_marts(transactions, logs), output_dir),
            lambda: publish_marts(reports, storage.join(output_dir, "reports")),
        )
    )
    for audit_row in published.reports["inputs"].take(len(inputs)):
        log.info(
            "%s: %d rows (%s)",
            audit_row.table_name,
            audit_row.row_count,
            audit_row.schema_ddl,
        )
    return published


def build_mart_overview(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four marts into a DataFrame with one row per mart and group."""
    overview_columns = ("group_key", "row_count", "total_amount", "avg_amount")

    def align_schema(mart: DataFrame) -> DataFrame:
        df = mart.toDF(*overview_columns[: len(mart.columns)])
        return df.withColumn("group_key", df.group_key.cast("string"))

    return union_with_label(
        "mart", {name: align_schema(mart) for name, mart in marts.items()}
    )
