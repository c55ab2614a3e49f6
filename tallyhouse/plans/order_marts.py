"""Load uploaded order and item files into sorted tables and build the order reports."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas, storage
from tallyhouse.operators.frames import union_with_label
from tallyhouse.reports.orders import (
    items_by_status,
    orders_by_status,
    orders_daily,
    top_products,
    top_users,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.clustered import ClusteredTable
from tallyhouse.sources.catalog import LoadCounts, admitted, load_measures
from tallyhouse.sources.dataset import ITEMS_TABLE, ORDERS_TABLE, Dataset
from tallyhouse.sources.delimited import ITEM_FEED, ORDER_FEED, Feed, read_feed
from tallyhouse.workspace import materialize_measured

log = logging.getLogger(__name__)

# Maps each report's monetary columns to their common names in the overview.
_OVERVIEW_COLUMN_MAP = {
    "daily_total": "total_sum",
    "total_spent": "total_sum",
    "items_total": "total_sum",
    "product_revenue": "total_sum",
    "avg_order_amount": "avg_amount",
    "avg_order": "avg_amount",
    "avg_unit_price": "avg_amount",
}


class OrderMarts(NamedTuple):
    """A run's per-table load counts and the reports built from the updated tables."""

    loads: dict[str, LoadCounts]
    reports: dict[str, DataFrame]


def orders_table(spark: SparkSession, tables_dir: str) -> ClusteredTable:
    """Return the orders table in `tables_dir`, sorted by date and id."""
    path = Dataset(spark, tables_dir).path(ORDERS_TABLE)
    return ClusteredTable(spark, path, schemas.ORDERS, schemas.ORDERS_SORT_KEY)


def items_table(spark: SparkSession, tables_dir: str) -> ClusteredTable:
    """Return the order items table in `tables_dir`, sorted by order id and item id."""
    path = Dataset(spark, tables_dir).path(ITEMS_TABLE)
    return ClusteredTable(
        spark, path, schemas.ORDER_ITEMS, schemas.ORDER_ITEMS_SORT_KEY
    )


def write_sorted_tables(data: Dataset, tables_dir: str) -> dict[str, ClusteredTable]:
    """Overwrite the sorted tables in `tables_dir` with the orders and items from `data`.

    Each append sorts only its own rows, so the files' key ranges overlap over time. Rewriting the
    tables makes the ranges disjoint again.
    """
    spark = data.spark
    if storage.resolve_uri(spark, tables_dir) == storage.resolve_uri(
        spark, data.folder
    ):
        raise ValueError(
            "Tables cannot be sorted into the folder that they are read from"
        )
    orders = orders_table(spark, tables_dir)
    items = items_table(spark, tables_dir)
    run_concurrently(
        spark,
        lambda: orders.overwrite(data.orders),
        lambda: items.overwrite(data.items),
    )
    return {ORDERS_TABLE: orders, ITEMS_TABLE: items}


def append_files(table: ClusteredTable, input_path: str, feed: Feed) -> LoadCounts:
    """Create the table if needed and append the records in `input_path` that match its schema."""
    table.create_if_absent()
    # Sorting scans its input twice, so materialize and count the parsed records first.
    parsed_df, metrics = materialize_measured(
        read_feed(table.spark, input_path, feed), **load_measures()
    )
    table.append(admitted(parsed_df))
    counts = LoadCounts(**metrics)
    log.info("%s: loaded %d lines, rejected %d", table.path, *counts)
    return counts


def run_order_marts(
    spark: SparkSession, orders_path: str, items_path: str, tables_dir: str
) -> OrderMarts:
    """Append the input files to the sorted tables in `tables_dir` and report on the full tables."""
    orders = orders_table(spark, tables_dir)
    items = items_table(spark, tables_dir)
    order_counts, item_counts = run_concurrently(
        spark,
        lambda: append_files(orders, orders_path, ORDER_FEED),
        lambda: append_files(items, items_path, ITEM_FEED),
    )
    load_counts = {ORDERS_TABLE: order_counts, ITEMS_TABLE: item_counts}
    return OrderMarts(load_counts, build_order_reports(orders.read(), items.read()))


def build_order_reports(orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Build the five order reports, keyed by name."""
    return {
        "by_status": orders_by_status(orders),
        "items_by_status": items_by_status(orders, items),
        "daily": orders_daily(orders),
        "top_users": top_users(orders),
        "top_products": top_products(orders, items),
    }


def build_report_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five reports into a DataFrame with one row per report and group."""

    def align_schema(report_df: DataFrame) -> DataFrame:
        key, *metric_cols = report_df.columns
        metric_exprs = (
            f"{name} AS {_OVERVIEW_COLUMN_MAP.get(name, name)}" for name in metric_cols
        )
        return report_df.selectExpr(f"string({key}) AS group_key", *metric_exprs)

    overview_df = union_with_label(
        "report", {name: align_schema(df) for name, df in reports.items()}
    )
    return overview_df.select(
        "report", "group_key", "order_count", "total_qty", "total_sum", "avg_amount"
    )
