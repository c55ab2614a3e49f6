"""Erase inactive users' transactions and orders, cascading to their logs and order items."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import storage
from tallyhouse.operators.frames import union_with_label, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.marts import publish_mart
from tallyhouse.sources.dataset import (
    ITEMS_TABLE,
    LOGS_TABLE,
    ORDERS_TABLE,
    TRANSACTIONS_TABLE,
    Dataset,
)
from tallyhouse.workspace import materialize_measured

log = logging.getLogger(__name__)

# Each entry is (parent table with a user_id column, child table, join key).
_PARENT_CHILD_TABLES = (
    (TRANSACTIONS_TABLE, LOGS_TABLE, "transaction_id"),
    (ORDERS_TABLE, ITEMS_TABLE, "order_id"),
)


def find_inactive_users(
    transactions: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return each non-empty `user_id` with no transaction or order on or after `cutoff`."""
    activity_df = transactions.selectExpr("user_id", "transaction_date AS day").union(
        orders.select("user_id", "order_date")
    )
    last_activity_df = (
        activity_df.filter("user_id != ''")
        .groupBy("user_id")
        .agg(F.max("day").alias("day"))
    )
    return last_activity_df.filter(F.isnull("day") | (F.col("day") < cutoff)).select(
        "user_id"
    )


def erase_inactive_users(data: Dataset, output_dir: str, cutoff: date) -> DataFrame:
    """Overwrite the four tables in `output_dir` with those in `data`, excluding inactive users.

    A log or item is erased only if it has parent rows and all of them are erased. The input is never
    modified, so a partial run can safely be retried. Returns `kept_rows` and `erased_rows` per
    `table_name` and `link_id` (the transaction or order id).
    """
    spark = data.spark
    written = Dataset(data.spark, output_dir)
    if storage.resolve_uri(spark, output_dir) == storage.resolve_uri(
        spark, data.folder
    ):
        raise ValueError(
            "Tables cannot be erased into the folder that they are read from"
        )
    inactive_df, user_metrics = materialize_measured(
        find_inactive_users(data.transactions, data.orders, cutoff), count=F.count("*")
    )
    run_concurrently(
        spark,
        *(
            partial(_cascade_erase, data, written, inactive_df, *relationship)
            for relationship in _PARENT_CHILD_TABLES
        ),
    )

    remaining_df = union_all([written.transactions, written.orders]).select("user_id")
    if not lookup_join(remaining_df, inactive_df, "user_id", "left_semi").isEmpty():
        raise RuntimeError(f"The tables in {output_dir} still hold an erased user")
    erased_count_exprs = {
        name: F.zeroifnull(
            F.sum(F.when(F.col("table_name") == name, F.col("erased_rows")))
        )
        for name in data.main_tables()
    }
    reconciliation_df, erased_counts = materialize_measured(
        _reconcile_row_counts(data.main_tables(), written.main_tables()),
        **erased_count_exprs,
    )
    log.info(
        "Erased %d users and these numbers of rows: %s",
        user_metrics["count"],
        erased_counts,
    )
    return reconciliation_df


def _cascade_erase(
    data: Dataset,
    written: Dataset,
    users: DataFrame,
    parent: str,
    child: str,
    link: str,
) -> None:
    flagged_df = lookup_join(
        data.table(parent), users.selectExpr("*", "true goes"), "user_id", "left"
    )
    erased_keys_df = (
        flagged_df.groupBy(link)
        .agg(F.bool_and(F.isnotnull("goes")).alias("goes"))
        .filter("goes")
    )
    retained_by_table = {
        child: lookup_join(data.table(child), erased_keys_df, link, "left_anti"),
        parent: flagged_df.filter("goes IS NULL").drop("goes"),
    }
    for name, df in retained_by_table.items():
        publish_mart(df, written.path(name), single_file=False)


def _reconcile_row_counts(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    def build_count_deltas(name: str, join_key: str) -> DataFrame:
        before_df = before[name].selectExpr(
            f"{join_key} AS link_id", "0 AS kept", "1 AS erased"
        )
        return before_df.union(after[name].selectExpr(join_key, "1", "-1"))

    deltas_by_table = {
        name: build_count_deltas(name, join_key)
        for *names, join_key in _PARENT_CHILD_TABLES
        for name in names
    }
    return (
        union_with_label("table_name", deltas_by_table)
        .groupBy("table_name", "link_id")
        .agg(F.sum("kept").alias("kept_rows"), F.sum("erased").alias("erased_rows"))
    )
