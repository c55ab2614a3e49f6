"""Distinct counts, quantiles and heavy hitters computed with fixed-size sketches.

Each task aggregates its rows into mergeable sketches, so raw values are never shuffled.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite
from tallyhouse.operators.days import carry_forward
from tallyhouse.operators.frames import union_with_label, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import find_hot_keys
from tallyhouse.reports.orders import PAID, filter_by_status
from tallyhouse.reports.transactions import tx_count

# 2**13 HyperLogLog registers: a standard error of 1.2% in at most 8 KB, exact for small sets.
_HLL_LG_CONFIG_K = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

_SKEWED_ORDER_ROWS = 100


def active_users(transactions: DataFrame) -> DataFrame:
    """Estimate distinct paying users per day and over a trailing 30-day window.

    The 30-day estimate merges the daily sketches, so each transaction is read only once.
    """
    daily_sketches = (
        transactions.dropna(subset="transaction_date")
        .groupBy("transaction_date")
        .agg(tx_count(), _hll_sketch_agg("user_id").alias("users"))
    )
    return (
        carry_forward(daily_sketches, "transaction_date", days=29)
        .groupBy("transaction_date")
        .agg(
            F.expr("max(if(age = 0, tx_count, NULL)) AS tx_count"),
            F.expr("max(if(age = 0, hll_sketch_estimate(users), NULL)) AS users_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_30d"),
        )
        .dropna(subset="tx_count")
    )


def amount_quantiles(
    transactions: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles by currency and raw fraud flag, without interpolation."""
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        transactions.filter(is_finite("amount"))
        .groupBy("currency", "is_fraud")
        .agg(
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_cols = {
        f"p{percent}": F.col("values")[i] for i, percent in enumerate(percents)
    }
    return quantiles.withColumns(percentile_cols).drop("values")


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.002) -> DataFrame:
    """Return the values of `key` that occur in at least `min_share` of rows with a non-null key.

    The first pass builds a Misra-Gries summary of 2 / `min_share` candidates, with no false
    negatives. The second pass counts only those candidates, so the reported counts are exact.
    """
    key_values = df.select(F.col(key).alias("key_value")).dropna()
    summary = key_values.stat.freqItems(["key_value"], min_share / 2).toDF("candidates")
    candidates = summary.select(F.explode("candidates").alias("key_value"))
    return (
        key_values.join(F.broadcast(candidates), "key_value", "left_semi")
        .groupBy("key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", key_values.agg(F.count("*")).scalar())
        .filter(
            F.col("estimated_rows") >= F.col("total_rows") * Decimal(str(min_share))
        )
    )


def dominant_keys(
    transactions: DataFrame, logs: DataFrame, items: DataFrame
) -> DataFrame:
    """Find heavy hitters: transactions in logs, users in transactions and products in items."""
    return union_with_label(
        "key_kind",
        {
            "transaction": heavy_hitters(logs, "transaction_id"),
            "user": heavy_hitters(transactions, "user_id"),
            "product": heavy_hitters(items, "product_id"),
        },
    )


def product_reach(
    orders: DataFrame, items: DataFrame, skew_threshold: int = _SKEWED_ORDER_ROWS
) -> DataFrame:
    """Return exact units and estimated distinct buyers and orders per product, for paid orders.

    An order id can appear with many users. Its buyers are aggregated into one sketch before the
    join to avoid fan-out against its line items. Guests are not counted as buyers.
    """
    paid_orders = filter_by_status(orders, PAID)
    order_sketches = paid_orders.groupBy("order_id").agg(
        F.count("*").alias("copies"),
        _hll_sketch_agg("nullif(user_id, '')").alias("buyers"),
    )
    # Large sketches are slow to merge, so pre-aggregate each skewed order to one row per product.
    # There are at most 1,000 skewed orders, which caps the broadcast at 8 MB.
    is_skewed = F.col("order_id").isin(
        find_hot_keys(paid_orders, "order_id", skew_threshold)
    )
    skewed_items = (
        items.filter(is_skewed)
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
        .join(F.broadcast(order_sketches.filter(is_skewed)), "order_id")
    )
    return (
        union_all(
            [
                lookup_join(items.filter(~is_skewed), order_sketches, "order_id"),
                skewed_items,
            ]
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(quantity * copies)").alias("total_qty"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_count"),
            F.hll_sketch_estimate(_hll_sketch_agg("order_id")).alias("order_count"),
        )
    )


def _hll_sketch_agg(expr: str) -> Column:
    # Hash values first because the sketch would otherwise skip empty strings.
    return F.expr(
        f"hll_sketch_agg(nvl2({expr}, xxhash64({expr}), NULL), {_HLL_LG_CONFIG_K})"
    )
