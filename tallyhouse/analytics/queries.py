"""Entry points that run each analytics query on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    customers,
    estimates,
    fraud,
    products,
    rings,
    trails,
    trends,
)
from tallyhouse.analytics.currencies import volume_in_base_currency
from tallyhouse.sources.dataset import Dataset


def fraud_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by currency, year and month, with subtotals."""
    return trends.fraud_rollup(Dataset(spark, data_dir).transactions)


def tx_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per currency with rolling 7-day, running and week-ago totals."""
    return trends.daily_trend(Dataset(spark, data_dir).transactions)


def tx_volume_in_base_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume converted to US dollars at the exchange rate as of each date."""
    dataset = Dataset(spark, data_dir)
    return volume_in_base_currency(dataset.transactions, dataset.rates)


def fraud_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fraud rates, flagging spikes of at least 3x the prior four weeks' rate."""
    return trends.fraud_spike_days(Dataset(spark, data_dir).transactions)


def tx_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling transaction counts and prior fraud counts per user and active day."""
    return fraud.user_velocity(Dataset(spark, data_dir).transactions)


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical charges to a user on the same day under different transaction ids."""
    return fraud.double_charges(Dataset(spark, data_dir).transactions)


def log_category_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift for each log category."""
    dataset = Dataset(spark, data_dir)
    return fraud.category_lift(dataset.transactions, dataset.logs)


def linked_user_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users connected by shared devices and count the fraud users in each."""
    dataset = Dataset(spark, data_dir)
    return rings.linked_user_rings(dataset.transactions, dataset.logs)


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each user to the nearest user with known fraud."""
    dataset = Dataset(spark, data_dir)
    return rings.fraud_exposure(dataset.transactions, dataset.logs)


def tx_log_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's first and last log events and longest gap between events."""
    return trails.timelines(Dataset(spark, data_dir).logs)


def log_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of transitions between log categories."""
    return trails.category_transitions(Dataset(spark, data_dir).logs)


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of transactions that were authenticated, then paid, then settled."""
    return trails.payment_funnel(Dataset(spark, data_dir).logs)


def log_message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log messages into patterns by masking numbers and codes."""
    return trails.message_patterns(Dataset(spark, data_dir).logs)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 of order value by month and payment status."""
    return customers.order_value_percentiles(Dataset(spark, data_dir).orders)


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new paying users."""
    return customers.cohort_retention(Dataset(spark, data_dir).orders)


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each paying user."""
    return customers.rfm_scores(Dataset(spark, data_dir).orders)


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments, fraud, orders and cancellations in one row per user."""
    dataset = Dataset(spark, data_dir)
    return customers.user_overview(dataset.transactions, dataset.orders)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by paid revenue."""
    dataset = Dataset(spark, data_dir)
    return products.top_products_by_month(dataset.orders, dataset.items)


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by paid revenue and compute the cumulative revenue share."""
    dataset = Dataset(spark, data_dir)
    return products.revenue_concentration(dataset.orders, dataset.items)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least three paid orders, with their lift."""
    dataset = Dataset(spark, data_dir)
    return products.product_pairs(dataset.orders, dataset.items)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    dataset = Dataset(spark, data_dir)
    return products.copurchase_rank(dataset.orders, dataset.items)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct paying users."""
    return estimates.active_users(Dataset(spark, data_dir).transactions)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of transaction amount by currency and fraud flag."""
    return estimates.amount_quantiles(Dataset(spark, data_dir).transactions)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction, user and product ids that account for at least 0.2% of their table."""
    dataset = Dataset(spark, data_dir)
    return estimates.dominant_keys(dataset.transactions, dataset.logs, dataset.items)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and paid orders for each product."""
    dataset = Dataset(spark, data_dir)
    return estimates.product_reach(dataset.orders, dataset.items)
