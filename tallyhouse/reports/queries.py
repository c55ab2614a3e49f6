"""Entry points that run the standard reports on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import dashboard, logs, orders, transactions, warehouse
from tallyhouse.sources.dataset import Dataset, register_views


def tx_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, total and mean amount for USD, EUR and RUB."""
    return transactions.tx_by_currency(Dataset(spark, data_dir).transactions)


def tx_by_fraud_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, total and mean amount by fraud flag."""
    return transactions.tx_by_fraud_flag(Dataset(spark, data_dir).transactions)


def tx_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, total and mean amount per day."""
    return transactions.tx_daily(Dataset(spark, data_dir).transactions)


def tx_daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction metrics, including the fraud count."""
    return transactions.tx_daily_fraud(Dataset(spark, data_dir).transactions)


def tx_by_month_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and total amount by month of year and day of week."""
    return transactions.tx_by_month_weekday(Dataset(spark, data_dir).transactions)


def logs_per_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 transactions by log count."""
    dataset = Dataset(spark, data_dir)
    return logs.logs_per_tx(dataset.transactions, dataset.logs)


def top_log_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 log categories by event count."""
    return logs.top_log_categories(Dataset(spark, data_dir).logs)


def log_categories_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log events by category and fraud flag."""
    dataset = Dataset(spark, data_dir)
    return logs.log_categories_by_fraud(dataset.transactions, dataset.logs)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log events by category and fraud flag via SQL views `payments` and `payment_logs`."""
    dataset = Dataset(spark, data_dir)
    register_views(payments=dataset.transactions, payment_logs=dataset.logs)
    return warehouse.run_sql_report(
        spark, "fraud_categories", "payments", "payment_logs"
    )


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, total and mean amount by payment status."""
    return orders.orders_by_status(Dataset(spark, data_dir).orders)


def items_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, quantity, item revenue and mean unit price by payment status."""
    dataset = Dataset(spark, data_dir)
    return orders.items_by_status(dataset.orders, dataset.items)


def orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and total amount per day."""
    return orders.orders_daily(Dataset(spark, data_dir).orders)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by total order amount."""
    return orders.top_users(Dataset(spark, data_dir).orders)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue from paid orders."""
    dataset = Dataset(spark, data_dir)
    return orders.top_products(dataset.orders, dataset.items)


def dash_revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's revenue-by-date chart data for all orders."""
    return dashboard.revenue_by_date(Dataset(spark, data_dir).orders)


def dash_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's status pie chart data for all orders."""
    return dashboard.status_share(Dataset(spark, data_dir).orders)


def dash_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's top-users chart data for all orders."""
    return dashboard.top_spenders(Dataset(spark, data_dir).orders)


def dash_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of all three charts, filtered to paid and pending orders."""
    charts = dashboard.build_dashboard(
        Dataset(spark, data_dir).orders, dashboard.ACTIVE_ORDER_STATUSES
    )
    return dashboard.build_chart_points(charts).selectExpr(
        "chart", "label", "revenue AS value"
    )


def dash_top_users_all_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-users chart data for each of the eight status filter selections."""
    return dashboard.top_spenders_by_selection(Dataset(spark, data_dir).orders)
