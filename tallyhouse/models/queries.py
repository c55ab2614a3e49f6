"""Entry points that run each model on a directory of Parquet tables.

The default dates hold out the end of 2025 for out-of-time evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    anomalies,
    forecast,
    fraud_score,
    log_categories,
    recommendations,
    segments,
)
from tallyhouse.sources.dataset import Dataset

CUTOFF = date(2025, 7, 1)
FIRST_HISTORY_DAY = date(2024, 1, 1)
LAST_HISTORY_DAY = date(2025, 12, 3)


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the fraud probability of each transaction on or after the cutoff."""
    dataset = Dataset(spark, data_dir)
    return fraud_score.compute_fraud_scores(dataset.transactions, dataset.logs, cutoff)


def tx_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by anomaly score and report the main reason for each."""
    dataset = Dataset(spark, data_dir)
    return anomalies.compute_anomaly_scores(dataset.transactions, dataset.logs)


def log_category_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a category for each message that is uncategorized or logged from the cutoff on."""
    return log_categories.predict_categories(Dataset(spark, data_dir).logs, cutoff)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group paying users into four segments by order count and mean order value."""
    return segments.segment_users(Dataset(spark, data_dir).orders)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products to each user with a purchase before the cutoff."""
    dataset = Dataset(spark, data_dir)
    return recommendations.recommend(dataset.orders, dataset.items, cutoff)


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_HISTORY_DAY,
    last_day: date = LAST_HISTORY_DAY,
) -> DataFrame:
    """Forecast daily order count and value for the four weeks after `last_day`."""
    return forecast.forecast_orders(
        Dataset(spark, data_dir).orders, first_day, last_day
    )
