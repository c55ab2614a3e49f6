"""Fraud detection signals: user velocity, double charges and log category lift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import is_finite
from tallyhouse.operators.days import calendar_day_window
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reports.transactions import IS_FRAUD, fraud_count, tx_count


def user_velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling transaction counts and prior fraud counts per user and active day.

    No metric uses future dates, so the rows can be used as features without data leakage.
    """
    keys = ["user_id", "transaction_date"]
    daily_counts = (
        transactions.dropna(subset=keys).groupBy(*keys).agg(tx_count(), fraud_count())
    )
    window = calendar_day_window(*keys)
    cumulative_frauds = F.sum("fraud_count").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    previous_date = F.lag("transaction_date").over(window)
    return daily_counts.select(
        *keys,
        "tx_count",
        F.sum("tx_count").over(window.rangeBetween(-6, 0)).alias("count_7d"),
        F.sum("tx_count").over(window.rangeBetween(-29, 0)).alias("count_30d"),
        F.datediff("transaction_date", previous_date).alias("days_since_previous"),
        (cumulative_frauds - F.col("fraud_count")).alias("earlier_frauds"),
    )


def double_charges(transactions: DataFrame) -> DataFrame:
    """Find positive amounts charged to a user on the same day under multiple transaction ids.

    Duplicate records with the same transaction id do not count as a double charge.
    """
    charge_keys = ["user_id", "transaction_date", "currency", "amount"]
    distinct_charges = (
        transactions.filter(is_finite("amount") & (F.col("amount") > 0))
        .select(*charge_keys, "transaction_id")
        .dropna()
        .distinct()
    )
    charge_counts = distinct_charges.groupBy(*charge_keys).agg(
        F.count("*").alias("charge_count"),
        F.min("transaction_id").alias("first_id"),
        F.max("transaction_id").alias("last_id"),
    )
    return charge_counts.filter("charge_count >= 2")


def category_lift(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the transaction fraud rate and `lift` for each log category.

    Lift is the category's fraud rate divided by the overall rate, or null if there is no fraud.
    Transactions are deduplicated by id and count as fraudulent if any of their rows is flagged.
    """
    fraud_labels = (
        transactions.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(F.expr(f"count_if({IS_FRAUD}) > 0").alias("fraudulent"))
    )
    fraud_rate = F.expr("try_divide(count_if(fraudulent), count(*))")
    tx_categories = logs.select("transaction_id", "category").distinct()
    return (
        lookup_join(tx_categories, fraud_labels, "transaction_id")
        .groupBy("category")
        .agg(
            tx_count(),
            F.count_if("fraudulent").alias("fraud_count"),
            fraud_rate.alias("fraud_rate"),
        )
        .withColumn(
            "lift", F.try_divide("fraud_rate", fraud_labels.agg(fraud_rate).scalar())
        )
    )
