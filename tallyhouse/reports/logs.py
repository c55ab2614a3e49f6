"""Log event counts, standalone and joined to transactions.

Transaction ids can be duplicated in both tables, and the joined reports count every matching pair.
To avoid join fan-out, transactions are pre-aggregated by id and logs are weighted by that count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.top import top_n

_TRANSACTION_COLUMNS = ("transaction_id", "amount", "currency")


def log_counts(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return `log_count` per transaction id, amount and currency, unsorted.

    Logs with a null `log_id` are ignored, and transactions without logs get a count of 0.
    """
    tx_counts = transactions.groupBy(*_TRANSACTION_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    event_counts = logs.groupBy("transaction_id").agg(F.count("log_id").alias("logs"))
    return lookup_join(tx_counts, event_counts, "transaction_id", "left").selectExpr(
        *_TRANSACTION_COLUMNS, "copies * coalesce(logs, 0) AS log_count"
    )


def logs_per_tx(
    transactions: DataFrame, logs: DataFrame, limit: int | None = 20
) -> DataFrame:
    """Return the top transactions by log count, breaking ties by id, amount and currency."""
    return top_n(
        log_counts(transactions, logs),
        [F.desc("log_count"), *_TRANSACTION_COLUMNS],
        limit,
    )


def top_log_categories(logs: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the most frequent log categories, including logs with no matching transaction."""
    counts = logs.groupBy("category").count().withColumnRenamed("count", "event_count")
    return top_n(counts, [F.desc("event_count"), "category"], limit)


def log_categories_by_fraud(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Count log events by category and their transaction's raw fraud flag, sorting fraud first."""
    tx_counts = transactions.groupBy("transaction_id", "is_fraud").agg(
        F.count("*").alias("copies")
    )
    return (
        logs.join(tx_counts, "transaction_id")
        .groupBy("category", "is_fraud")
        .agg(F.sum("copies").alias("event_count"))
        .orderBy(F.desc("is_fraud"), F.desc("event_count"), "category")
    )
