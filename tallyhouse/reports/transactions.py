"""Transaction count and volume reports.

Counts include duplicate rows and rows with a null amount, while averages ignore null amounts.
Amounts are summed across currencies without conversion. Each report is a single aggregation with
a map-side combine, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import HALF_UP

# Currencies included in the currency report.
ACCEPTED_CURRENCIES = ("USD", "EUR", "RUB")

# Only a flag value of 1 indicates fraud; other values and null do not.
IS_FRAUD = "is_fraud = 1"


def tx_count() -> Column:
    """Return an aggregate expression that counts transaction rows."""
    return F.count("*").alias("tx_count")


def fraud_count() -> Column:
    """Return an aggregate expression that counts rows flagged as fraud."""
    return F.count_if(F.expr(IS_FRAUD)).alias("fraud_count")


def tx_by_currency(
    transactions: DataFrame, currencies: Sequence[str] = ACCEPTED_CURRENCIES
) -> DataFrame:
    """Return the count, total and average amount per accepted currency, highest total first."""
    filtered = transactions.filter(F.col("currency").isin(*currencies))
    totals = filtered.groupBy("currency").agg(
        *_volume_measures("total_amount", "avg_amount")
    )
    return totals.orderBy(F.desc("total_amount"), "currency")


def tx_by_fraud_flag(transactions: DataFrame) -> DataFrame:
    """Return the count, total and average amount per raw `is_fraud` value."""
    totals = transactions.groupBy("is_fraud").agg(
        *_volume_measures("total_amount", "avg_check")
    )
    return totals.orderBy("is_fraud")


def tx_daily(transactions: DataFrame) -> DataFrame:
    """Return the count, total and average amount per date in the input, sorted by date."""
    return tx_daily_fraud(transactions).drop("fraud_count")


def tx_daily_fraud(transactions: DataFrame) -> DataFrame:
    """Return the `tx_daily` report with a fraud count for each date."""
    return daily_aggregate(transactions).orderBy("transaction_date")


def daily_aggregate(transactions: DataFrame) -> DataFrame:
    """Compute the unsorted `tx_daily_fraud` aggregate for a batch or streaming DataFrame."""
    measures = _volume_measures("daily_total", "daily_avg")
    return transactions.groupBy("transaction_date").agg(*measures, fraud_count())


def tx_by_month_weekday(transactions: DataFrame) -> DataFrame:
    """Return the count and total amount by month and weekday (Sunday is 1), across all years."""
    date_parts = {"tx_month": F.month, "day_of_week": F.dayofweek}
    keys = [
        extract("transaction_date").alias(name) for name, extract in date_parts.items()
    ]
    return (
        transactions.groupBy(*keys)
        .agg(*_volume_measures("total_amount"))
        .orderBy(*date_parts)
    )


def _volume_measures(total_alias: str, mean_alias: str | None = None) -> list[Column]:
    measures = [tx_count(), HALF_UP.total("amount").alias(total_alias)]
    if mean_alias is not None:
        measures.append(HALF_UP.mean("amount").alias(mean_alias))
    return measures
