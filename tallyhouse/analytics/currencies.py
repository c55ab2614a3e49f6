"""Payment volume in a base currency. The standard reports sum amounts without conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    MONEY_DECIMAL_TYPE,
    HALF_UP,
    exact_sum,
    is_finite,
    count_finite,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.reports.transactions import tx_count

BASE_CURRENCY = "USD"


def volume_in_base_currency(
    transactions: DataFrame, rates: DataFrame, base_currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return daily volume, converted at the latest exchange rate as of each transaction date.

    Non-positive rates are ignored. If a day has multiple rates, the highest `rate_id` is used.
    `carried_count` counts amounts converted at a forward-filled rate. `no_rate_count` counts
    amounts with no rate, which are excluded from `base_total`. The base currency always has rate 1.

    Amounts are pre-aggregated by date and currency before the rate lookup, so the number of rows
    sorted in each window partition is bounded by the number of dates.
    """
    daily_totals = transactions.groupBy("currency", "transaction_date").agg(
        tx_count(),
        count_finite("amount").alias("amounts"),
        exact_sum("amount").alias("volume"),
    )
    daily_rates = (
        rates.dropna(subset=["rate_date", "currency"])
        .filter(
            is_finite("rate")
            & (F.col("rate") > 0)
            & (F.col("currency") != base_currency)
        )
        .groupBy("currency", "rate_date")
        .agg(F.max_by("rate", "rate_id").alias("rate"))
        .selectExpr(
            "currency",
            "rate_date AS transaction_date",
            "struct(rate_date, rate) AS quote",
        )
    )
    as_of_window = Window.partitionBy("currency").orderBy("transaction_date")
    totals_with_rates = (
        union_all([daily_totals, daily_rates])
        .withColumn("quote", F.max("quote").over(as_of_window))
        .filter("tx_count IS NOT NULL")
        .withColumn(
            "rate",
            F.when(F.col("currency") == base_currency, 1.0).otherwise(
                F.col("quote.rate")
            ),
        )
    )
    # Spark would round the product of two decimals, so scale both to integer micros first.
    to_micros_sql = (
        f"CAST(CAST({{}} AS {MONEY_DECIMAL_TYPE}) * 1000000 AS decimal(38, 0))"
    )
    product_sql = f"{to_micros_sql.format('volume')} * {to_micros_sql.format('rate')}"
    return totals_with_rates.groupBy("transaction_date").agg(
        F.sum("tx_count").alias("tx_count"),
        F.expr("sum(if(rate IS NOT NULL, amounts, 0)) AS converted_count"),
        F.expr(
            "sum(if(quote.rate_date < transaction_date, amounts, 0)) AS carried_count"
        ),
        F.expr("sum(if(rate IS NULL, amounts, 0)) AS no_rate_count"),
        HALF_UP.cents(f"round(sum({product_sql}), -10) * 0.000001 * 0.000001").alias(
            "base_total"
        ),
    )
