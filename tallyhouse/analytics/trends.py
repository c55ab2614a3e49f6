"""Payment volume and fraud trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import HALF_UP, exact_sum
from tallyhouse.operators.days import calendar_day_window, carry_forward
from tallyhouse.reports.transactions import IS_FRAUD, fraud_count, tx_count


def fraud_rollup(transactions: DataFrame) -> DataFrame:
    """Return fraud count, rate and amount by currency and month, with subtotals and a grand total.

    `rollup_level` (month, year, currency or all) distinguishes rolled-up keys from null data.
    Subtotals are computed from the monthly rows, so the transactions are aggregated only once.
    """
    monthly = transactions.groupBy(
        "currency",
        F.year("transaction_date").alias("tx_year"),
        F.month("transaction_date").alias("tx_month"),
    ).agg(
        tx_count(),
        fraud_count(),
        exact_sum(f"if({IS_FRAUD}, amount, NULL)").alias("lost"),
    )
    level_sql = """
        CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'currency'
             ELSE 'all' END"""
    keys = ("currency", "tx_year", "tx_month")
    # Add a zero-count row so that an empty input still produces a grand total.
    zero_row = transactions.sparkSession.sql("SELECT 0L AS tx_count, 0L AS fraud_count")
    grouped = monthly.unionByName(zero_row, allowMissingColumns=True).rollup(*keys)
    totals = grouped.agg(
        F.expr(level_sql).alias("rollup_level"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("fraud_count").alias("fraud_count"),
        F.expr("try_divide(sum(fraud_count), sum(tx_count))").alias("fraud_rate"),
        HALF_UP.cents("sum(lost)").alias("fraud_amount"),
    )
    return totals.filter("tx_count > 0 OR rollup_level = 'all'").select(
        "rollup_level", *keys, "tx_count", "fraud_count", "fraud_rate", "fraud_amount"
    )


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Return daily volume per currency with its rolling 7-day total, running total and 7-day lag.

    Windows span calendar days, and each total is computed from unrounded amounts before rounding.
    """
    daily = (
        transactions.dropna(subset="transaction_date")
        .groupBy("currency", "transaction_date")
        .agg(exact_sum("amount").alias("volume"))
    )
    window = calendar_day_window("currency", "transaction_date")
    totals = {
        "daily_total": F.col("volume"),
        "total_7d": F.sum("volume").over(window.rangeBetween(-6, 0)),
        "running_total": F.sum("volume").over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        ),
        "week_ago_total": F.sum("volume").over(window.rangeBetween(-7, -7)),
    }
    return daily.withColumns(totals).select(
        "currency",
        "transaction_date",
        *(HALF_UP.cents(name).alias(name) for name in totals),
    )


def fraud_spike_days(
    transactions: DataFrame,
    baseline_days: int = 28,
    factor: int = 3,
    min_frauds: int = 3,
) -> DataFrame:
    """Compare each day's fraud rate with the rate over the preceding `baseline_days`.

    A day is a spike if it has at least `min_frauds` frauds and its rate is at least `factor`
    times the baseline. A day with no rows in its baseline period is never a spike.
    """
    daily = (
        transactions.dropna(subset="transaction_date")
        .groupBy("transaction_date")
        .agg(tx_count(), fraud_count())
    )
    daily_with_baseline = (
        carry_forward(daily, "transaction_date", baseline_days)
        .groupBy("transaction_date")
        .agg(
            F.expr("sum(tx_count) FILTER (WHERE age = 0) AS tx_count"),
            F.expr("sum(fraud_count) FILTER (WHERE age = 0) AS fraud_count"),
            F.expr("sum(tx_count) FILTER (WHERE age > 0) AS earlier_rows"),
            F.expr("sum(fraud_count) FILTER (WHERE age > 0) AS earlier_frauds"),
        )
        .dropna(subset="tx_count")
    )
    # Compare the rates by cross-multiplying. Use decimals because the products can exceed 64 bits.
    meets_threshold_sql = f"""
        CAST(fraud_count AS decimal(19)) * earlier_rows
            >= CAST(earlier_frauds AS decimal(19)) * tx_count * {factor}"""
    return daily_with_baseline.selectExpr(
        "transaction_date",
        "tx_count",
        "fraud_count",
        "fraud_count / tx_count AS fraud_rate",
        "earlier_frauds / earlier_rows AS baseline_rate",
        f"coalesce(fraud_count >= {min_frauds} AND {meets_threshold_sql}, false) AS is_spike",
    )
