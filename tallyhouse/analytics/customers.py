"""Customer analytics: spend, retention, and combined payment and order activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import HALF_EVEN, is_finite
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import exact_percentiles
from tallyhouse.reports.orders import CANCELLED, PAID, order_measures, filter_by_status
from tallyhouse.reports.transactions import fraud_count
from tallyhouse.workspace import materialize

# Sentinel value that the shop writes when the order date is unknown.
UNKNOWN_DATE = date(1970, 1, 1)

_QUINTILES = (20, 40, 60, 80)


def get_registered_paid_orders(orders: DataFrame) -> DataFrame:
    """Return paid orders, excluding guest orders (empty user id)."""
    return filter_by_status(orders, PAID).filter("user_id != ''")


def order_value_percentiles(
    orders: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of order value by month and payment status."""
    valid_orders = orders.filter(is_finite("total_amount")).withColumn(
        "order_month", F.trunc("order_date", "month")
    )
    group_cols = ["order_month", "payment_status"]
    percentiles = exact_percentiles(valid_orders, group_cols, "total_amount", percents)
    return percentiles.withColumnRenamed("value_count", "order_count")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention of paying users, with cohorts based on the first paid month."""
    active_months = (
        get_registered_paid_orders(orders)
        .filter(F.col("order_date") != UNKNOWN_DATE)
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
        .selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS active_month"
        )
    )
    month_offset = F.expr(
        "12 * (year(active_month) - year(cohort_month)) + month(active_month) - month(cohort_month)"
    )
    activity = active_months.groupBy(
        "cohort_month", month_offset.alias("month_offset")
    ).agg(F.count("*").alias("active_users"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.expr("active_users / cohort_size")
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quintile scores, 1 to 5, per paying user.

    Ties get the same score, and 5 means most recent or highest. To avoid a global ranking, each
    score is 1 plus the number of exact quintile boundaries below the user's value.
    """
    user_metrics = materialize(
        get_registered_paid_orders(orders)
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order_date"), *order_measures("total_spent")
        )
    )
    measures = {
        "recency_score": F.expr("double(unix_date(last_order_date))"),
        "frequency_score": F.expr("double(order_count)"),
        "monetary_score": F.expr("coalesce(total_spent, double('-Infinity'))"),
    }
    unpivoted = user_metrics.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    quintiles = exact_percentiles(unpivoted, ["measure"], "value", _QUINTILES).collect()
    boundaries = {
        row.measure: [row[f"p{percent}"] for percent in _QUINTILES] for row in quintiles
    }
    scores = {
        name: sum(
            ((value > bound).cast("int") for bound in boundaries.get(name, [])),
            F.lit(1),
        )
        for name, value in measures.items()
    }
    return user_metrics.withColumns(scores)


def user_overview(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize payments, fraud, orders, cancellations and activity dates for each user.

    The two tables are unioned and aggregated once to avoid join fan-out.
    """
    payment_events = transactions.selectExpr(
        "user_id", "transaction_date AS day", "true AS is_payment", "is_fraud"
    )
    order_events = orders.selectExpr(
        "user_id",
        "order_date AS day",
        "true AS is_order",
        f"payment_status = '{CANCELLED}' AS is_cancelled",
        f"if(payment_status = '{PAID}', total_amount, NULL) AS paid",
    )
    return (
        union_all([payment_events, order_events])
        .filter("user_id != ''")
        .groupBy("user_id")
        .agg(
            F.count("is_payment").alias("tx_count"),
            fraud_count(),
            F.count("is_order").alias("order_count"),
            F.count_if("is_cancelled").alias("cancelled_count"),
            HALF_EVEN.total("paid").alias("paid_total"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
