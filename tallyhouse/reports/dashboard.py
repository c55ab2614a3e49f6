"""Datasets for the order dashboard: three charts that share a payment status filter.

In every function, `statuses` lists the statuses to include; None includes all orders.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import HALF_EVEN, exact_sum
from tallyhouse.operators.frames import union_with_label
from tallyhouse.operators.top import top_n_per_group
from tallyhouse.reports.orders import (
    CANCELLED,
    PAID,
    PENDING,
    order_measures,
    orders_daily,
    top_users,
)

StatusFilter = Sequence[str] | None

# Status filter that excludes cancelled orders.
ACTIVE_ORDER_STATUSES = (PAID, PENDING)


def revenue_by_date(orders: DataFrame, statuses: StatusFilter = None) -> DataFrame:
    """Return `revenue` per order date for the bar chart."""
    daily_totals = orders_daily(_filter_by_statuses(orders, statuses))
    return daily_totals.selectExpr("order_date", "daily_total AS revenue")


def status_share(orders: DataFrame, statuses: StatusFilter = None) -> DataFrame:
    """Return each status's share of order count and revenue for the pie chart.

    A share is null when its denominator is zero.
    """
    status_totals = (
        _filter_by_statuses(orders, statuses)
        .groupBy("payment_status")
        .agg(*order_measures("total_sum"))
    )
    grand_totals = status_totals.agg(
        F.struct(
            F.sum("order_count").alias("orders"),
            HALF_EVEN.total("total_sum").alias("revenue"),
        )
    )
    return (
        status_totals.withColumn("whole", grand_totals.scalar())
        .selectExpr(
            *status_totals.columns,
            "try_divide(order_count, whole.orders) AS order_share",
            "try_divide(total_sum, whole.revenue) AS revenue_share",
        )
        .orderBy(F.desc("total_sum"), "payment_status")
    )


def top_spenders(
    orders: DataFrame, statuses: StatusFilter = None, limit: int = 10
) -> DataFrame:
    """Return the top users by `total_spent` for the ranking chart."""
    return top_users(_filter_by_statuses(orders, statuses), limit).select(
        "user_id", "total_spent"
    )


def build_dashboard(
    orders: DataFrame, statuses: StatusFilter = None
) -> dict[str, DataFrame]:
    """Build all three chart datasets with the same status filter, keyed by chart name."""
    return {
        "revenue_by_date": revenue_by_date(orders, statuses),
        "status_share": status_share(orders, statuses),
        "top_users": top_spenders(orders, statuses),
    }


def build_chart_points(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the `build_dashboard` datasets into a DataFrame with one row per chart and label."""
    projections = {
        "revenue_by_date": ["string(order_date) AS label", "revenue"],
        "status_share": [
            "payment_status AS label",
            "total_sum AS revenue",
            "order_count",
            "order_share",
            "revenue_share",
        ],
        "top_users": ["user_id AS label", "total_spent AS revenue"],
    }
    return union_with_label(
        "chart",
        {name: charts[name].selectExpr(*projections[name]) for name in projections},
    )


def top_spenders_by_selection(
    orders: DataFrame,
    status_options: Sequence[str] = (CANCELLED, PAID, PENDING),
    limit: int = 10,
) -> DataFrame:
    """Rank the top spenders for every status filter selection in one pass over the orders.

    The selections are `all`, which includes every order, and each non-empty subset of
    `status_options`, named by joining its statuses with `+`.
    """
    # Per-user subtotals: one bucket per status option, plus `part_0` for all other statuses.
    option_index = F.array_position(
        F.lit(list(status_options)), F.col("payment_status")
    )
    buckets = range(len(status_options) + 1)
    user_subtotals = (
        orders.withColumn("option_no", F.coalesce(option_index, F.lit(0)))
        .groupBy("user_id")
        .agg(
            *(F.expr(f"bool_or(option_no = {n})").alias(f"has_{n}") for n in buckets),
            *(
                exact_sum(f"if(option_no = {n}, total_amount, NULL)").alias(f"part_{n}")
                for n in buckets
            ),
        )
    )

    selections = {"all": tuple(buckets)}
    for size in buckets[1:]:
        for subset in combinations(buckets[1:], size):
            selections["+".join(status_options[n - 1] for n in subset)] = subset
    entries = F.array(
        *(_selection_entry(name, subset) for name, subset in selections.items())
    )
    spending = user_subtotals.select("user_id", F.inline(entries)).filter("has_orders")

    sort_order = [F.desc("total_spent"), "user_id"]
    ranked = top_n_per_group(spending, "selection", sort_order, limit, rank="user_rank")
    return ranked.select("selection", "user_rank", "user_id", "total_spent")


def _selection_entry(name: str, buckets: Sequence[int]) -> Column:
    has_amount = " OR ".join(f"part_{n} IS NOT NULL" for n in buckets)
    total = " + ".join(f"coalesce(part_{n}, 0)" for n in buckets)
    return F.struct(
        F.lit(name).alias("selection"),
        F.expr(" OR ".join(f"has_{n}" for n in buckets)).alias("has_orders"),
        HALF_EVEN.cents(f"if({has_amount}, {total}, NULL)").alias("total_spent"),
    )


def _filter_by_statuses(orders: DataFrame, statuses: StatusFilter) -> DataFrame:
    return (
        orders
        if statuses is None
        else orders.filter(F.col("payment_status").isin(*statuses))
    )
