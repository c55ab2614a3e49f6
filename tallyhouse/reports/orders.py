"""Count and revenue reports for shop orders and order items.

Rows are not deduplicated, so an order stored twice has its items counted twice. As in the log
reports, orders are pre-aggregated by id to avoid join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import HALF_EVEN, exact_revenue, exact_sum, count_finite
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.top import top_n

# Payment statuses assigned by the shop. Any other value is reported unchanged.
PAID = "paid"
PENDING = "pending"
CANCELLED = "cancelled"


def filter_by_status(orders: DataFrame, status: str = PAID) -> DataFrame:
    """Return the orders whose payment status exactly matches `status`."""
    return orders.filter(F.col("payment_status") == status)


def order_measures(total_alias: str, mean_alias: str | None = None) -> list[Column]:
    """Build aggregates for `order_count`, total amount and, given `mean_alias`, mean amount."""
    measures = [
        F.count("*").alias("order_count"),
        HALF_EVEN.total("total_amount").alias(total_alias),
    ]
    if mean_alias is not None:
        measures.append(HALF_EVEN.mean("total_amount").alias(mean_alias))
    return measures


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Return order count, total and mean amount per payment status, highest total first."""
    totals = orders.groupBy("payment_status").agg(
        *order_measures("total_sum", "avg_order_amount")
    )
    return totals.orderBy(F.desc("total_sum"), "payment_status")


def orders_daily(orders: DataFrame) -> DataFrame:
    """Return order count and total amount per order date across all statuses, sorted by date."""
    return (
        orders.groupBy("order_date")
        .agg(*order_measures("daily_total"))
        .orderBy("order_date")
    )


def top_users(orders: DataFrame, limit: int | None = 10) -> DataFrame:
    """Return the top users by total order amount across all statuses, breaking ties by id."""
    totals = orders.groupBy("user_id").agg(*order_measures("total_spent", "avg_order"))
    return top_n(totals, [F.desc("total_spent"), "user_id"], limit)


def items_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return distinct order count, quantity, item revenue and mean unit price per payment status.

    Orders without items are excluded. The mean is over order lines and is not weighted by quantity.
    """
    order_counts = orders.groupBy("order_id", "payment_status").agg(
        F.count("*").alias("copies")
    )
    item_totals = items.groupBy("order_id").agg(
        F.sum("quantity").alias("units"),
        exact_revenue("unit_price", "quantity").alias("revenue"),
        exact_sum("unit_price").alias("price_sum"),
        count_finite("unit_price").alias("prices"),
    )
    mean_price = HALF_EVEN.quotient("sum(price_sum * copies)", "sum(prices * copies)")
    return (
        order_counts.join(item_totals, "order_id")
        .groupBy("payment_status")
        .agg(
            F.count("*").alias("order_count"),
            F.expr("sum(units * copies)").alias("total_qty"),
            HALF_EVEN.cents("sum(revenue * copies)").alias("items_total"),
            mean_price.alias("avg_unit_price"),
        )
        .orderBy(F.desc("items_total"), "payment_status")
    )


def product_sales(
    orders: DataFrame, items: DataFrame, status: str = PAID, by: Sequence[str] = ()
) -> DataFrame:
    """Return quantity and revenue per product for orders with the given status, unsorted.

    `by` lists additional columns of `orders` to group by.
    """
    order_counts = (
        filter_by_status(orders, status)
        .groupBy("order_id", *by)
        .agg(F.count("*").alias("copies"))
    )
    return (
        lookup_join(items, order_counts, "order_id")
        .groupBy(*by, "product_id")
        .agg(
            F.expr("sum(quantity * copies)").alias("total_qty"),
            exact_revenue("unit_price", "quantity * copies").alias("product_revenue"),
        )
        .withColumn("product_revenue", HALF_EVEN.cents("product_revenue"))
    )


def top_products(
    orders: DataFrame, items: DataFrame, status: str = PAID, limit: int | None = 10
) -> DataFrame:
    """Return the top products by revenue for orders with the given status, breaking ties by id."""
    sales = product_sales(orders, items, status)
    return top_n(sales, [F.desc("product_revenue"), "product_id"], limit)
