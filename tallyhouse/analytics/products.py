"""Product sales rankings and market basket analysis, based on paid orders only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.pagerank import pagerank
from tallyhouse.operators.top import top_n_per_group
from tallyhouse.reports.orders import PAID, product_sales, filter_by_status
from tallyhouse.session import run_concurrently
from tallyhouse.workspace import materialize


def top_products_by_month(
    orders: DataFrame, items: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each month's top products by revenue, ranked from 1 with ties broken by id."""
    orders_with_month = orders.withColumn("order_month", F.trunc("order_date", "month"))
    sales = product_sales(orders_with_month, items, by=["order_month"])
    order_by = [F.desc("product_revenue"), "product_id"]
    return top_n_per_group(
        sales, "order_month", order_by, limit, rank="product_rank"
    ).select(
        "order_month", "product_rank", "product_id", "total_qty", "product_revenue"
    )


def revenue_concentration(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the revenue rank and cumulative revenue share of products with positive revenue."""
    product_revenue = (
        product_sales(orders, items).filter("product_revenue > 0").drop("total_qty")
    )
    ranked = with_running_totals(
        product_revenue,
        keys=[],
        order=[F.desc("product_revenue"), "product_id"],
        values={
            "products": F.lit(1),
            "revenue": F.col("product_revenue").cast("decimal(38, 2)"),
        },
    )
    return ranked.selectExpr(
        "product_id",
        "product_revenue",
        "running_products AS product_rank",
        "double(running_revenue) / double(overall_revenue) AS cumulative_share",
    )


def build_baskets(order_ids: DataFrame, items: DataFrame) -> DataFrame:
    """Materialize distinct (`basket`, `item`) pairs for unique order ids, skipping empty items."""
    line_items = lookup_join(
        items.filter("product_id != ''"), order_ids, "order_id", "left_semi"
    )
    return materialize(
        line_items.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )


def build_paid_baskets(orders: DataFrame, items: DataFrame) -> Baskets:
    """Build baskets from all paid orders."""
    return Baskets(
        build_baskets(
            filter_by_status(orders, PAID).select("order_id").distinct(), items
        )
    )


def product_pairs(
    orders: DataFrame, items: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products bought together in at least `min_orders` orders.

    `lift` is the ratio of observed co-purchases to the number expected under independence.
    """
    baskets = build_paid_baskets(orders, items)
    lift = (
        F.expr("double(shared)")
        * baskets.count
        / F.expr("double(baskets_a) * baskets_b")
    )
    return baskets.frequent_pairs(min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        lift.alias("lift"),
    )


def copurchase_rank(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each product's neighbor count and PageRank in the co-purchase graph."""
    baskets = build_paid_baskets(orders, items)
    scores, neighbor_counts = run_concurrently(
        orders.sparkSession,
        lambda: pagerank(baskets),
        lambda: materialize(baskets.neighbor_counts()),
    )
    return scores.join(neighbor_counts, "item").selectExpr(
        "item AS product_id", "neighbors AS neighbor_count", "score"
    )
