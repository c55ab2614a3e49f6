"""Build the sales table: one row per order line, with its allocated share of the order total."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.money import MONEY_DECIMAL_TYPE, HALF_EVEN, is_finite
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.marts import publish_mart, publish_marts
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

_LINE_COLUMNS = schemas.ORDER_ITEMS.names
_ORDER_COLUMNS = ["user_id", "order_date", "payment_status"]


def publish_sales(
    orders: DataFrame, items: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Run `allocate_bills` on valid lines, overwrite `table_path` and return the written table.

    Exact duplicate rows are dropped. Orders with conflicting rows go to `<quarantine_path>/orders`;
    their lines and any orphan lines go to `<quarantine_path>/items`, each with a `reason`. Orders
    without lines cannot be allocated, so their count and total amount are logged.
    """
    spark = orders.sparkSession
    orders = materialize(orders.distinct())
    order_versions = orders.groupBy("order_id").agg(
        F.count("*").alias("versions"),
        F.min(F.struct(*_ORDER_COLUMNS, "total_amount")).alias("order"),
    )
    order_versions = materialize(
        order_versions.select("order_id", "versions", "order.*")
    )
    lines = materialize(
        lookup_join(items.distinct(), order_versions, "order_id", "left")
    )

    reason_expr = "if(versions > 1, 'conflicting_order', 'unknown_order') AS reason"
    conflicts = order_versions.filter("versions > 1").selectExpr(
        "order_id", reason_expr
    )
    rejected = {
        "orders": lookup_join(orders, conflicts, "order_id"),
        "items": lines.filter("versions IS DISTINCT FROM 1").selectExpr(
            *_LINE_COLUMNS, reason_expr
        ),
    }
    line_order_ids = lines.select("order_id").distinct()
    orders_without_lines = order_versions.filter("versions = 1").join(
        line_order_ids, "order_id", "left_anti"
    )
    sales, _, (unallocated_count, unallocated_cents) = run_concurrently(
        spark,
        lambda: publish_mart(
            allocate_bills(lines.filter("versions = 1")), table_path, single_file=False
        ),
        lambda: publish_marts(rejected, quarantine_path, single_file=False),
        _with_bill_cents(orders_without_lines)
        .agg(F.count("*"), F.zeroifnull(F.sum("bill")))
        .first,
    )
    log.info(
        "%d orders without lines were billed %s in all",
        unallocated_count,
        f"{unallocated_cents / 100:.2f}",
    )
    return sales


def allocate_bills(lines: DataFrame) -> DataFrame:
    """Replace the order-level `total_amount` on each distinct line with a prorated `billed_amount`.

    Lines are weighted by quantity times price, or zero if that is negative or missing. If all
    weights are zero, the total is split equally. Each line gets the increase in the cumulative
    allocation in whole cents, so its error is under a cent and the lines sum to the order total.
    """
    price = F.when(
        is_finite("unit_price") & (F.col("unit_price") > 0), F.col("unit_price")
    )
    price_micros = (F.zeroifnull(price).cast(MONEY_DECIMAL_TYPE) * 1_000_000).cast(
        "decimal(38, 0)"
    )
    running_totals = with_running_totals(
        _with_bill_cents(lines).withColumn("weight", price_micros * F.col("quantity")),
        keys=["order_id"],
        order=[name for name in _LINE_COLUMNS if name != "order_id"],
        values={"weight": F.col("weight"), "lines": F.lit(1)},
    )

    def build_allocation_expr(measure: str, line_weight: str) -> str:
        bounds = (f"running_{measure}", f"(running_{measure} - {line_weight})")
        return " - ".join(f"bill * {bound} DIV overall_{measure}" for bound in bounds)

    cents_expr = f"if(overall_weight > 0, {build_allocation_expr('weight', 'weight')}, {build_allocation_expr('lines', '1')})"
    billed_amount = HALF_EVEN.cents(f"{cents_expr} * 0.01").alias("billed_amount")
    return running_totals.select(*_LINE_COLUMNS, *_ORDER_COLUMNS, billed_amount)


def _with_bill_cents(df: DataFrame) -> DataFrame:
    """Add a `bill` column holding `total_amount` in whole cents, rounded half to even."""
    amount = F.when(is_finite("total_amount"), F.col("total_amount")).cast(
        MONEY_DECIMAL_TYPE
    )
    return df.withColumn("bill", (F.bround(amount, 2) * 100).cast("decimal(38, 0)"))
