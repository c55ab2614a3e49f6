"""Streaming order aggregates that tolerate out-of-order data.

Per-order state is kept in Spark's state store, where a batch looks up only its own orders. Each
batch publishes deltas, so its cost does not grow with history. Rows are pre-aggregated within
each task, which keeps a hot order key from skewing its shuffle partition.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyhouse import schemas, storage
from tallyhouse.functions.money import (
    MONEY_DECIMAL_TYPE,
    HALF_EVEN,
    exact_revenue,
    exact_sum,
    is_finite,
)
from tallyhouse.reports.orders import PAID, filter_by_status
from tallyhouse.sinks.changelog import AdditiveChangeLog
from tallyhouse.streaming.runner import StreamSettings

ORDER_SHARDS = 4

_ORDER_STATE_SCHEMA = (
    "batch_no int, arrival_id bigint, payment_status string, total_amount double"
)
_STATUS_DELTA_SCHEMA = "payment_status string, total_amount double, sign int"


class StatusTotals:
    """Maintains order count and value by payment status in `folder`.

    Only the latest update of each order counts. When an order changes, its old row is retracted
    from the totals and its new row is added. Updates older than the stored state are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.totals = AdditiveChangeLog(
            spark,
            storage.join(folder, "totals"),
            f"payment_status string, order_count bigint, amount {MONEY_DECIMAL_TYPE}, amounts bigint",
            keys=["payment_status"],
        )

    def start(self, updates: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that publishes the totals after each batch of the `updates` stream."""
        writer = _compute_status_deltas(updates).writeStream.foreachBatch(self._publish)
        return settings.start(self.spark, writer, large_state=True)

    def read(self) -> DataFrame:
        """Return the totals as of the last completed batch, for each status that has orders."""
        return (
            self.totals.read()
            .where("order_count > 0")
            .select(
                "payment_status",
                "order_count",
                HALF_EVEN.cents("if(amounts > 0, amount, NULL)").alias("total_sum"),
                HALF_EVEN.quotient("amount", "amounts").alias("avg_order_amount"),
            )
        )

    def _publish(self, deltas: DataFrame, batch_id: int) -> None:
        increments = deltas.groupBy("payment_status").agg(
            F.sum("sign").alias("order_count"),
            exact_sum("(sign * total_amount)").alias("amount"),
            F.sum(F.when(is_finite("total_amount"), F.col("sign"))).alias("amounts"),
        )
        self.totals.publish(increments, batch_id)


class PaidProductRevenue:
    """Maintains units and revenue per product for paid orders in `folder`, by joining two streams.

    An item may arrive before or after its order, and is counted once per paid row of that order.
    Before the join, each batch's orders are counted per order and its items are summed per order,
    product and price, so duplicates become multipliers instead of fanning out the join. An order's
    items are salted by product across `shards` join keys; `shards` must not change across restarts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, shards: int = ORDER_SHARDS
    ) -> None:
        self.spark = spark
        self.shards = shards
        self.products = AdditiveChangeLog(
            spark,
            storage.join(folder, "products"),
            f"product_id string, total_qty bigint, revenue {MONEY_DECIMAL_TYPE}",
            keys=["product_id"],
        )

    def start(
        self, orders: DataFrame, items: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Start a query that publishes per-product increments for each batch of the two streams."""
        paid_orders = filter_by_status(orders, PAID).selectExpr(
            "order_id", "1L AS copies"
        )
        paid_orders = _sum_within_batch(paid_orders, ["order_id"], "copies")
        line_items = _sum_within_batch(
            items, ["order_id", "product_id", "unit_price"], "quantity"
        )
        sales = paid_orders.withColumn(
            "shard", F.explode(F.lit(list(range(self.shards))))
        ).join(
            line_items.withColumn(
                "shard", F.pmod(F.hash("product_id"), F.lit(self.shards))
            ),
            ["order_id", "shard"],
        )
        writer = sales.writeStream.foreachBatch(self._publish)
        return settings.start(self.spark, writer, large_state=True)

    def read(self) -> DataFrame:
        """Return units and revenue per product as of the last completed batch."""
        revenue = HALF_EVEN.cents("revenue").alias("product_revenue")
        return self.products.read().select("product_id", "total_qty", revenue)

    def _publish(self, sales: DataFrame, batch_id: int) -> None:
        increments = sales.groupBy("product_id").agg(
            F.expr("sum(quantity * copies)").alias("total_qty"),
            exact_revenue("unit_price", "quantity * copies").alias("revenue"),
        )
        self.products.publish(increments, batch_id)


def _compute_status_deltas(updates: DataFrame) -> DataFrame:
    """Emit each changed order's new status and amount with `sign` 1, and the old ones with -1."""
    state_columns = [*schemas.DELIVERY_ORDER, "payment_status", "total_amount"]
    projected = updates.select("order_id", *state_columns)
    sort_keys = [(name, "ascending") for name in schemas.DELIVERY_ORDER]

    def keep_latest_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(sort_keys)
            yield sorted_batch.filter(
                ~sorted_batch["order_id"].to_pandas().duplicated("last").to_numpy()
            )

    def update_order_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(tuple(row[1:]) for batch in batches for row in batch.to_numpy())
        previous = state.getOption
        if previous is None or previous[:2] < latest[:2]:
            state.update(latest)
            deltas = [
                (*row[2:], sign) for row, sign in ((latest, 1), (previous, -1)) if row
            ]
            yield pd.DataFrame(deltas, columns=[*state_columns[2:], "sign"])

    grouped = projected.mapInArrow(keep_latest_locally, projected.schema).groupBy(
        "order_id"
    )
    return grouped.applyInPandasWithState(
        update_order_state,
        _STATUS_DELTA_SCHEMA,
        _ORDER_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _sum_within_batch(
    stream: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute per-batch partial sums of `value_column` by `keys`, before and after a shuffle.

    A streaming aggregation would keep running totals, which could not be joined.
    """

    def sum_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(keys, use_threads=False)
            sums = grouped.aggregate([(value_column, "sum")])
            yield from sums.rename_columns([*keys, value_column]).to_batches()

    df = stream.select(*keys, value_column)
    return (
        df.mapInArrow(sum_by_key, df.schema)
        .repartition(*keys)
        .mapInArrow(sum_by_key, df.schema)
    )
