"""Order and item table maintenance: upserts, status history and deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.upsert import latest_by_key
from tallyhouse.sinks.clustered import ClusteredTable
from tallyhouse.sinks.delivered import MergeOnReadTable
from tallyhouse.workspace import materialize

_KEY_COLUMNS = ["order_id"]


def apply_order_updates(
    initial_df: DataFrame, updates_df: DataFrame, target: MergeOnReadTable
) -> None:
    """Upsert each order's latest update into `target`, unless it already has a later version.

    `initial_df` is written only if the table does not exist. Otherwise only the upserts are written.
    """
    target.add(target.winners(updates_df), initial_df)


def build_status_history(orders: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's payment status, with validity ranges in batches.

    The stored status comes first, as batch 0 (the minimum if an order's rows conflict). Updates are
    deduplicated to the latest per order and daily batch before the window sort. `to_batch` is the
    start of the next period, or null for the current one.
    """
    initial_df = orders.groupBy(*_KEY_COLUMNS).agg(
        F.lit(0).alias("batch_no"), F.min("payment_status").alias("payment_status")
    )
    statuses_df = updates_df.select(*initial_df.columns, "arrival_id")
    latest_per_batch_df = latest_by_key(
        statuses_df, [*_KEY_COLUMNS, "batch_no"], ["arrival_id"]
    )

    batch_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(
        F.isnotnull("arrival_id"), "batch_no"
    )
    return (
        initial_df.unionByName(latest_per_batch_df, allowMissingColumns=True)
        .withColumn("earlier_status", F.lag("payment_status").over(batch_window))
        .filter("payment_status IS DISTINCT FROM earlier_status")
        .select(
            *_KEY_COLUMNS,
            F.row_number().over(batch_window).alias("version_no"),
            "payment_status",
            F.col("batch_no").alias("from_batch"),
            F.lead("batch_no").over(batch_window).alias("to_batch"),
        )
    )


def deduplicate_table(df: DataFrame, target: ClusteredTable) -> DataFrame:
    """Overwrite `target` with the distinct rows of `df` and return them with a `copies` count.

    Rows are duplicates only if all columns match. `df` may be `target.read()`: a failed run
    leaves the table unchanged.
    """
    distinct_df = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("copies")))
    target.overwrite(distinct_df)
    return distinct_df
