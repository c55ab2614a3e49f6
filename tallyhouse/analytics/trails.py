"""Analytics over each transaction's trail, i.e. its ordered sequence of log events.

A stuck transaction can account for a large share of all logs. To handle this skew, analyses of
consecutive events sort regular keys in one shuffle and use sliced windows for hot keys.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import fingerprint
from tallyhouse.functions.messages import pattern
from tallyhouse.functions.times import interval_to_seconds, interval_to_microseconds
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import (
    HOT_GROUP_ROWS,
    find_hot_keys,
    with_previous,
    with_previous_sliced,
)

_TRAIL_KEY = "transaction_id"
_EVENT_ORDER = ("event_time", "log_id", "category")


def timelines(logs: DataFrame, hot_trail_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Return each transaction's event count, first and last time and category, and longest gap.

    `longest_gap_us` is in microseconds, and is null for a transaction with a single event.
    """

    def summarize(events: DataFrame) -> DataFrame:
        return events.groupBy(_TRAIL_KEY).agg(
            F.sum("copies").alias("event_count"),
            F.min(F.struct(*_EVENT_ORDER)).alias("opening"),
            F.max(F.struct(*_EVENT_ORDER)).alias("closing"),
            interval_to_microseconds("max(event_time - previous.event_time)").alias(
                "gap"
            ),
        )

    lagged_dfs = _with_previous_event(
        _filter_valid_events(logs), _EVENT_ORDER, hot_trail_rows
    )
    return union_all(map(summarize, lagged_dfs)).selectExpr(
        _TRAIL_KEY,
        "event_count",
        "opening.event_time AS first_time",
        "closing.event_time AS last_time",
        "opening.category AS first_category",
        "closing.category AS last_category",
        "if(event_count > 1, coalesce(gap, 0), NULL) AS longest_gap_us",
    )


def category_transitions(
    logs: DataFrame, hot_trail_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Return the count and mean duration in seconds of category transitions within transactions.

    Duplicate rows count once. `from_share` is the fraction of all transitions out of a category.
    """
    events = (
        _filter_valid_events(logs)
        .dropna(subset="category")
        .withColumn("message", fingerprint("message"))
    )
    # Sort by every column so duplicates are adjacent and transitions between them can be skipped.
    order_cols = (*_EVENT_ORDER, "message")
    lagged_events = union_all(_with_previous_event(events, order_cols, hot_trail_rows))
    total_seconds = F.sum(interval_to_seconds("event_time - previous.event_time")).cast(
        "double"
    )
    transitions = (
        lagged_events.filter(F.col("previous") != F.struct(*order_cols))
        .groupBy(
            F.col("previous.category").alias("from_category"),
            F.col("category").alias("to_category"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            (total_seconds / F.count("*")).alias("mean_seconds"),
        )
    )
    outgoing_count = F.sum("transition_count").over(Window.partitionBy("from_category"))
    return transitions.withColumn(
        "from_share", F.col("transition_count") / outgoing_count
    )


def payment_funnel(logs: DataFrame) -> DataFrame:
    """Count transactions that reach `payment` and then `settlement`, by date of first `auth`.

    No sort is needed: a transaction is paid if it has a payment at or after its first `auth`, and
    settled if a payment falls between its first `auth` and its last settlement.
    """
    events = _filter_valid_events(logs).filter(
        F.col("category").isin("auth", "payment", "settlement")
    )
    started_transactions = (
        events.groupBy(_TRAIL_KEY)
        .agg(
            F.expr("min(event_time) FILTER (WHERE category = 'auth') AS started"),
            F.expr(
                "max(event_time) FILTER (WHERE category = 'settlement') AS last_settled"
            ),
        )
        .dropna(subset="started")
        .withColumn("start_date", F.col("started").cast("date"))
    )
    payments = events.filter("category = 'payment'").select(_TRAIL_KEY, "event_time")
    paid_transactions = (
        lookup_join(payments, started_transactions, _TRAIL_KEY)
        .filter("event_time >= started")
        .groupBy(_TRAIL_KEY, "start_date")
        .agg(F.expr("bool_or(event_time <= last_settled) AS settled"))
    )
    funnel_stages = union_all(
        [started_transactions, paid_transactions.withColumn("paid", F.lit(True))]
    )
    return funnel_stages.groupBy("start_date").agg(
        F.count("started").alias("started_count"),
        F.count("paid").alias("paid_count"),
        F.count_if("settled").alias("settled_count"),
    )


def message_patterns(logs: DataFrame) -> DataFrame:
    """Count log messages by category and pattern, with numbers and codes masked."""
    return (
        logs.dropna(subset="message")
        .groupBy("category", pattern("message").alias("pattern"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(_TRAIL_KEY).alias("transaction_count"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _filter_valid_events(logs: DataFrame) -> DataFrame:
    return logs.filter(f"{_TRAIL_KEY} IS NOT NULL AND event_time IS NOT NULL")


def _with_previous_event(
    logs: DataFrame, order_cols: Sequence[str], hot_trail_rows: int
) -> Iterator[DataFrame]:
    """Yield events with a `previous` column: first for regular keys, then for any hot keys.

    For hot keys, identical events are deduplicated and their count is stored in `copies`.
    """
    events = logs.select(_TRAIL_KEY, *order_cols)
    hot_keys = find_hot_keys(events, _TRAIL_KEY, hot_trail_rows)
    is_hot_key = F.col(_TRAIL_KEY).isin(hot_keys)
    yield with_previous(events.filter(~is_hot_key), _TRAIL_KEY, order_cols).withColumn(
        "copies", F.lit(1)
    )
    if hot_keys:
        hot_event_counts = (
            events.filter(is_hot_key).groupBy(_TRAIL_KEY, *order_cols).count()
        )
        yield with_previous_sliced(
            hot_event_counts.withColumnRenamed("count", "copies"),
            _TRAIL_KEY,
            order_cols,
        )
