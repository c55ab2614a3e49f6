"""Tests that streaming results match batch results across arrival orders, restarts and replays."""

import os
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.operators.upsert import latest_by_key
from tallyhouse.reports.orders import orders_by_status, product_sales
from tallyhouse.sinks.commits import CommitLog
from tallyhouse.sources.hidden import to_visible_name
from tallyhouse.streaming.bursts import SessionStore
from tallyhouse.streaming.logs import (
    HourlyCounts,
    start_deduplication,
    start_fraud_feed,
)
from tallyhouse.streaming.orders import PaidProductRevenue, StatusTotals
from tallyhouse.streaming.runner import StreamSettings, read_parquet_stream
from tallyhouse.streaming.transactions import start_file_ingest
from tests.datasets import NAN, TRANSACTION_LINES, generate_edge_case_tables
from tests.helpers import to_arrow_table, sort_rows, table, write_files

TABLES = generate_edge_case_tables(seed=11)
LOGS = (schemas.LOGS, TABLES["logs_v2"])
TRANSACTIONS = (schemas.TRANSACTIONS, TABLES["transactions_v2"])
NUM_BATCHES = 3


def backdate_file(path: Path, years: int) -> None:
    """Backdate a file to simulate a backfill copied with its original timestamps."""
    mtime = (datetime.now() - timedelta(days=365 * years)).timestamp()
    os.utime(path, (mtime, mtime))


def add_batch_to_stream(
    spark, input_dir: Path, batch_id: int, schema: StructType, records: list
) -> DataFrame:
    """Write a file dated a year before the previous batch and return a stream of the directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(schema, records), input_dir / f"{batch_id}.parquet")
    backdate_file(input_dir / f"{batch_id}.parquet", years=batch_id)
    return read_parquet_stream(spark, str(input_dir), schema)


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed_in_waves(spark, tmp_path, settings, monkeypatch) -> Callable:
    """Return a runner that feeds shuffled rows in batches, restarting the job for each batch.

    For jobs that publish through the commit log, it also injects one failure immediately after
    a commit, forcing the job to replay a partially completed batch.
    """

    def commit_then_fail(self, name, original_commit=CommitLog.commit):
        original_commit(self, name)
        raise OSError("made-up failure")

    def run(
        start_query: Callable,
        *sources: tuple[StructType, list],
        inject_failure: bool = True,
    ) -> None:
        input_dirs = [tmp_path / f"inbox{i}" for i in range(len(sources))]
        for batch_id in range(NUM_BATCHES):
            streams = []
            for input_dir, (schema, records) in zip(input_dirs, sources):
                shuffled = random.Random(0).sample(records, len(records))
                streams.append(
                    add_batch_to_stream(
                        spark,
                        input_dir,
                        batch_id,
                        schema,
                        shuffled[batch_id::NUM_BATCHES],
                    )
                )
            if inject_failure and batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(CommitLog, "commit", commit_then_fail)
                    start_query(*streams, settings).awaitTermination()
            start_query(*streams, settings).awaitTermination()

    return run


def test_hidden_file_is_logged_and_ingested_after_rename(
    spark, tmp_path, output, settings, caplog
):
    input_dir = tmp_path / "inbox"
    write_files(input_dir / "day", {"_b.csv": TRANSACTION_LINES, "_SUCCESS": []})
    start_file_ingest(spark, str(input_dir), output, settings).awaitTermination()
    assert "_b.csv is not read. Rename it to upload=_b.csv" in caplog.text
    assert "_SUCCESS" not in caplog.text

    (input_dir / "day" / "_b.csv").rename(input_dir / "day" / to_visible_name("_b.csv"))
    start_file_ingest(spark, str(input_dir), output, settings).awaitTermination()
    assert sort_rows(spark.read.parquet(output).groupBy("source_file").count()) == [
        ("_b.csv", 12)
    ]


def test_deduplication_writes_each_distinct_log_once(spark, output, feed_in_waves):
    event_time = datetime(2024, 3, 10, 2, 30)
    near_duplicates = [
        ("x", None, None, None, None),
        (None, "x", None, None, None),
        ("null", "x", None, None, None),
        ("", "x", None, None, None),
        ("x", "x", event_time, None, None),
        ("x", "x", event_time + timedelta(microseconds=1), None, None),
        ("x", "x", event_time + timedelta(hours=1), None, None),
    ]
    records = TABLES["logs_v2"] + near_duplicates * 5
    feed_in_waves(
        lambda logs_df, settings: start_deduplication(logs_df, output, settings),
        (schemas.LOGS, records),
        inject_failure=False,
    )
    assert sort_rows(spark.read.parquet(output)) == sort_rows(set(records))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_fraud_feed_deduplicates_transactions_but_not_logs(
    spark, output, feed_in_waves
):
    fraud_records = [
        ("t1", user_id, 1.0, "USD", None, 1) for user_id in ("z", "y", "y", None)
    ]
    records = TABLES["transactions_v2"] + fraud_records
    transactions_df = table(spark, schemas.TRANSACTIONS, records)
    feed_in_waves(
        lambda logs_df, settings: start_fraud_feed(
            logs_df, transactions_df, output, settings
        ),
        LOGS,
        inject_failure=False,
    )
    users_by_tx = defaultdict(set)
    for transaction_id, user_id, *_, is_fraud in records:
        if is_fraud == 1 and transaction_id is not None:
            users_by_tx[transaction_id] |= {user_id} - {None}
    assert sort_rows(spark.read.parquet(output)) == sort_rows(
        (*log, min(users_by_tx[log[1]], default=None))
        for log in TABLES["logs_v2"]
        if log[1] in users_by_tx
    )


def test_hourly_counts_include_late_events_and_outlier_timestamps(
    spark, output, feed_in_waves
):
    job = HourlyCounts(spark, output)
    feed_in_waves(job.start, LOGS)
    expected_counts = Counter(
        (event_time.replace(minute=0, second=0, microsecond=0), category)
        for _, _, event_time, category, _ in TABLES["logs_v2"]
        if event_time is not None
    )
    assert sort_rows(job.read()) == sort_rows(
        (*key, count) for key, count in expected_counts.items()
    )


def compute_expected_sessions(logs: list[tuple]) -> list[tuple]:
    sessions = []
    for transaction_id, event_time in sorted(
        log[1:3] for log in logs if None not in log[1:3]
    ):
        if (
            sessions
            and sessions[-1][0] == transaction_id
            and event_time - sessions[-1][2] <= timedelta(minutes=30)
        ):
            sessions[-1] = (
                transaction_id,
                sessions[-1][1],
                event_time,
                sessions[-1][3] + 1,
            )
        else:
            sessions.append((transaction_id, event_time, event_time, 1))
    return sessions


def test_sessions_match_batch_sessionization(spark, output, feed_in_waves):
    job = SessionStore(spark, output)
    feed_in_waves(job.start, LOGS)
    expected = compute_expected_sessions(TABLES["logs_v2"])
    assert sort_rows(job.read(min_events=1)) == expected
    assert sort_rows(job.read()) == [session for session in expected if session[3] >= 5]


def test_late_logs_extend_and_merge_sessions_across_midnight(spark, output):
    job = SessionStore(spark, output)
    midnight = datetime(2024, 5, 2)
    processed_logs = []
    job.sessions.compact_every = 2
    for batch_id, minute_offsets in enumerate(
        [[-25, 35, 200], [-25], [5], [-55], [], [-86, 65]]
    ):
        logs = [
            ("l", "t", midnight + timedelta(minutes=n), None, None)
            for n in minute_offsets
        ]
        job.add_batch(table(spark, schemas.LOGS, logs), batch_id)
        processed_logs += logs
        assert sort_rows(job.read(min_events=1)) == compute_expected_sessions(
            processed_logs
        )


def test_status_totals_use_latest_update_per_order(spark, output, feed_in_waves):
    job = StatusTotals(spark, output)
    updates = (schemas.ORDER_UPDATES, TABLES["order_updates"])
    feed_in_waves(job.start, updates)
    latest_df = latest_by_key(
        table(spark, *updates), ["order_id"], schemas.DELIVERY_ORDER
    )
    assert sort_rows(job.read()) == sort_rows(orders_by_status(latest_df))


def test_status_changes_retract_totals_and_drop_empty_groups(
    spark, tmp_path, output, settings
):
    job = StatusTotals(spark, output)
    order_date = date(2024, 1, 1)
    batches = [
        (
            [(1, 1, "a", "pending", 5.0), (2, 1, "b", "pending", NAN)],
            [("pending", 2, 5, 5)],
        ),
        ([(3, 3, "a", "paid", 6.0)], [("paid", 1, 6, 6), ("pending", 1, None, None)]),
        (
            [(9, 2, "a", "cancelled", 7.0), (4, 2, "b", "paid", 1.0)],
            [("paid", 2, 7, 3.5)],
        ),
    ]
    for batch_id, (updates, expected) in enumerate(batches):
        records = [(*update[:3], "u", order_date, *update[3:]) for update in updates]
        updates_df = add_batch_to_stream(
            spark, tmp_path / "inbox", batch_id, schemas.ORDER_UPDATES, records
        )
        job.start(updates_df, settings).awaitTermination()
        assert sort_rows(job.read()) == expected


def test_product_revenue_is_independent_of_stream_arrival_order(
    spark, output, feed_in_waves
):
    orders = (schemas.ORDERS, TABLES["shop_orders"])
    items = (schemas.ORDER_ITEMS, TABLES["order_items"])
    job = PaidProductRevenue(spark, output)
    feed_in_waves(job.start, orders, items)
    assert sort_rows(job.read()) == sort_rows(
        product_sales(table(spark, *orders), table(spark, *items))
    )


@pytest.mark.parametrize("job_type", [StatusTotals, PaidProductRevenue])
def test_state_reads_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, output, settings, job_type
):
    def measure_state_bytes_read(batch_id: int, order_numbers: range) -> int:
        orders = [
            (f"o{number}", "u", date(2024, 1, 1), "paid", 1.0)
            for number in order_numbers
        ]
        sources = [
            (schemas.ORDER_UPDATES, [(batch_id, batch_id, *order) for order in orders])
        ]
        if job_type is PaidProductRevenue:
            items = [("i", order[0], "p", 1, 1.0) for order in orders]
            sources = [(schemas.ORDERS, orders), (schemas.ORDER_ITEMS, items)]
        streams = (
            add_batch_to_stream(spark, tmp_path / str(i), batch_id, *source)
            for i, source in enumerate(sources)
        )
        query = job_type(spark, output).start(*streams, settings)
        query.awaitTermination()
        metrics = query.recentProgress[0].stateOperators[0].customMetrics
        return (
            metrics["rocksdbTotalBytesRead"]
            + metrics["rocksdbTotalBytesReadThroughIterator"]
        )

    probe_batch = range(0, 200, 10)
    batches = [range(200), probe_batch, range(200, 2000), probe_batch]
    _, baseline_bytes, _, final_bytes = (
        measure_state_bytes_read(*batch) for batch in enumerate(batches)
    )
    assert 0 < final_bytes <= 2 * baseline_bytes


def test_hot_key_in_both_streams_avoids_join_explosion(
    spark, tmp_path, output, settings
):
    num_rows = 200_000
    job = PaidProductRevenue(spark, output)
    order = ("o", "u", date(2024, 1, 1), "paid", 1.0)
    item = ("i", "o", "p", 2, 0.5)
    orders_df = add_batch_to_stream(
        spark, tmp_path / "orders", 0, schemas.ORDERS, [order] * num_rows
    )
    items_df = add_batch_to_stream(
        spark, tmp_path / "items", 0, schemas.ORDER_ITEMS, [item] * num_rows
    )
    job.start(orders_df, items_df, settings).awaitTermination()
    assert sort_rows(job.read()) == [
        ("p", 2 * num_rows * num_rows, num_rows * num_rows)
    ]


def test_query_stays_active_with_trigger_interval(spark, tmp_path, output):
    input_dir = write_files(tmp_path / "inbox", {})
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = start_file_ingest(spark, input_dir, output, settings)
    try:
        write_files(tmp_path, {"late.csv": TRANSACTION_LINES})
        (tmp_path / "late.csv").rename(Path(input_dir) / "late.csv")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(output).count() == len(TRANSACTION_LINES) - 1
