"""Tests for table maintenance jobs across incremental loads, reruns and partial failures."""

import math
import shutil
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest

from tallyhouse import schemas
from tallyhouse.plans import queries
from tallyhouse.plans.corrections import (
    recompute_daily_aggregate,
    merge_corrections,
    refresh_daily_aggregate,
)
from tallyhouse.plans.order_upkeep import (
    apply_order_updates,
    deduplicate_table,
    build_status_history,
)
from tallyhouse.sinks.commits import CommitLog
from tallyhouse.sinks.delivered import MergeOnReadTable
from tallyhouse.sinks.retention import obsolete_paths
from tallyhouse.sources.dataset import Dataset
from tests.helpers import sort_rows, connect_duckdb, get_executed_plan, rows, table

JANUARY_DATES = [date(2024, 1, day) for day in range(1, 5)]
EXISTING_ROWS = [
    ("a", "u", 1.0, "USD", JANUARY_DATES[0], 0),
    ("b", "u", 2.0, "USD", JANUARY_DATES[0], 0),
]
# Corrections that change the date of transaction `a` to 2 January and then to 3 January.
DATE_UPDATES = [
    (batch_id, batch_id, "a", "u", 1.0, "USD", JANUARY_DATES[batch_id], 0)
    for batch_id in (1, 2)
]


@pytest.fixture
def stopped(monkeypatch) -> Callable:
    """Return a runner that fails a job at its first commit, after the data has been written."""

    def fail_commit(_commit_log: CommitLog, _name: str) -> None:
        raise OSError("made-up failure")

    def run(job: Callable) -> None:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(CommitLog, "commit", fail_commit)
            job()

    return run


class TestDeliveries:

    def test_stale_correction_is_not_merged_or_returned(self, spark, tmp_path):
        target = MergeOnReadTable(spark, str(tmp_path / "table"), schemas.TRANSACTIONS)
        existing_df = table(spark, schemas.TRANSACTIONS, EXISTING_ROWS)
        quarantine_path = str(tmp_path / "bad")
        for update, expected_count in [(DATE_UPDATES[1], 1), (DATE_UPDATES[0], 0)]:
            corrections_df = table(spark, schemas.TX_DELIVERIES, [update])
            assert (
                merge_corrections(
                    existing_df, corrections_df, target, quarantine_path
                ).count()
                == expected_count
            )
        assert sort_rows(target.read()) == [DATE_UPDATES[1][2:], EXISTING_ROWS[1]]

    def test_refresh_pushes_down_date_filter(self, spark, small_dir):
        existing_df = Dataset(spark, small_dir).transactions
        daily_df = recompute_daily_aggregate(
            existing_df,
            table(spark, schemas.TRANSACTIONS, EXISTING_ROWS),
            set(JANUARY_DATES),
        )
        assert "PushedFilters: [In(transaction_date, [2024-01-01," in get_executed_plan(
            daily_df
        )

    def test_status_history_orders_existing_status_before_all_updates(self, spark):
        existing_df = table(
            spark, schemas.ORDERS, [("o", "u", JANUARY_DATES[0], "pending", 1.0)]
        )
        updates_df = table(
            spark,
            schemas.ORDER_UPDATES,
            [(1, -1, "o", "u", JANUARY_DATES[0], "paid", 1.0)],
        )
        expected = [("o", 1, "pending", 0, -1), ("o", 2, "paid", -1, None)]
        assert sort_rows(build_status_history(existing_df, updates_df)) == expected


class TestSales:
    @pytest.mark.usefixtures("like_a_cluster")
    @pytest.mark.parametrize("dataset", ["awkward_dir", "small_dir", "empty_dir"])
    def test_allocations_sum_to_order_total_with_sub_cent_error_per_item(
        self, spark, request, dataset
    ):
        def to_fraction(amount: float) -> Fraction:
            return round(Fraction(str(amount)), 6)

        data_dir = request.getfixturevalue(dataset)
        reference_sql = """
            SELECT i.*, user_id, order_date, payment_status, total_amount
            FROM (SELECT DISTINCT * FROM order_items) i JOIN (
                FROM (SELECT DISTINCT * FROM shop_orders)
                QUALIFY count(*) OVER (PARTITION BY order_id) = 1
            ) USING (order_id)"""
        expected = sort_rows(connect_duckdb(data_dir).sql(reference_sql).fetchall())
        sales = sort_rows(queries.sales_fact_job(spark, data_dir))
        assert repr([row[:-1] for row in sales]) == repr([row[:-1] for row in expected])

        allocations_by_order = defaultdict(list)
        for (_, order_id, _, quantity, price, *_, total), (*_, billed_amount) in zip(
            expected, sales
        ):
            assert (billed_amount is not None) == math.isfinite(total)
            if billed_amount is not None:
                weight = quantity * to_fraction(price) if 0 < price < math.inf else 0
                allocations_by_order[order_id, round(to_fraction(total), 2)].append(
                    (weight, to_fraction(billed_amount))
                )
        for (_, order_total), allocations in allocations_by_order.items():
            weights, amounts = zip(*allocations)
            weights = weights if any(weights) else [1] * len(allocations)
            assert sum(amounts) == order_total
            for weight, amount in zip(weights, amounts):
                assert abs(amount - order_total * weight / sum(weights)) < Fraction(
                    1, 100
                )
