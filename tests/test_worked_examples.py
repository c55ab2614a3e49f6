"""Tests for analytics and data quality queries, using synthetic rows and hand-computed results."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest

from tallyhouse.cli.queries import QUERIES
from tests.datasets import NAN, write_dataset
from tests.helpers import sort_rows


def make_date(offset_days: int) -> date:
    """Return the date `offset_days` days after 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset_days)


def make_timestamp(offset_seconds: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(seconds=offset_seconds)


def payment(name="t", user="u", amount=1.0, currency="USD", on=0, fraud=0) -> tuple:
    return name, user, amount, currency, None if on is None else make_date(on), fraud


def make_log(transaction_id, offset_seconds, category, name="l", message=None) -> tuple:
    return (
        name,
        transaction_id,
        None if offset_seconds is None else make_timestamp(offset_seconds),
        category,
        message,
    )


def make_order(name="o", user="u", on=0, status="paid", total=1.0) -> tuple:
    return name, user, make_date(on), status, total


def make_order_line(order_id, product, quantity, unit_price, name="i") -> tuple:
    return name, order_id, product, quantity, unit_price


@pytest.fixture
def ask(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a runner that executes a named query on the given rows and sorts the result."""

    def run(
        query_name: str, payments=(), logs=(), orders=(), lines=(), rates=()
    ) -> list[tuple]:
        table_names = (
            "transactions_v2",
            "logs_v2",
            "shop_orders",
            "order_items",
            "exchange_rates",
        )
        data_dir = write_dataset(
            tmp_path, dict(zip(table_names, (payments, logs, orders, lines, rates)))
        )
        return sort_rows(QUERIES[query_name](spark, data_dir))

    return run


def test_fraud_rollup_distinguishes_null_keys_from_subtotals(ask):
    payments = [payment(amount=1.005, fraud=1), payment(on=31, fraud=2)]
    payments += [payment(amount=NAN, currency=None, on=None, fraud=1)] * 2
    assert ask("fraud_rollup", payments) == [
        ("all", None, None, None, 4, 3, 0.75, 1.01),
        ("currency", None, None, None, 2, 2, 1.0, None),
        ("currency", "USD", None, None, 2, 1, 0.5, 1.01),
        ("month", None, None, None, 2, 2, 1.0, None),
        ("month", "USD", 2024, 1, 1, 1, 1.0, 1.01),
        ("month", "USD", 2024, 2, 1, 0, 0.0, None),
        ("year", None, None, None, 2, 2, 1.0, None),
        ("year", "USD", 2024, None, 2, 1, 0.5, 1.01),
    ]


def test_fraud_rollup_returns_grand_total_for_empty_input(ask):
    assert ask("fraud_rollup") == [("all", None, None, None, 0, 0, None, None)]


def test_daily_trend_uses_seven_calendar_days_and_rounds_after_aggregation(ask):
    payments = [payment(amount=0.004, on=day) for day in (0, 6, None)] + [
        payment(amount=5, on=7)
    ]
    assert ask(
        "tx_daily_trend", [*payments, payment(amount=NAN, currency=None, on=7)]
    ) == [
        (None, make_date(7), None, None, None, None),
        ("USD", make_date(0), 0.0, 0.0, 0.0, None),
        ("USD", make_date(6), 0.0, 0.01, 0.01, None),
        ("USD", make_date(7), 5.0, 5.0, 5.01, 0.0),
    ]


def test_fraud_spike_is_flagged_at_exactly_three_times_28_day_baseline(ask):
    def make_payments(on: int, fraud_count: int, total_count: int) -> list[tuple]:
        return [payment(on=on, fraud=int(i < fraud_count)) for i in range(total_count)]

    payments = (
        make_payments(0, 1, 10)
        + make_payments(28, 3, 10)
        + make_payments(57, 0, 4)
        + make_payments(58, 2, 2)
    )
    assert ask("fraud_spike_days", payments) == [
        (make_date(0), 10, 1, 0.1, None, False),
        (make_date(28), 10, 3, 0.3, 0.1, True),
        (make_date(57), 4, 0, 0.0, None, False),
        (make_date(58), 2, 2, 1.0, 0.0, False),
    ]


def test_user_velocity_respects_7_and_30_day_window_boundaries(ask):
    payments = [
        payment(on=day, fraud=int(day in (0, 30))) for day in (0, 6, 7, 29, 30, None)
    ]
    assert ask("tx_user_velocity", [*payments, payment(user=None)]) == [
        ("u", make_date(0), 1, 1, 1, None, 0),
        ("u", make_date(6), 1, 2, 2, 6, 1),
        ("u", make_date(7), 1, 2, 3, 1, 1),
        ("u", make_date(29), 1, 1, 4, 22, 1),
        ("u", make_date(30), 1, 2, 4, 1, 1),
    ]


def test_double_charge_requires_distinct_ids_and_positive_amount(ask):
    payments = [payment(tx_id, amount=5) for tx_id in ("9", "10", "10", None)]
    payments += [payment("a", amount=7)] * 2 + [
        payment(tx_id, amount=0) for tx_id in "bc"
    ]
    payments += [payment("d", amount=5, currency="usd"), payment("e", amount=5.001)]
    assert ask("double_charge_suspects", payments) == [
        ("u", make_date(0), "USD", 5.0, 2, "10", "9")
    ]


def test_fraud_lift_uses_all_transactions_as_baseline(ask):
    payments = [payment("a", fraud=1), *map(payment, "abcd")]
    logs = [make_log("a", 0, "alert")] * 2 + [
        make_log("a", 0, None),
        make_log("b", 0, None),
        make_log("x", 0, "auth"),
    ]
    assert ask("log_category_fraud_lift", payments, logs) == [
        (None, 2, 1, 0.5, 2.0),
        ("alert", 1, 1, 1.0, 4.0),
    ]


def test_timeline_breaks_timestamp_ties_by_log_id(ask):
    logs = [
        make_log("a", 0, "x", "9"),
        make_log("a", 0, "y", "10"),
        make_log("a", 2.5, None),
        make_log("a", 3, "z"),
    ]
    logs += [
        make_log("b", 1, "x"),
        make_log("b", 1, None),
        make_log("c", 1, "x"),
        make_log("c", None, "y"),
    ]
    assert ask("tx_log_timeline", logs=logs) == [
        ("a", 4, make_timestamp(0), make_timestamp(3), "y", "z", 2_500_000),
        ("b", 2, make_timestamp(1), make_timestamp(1), None, "x", 0),
        ("c", 1, make_timestamp(1), make_timestamp(1), "x", "x", None),
    ]


def test_transitions_drop_duplicates_but_keep_timestamp_ties(ask):
    logs = [make_log("a", 0, "auth")] * 2 + [
        make_log("a", 0, "auth", message="again"),
        make_log("a", 1, None),
    ]
    logs += [
        make_log("a", 1.5, "pay"),
        make_log("b", 0, "auth"),
        make_log("b", 3, "pay"),
    ]
    logs += [make_log("c", 0, "pay", "2"), make_log("c", 0, "auth", "1")]
    assert ask("log_category_transitions", logs=logs) == [
        ("auth", "auth", 1, 0.0, 0.25),
        ("auth", "pay", 3, 1.5, 0.75),
    ]


def test_funnel_steps_require_non_decreasing_timestamps(ask):
    steps = ("auth", "payment", "settlement")
    offsets = {
        "a": (5, 5, 5),
        "b": (5, 4, 6),
        "c": (5, 7, 6),
        "d": (None, 1, 2),
        "e": (9e4, 1, 2),
    }
    logs = [
        make_log(tx_id, offset, step)
        for tx_id in offsets
        for offset, step in zip(offsets[tx_id], steps)
    ]
    assert ask("payment_funnel", logs=logs) == [
        (make_date(0), 3, 2, 1),
        (make_date(1), 1, 0, 0),
    ]


def test_message_patterns_mask_only_sequences_containing_digits(ask):
    logs = [
        make_log("a", 1, "x", message="lane 12, device=0a3f"),
        make_log("a", 4, "x", message="lane 7, device=9"),
        make_log(None, None, None, message="я5 abc"),
        make_log("a", 1, "x"),
    ]
    assert ask("log_message_patterns", logs=logs) == [
        (None, "я# abc", 1, 0, None, None),
        ("x", "lane #, device=#", 2, 1, make_timestamp(1), make_timestamp(4)),
    ]


def test_cohort_retention_uses_calendar_months(ask):
    orders = [make_order(user="a", on=day) for day in (30, 31, 31, 366)] + [
        make_order(user="b", on=0)
    ]
    orders += [make_order(user="b", on=31, status="pending"), make_order(user="")]
    orders += [("o", "b", date(1970, 1, 1), "paid", 1.0)]
    assert ask("user_cohort_retention", orders=orders) == [
        (make_date(0), 0, 2, 2, 1.0),
        (make_date(0), 1, 1, 2, 0.5),
        (make_date(0), 12, 1, 2, 0.5),
    ]


def test_rfm_ties_share_lower_quintile_score(ask):
    purchases = zip("abcdee", (0, 1, 1, 3, 4, 2), (NAN, 2, 2, 0.125, 4, 4))
    orders = [
        make_order(user=user, on=day, total=total) for user, day, total in purchases
    ]
    assert ask("user_rfm_scores", orders=orders) == [
        ("a", make_date(0), 1, None, 1, 1, 1),
        ("b", make_date(1), 1, 2.0, 2, 1, 3),
        ("c", make_date(1), 1, 2.0, 2, 1, 3),
        ("d", make_date(3), 1, 0.12, 4, 1, 2),
        ("e", make_date(4), 2, 8.0, 5, 5, 5),
    ]


def test_user_overview_avoids_join_fan_out(ask):
    payments = [
        payment(on=5, fraud=1),
        payment(on=6),
        payment(user="v", on=None),
        payment(user=""),
    ]
    orders = [make_order(on=9, total=2.5)] * 2 + [make_order(on=2, status="cancelled")]
    assert ask("user_overview", payments, orders=orders) == [
        ("u", 2, 1, 3, 1, 5.0, make_date(2), make_date(9)),
        ("v", 1, 0, 0, 0, None, None, None),
    ]


SHOP_TABLES = {
    "orders": [
        make_order("a"),
        make_order("a"),
        make_order("b", on=31),
        make_order("c", status="Paid"),
    ],
    "lines": [
        make_order_line("a", "9", 1, 1.5),
        make_order_line("a", "10", 3, 0.5),
        make_order_line("a", "", 1, NAN),
        make_order_line("b", "p", 1, 6),
        make_order_line("c", "p", 1, 99),
    ],
}


def test_monthly_top_products_break_ties_lexicographically(ask):
    assert ask("top_products_by_month", **SHOP_TABLES) == [
        (make_date(0), 1, "10", 6, 3.0),
        (make_date(0), 2, "9", 2, 3.0),
        (make_date(0), 3, "", 2, None),
        (make_date(31), 1, "p", 1, 6.0),
    ]


def test_cumulative_revenue_share_reaches_one(ask):
    assert ask("product_revenue_concentration", **SHOP_TABLES) == [
        ("10", 3.0, 2, 0.75),
        ("9", 3.0, 3, 1.0),
        ("p", 6.0, 1, 0.5),
    ]


def test_top_users_are_ranked_for_each_status_filter_with_orders(ask):
    orders = [
        make_order(user="a", total=2),
        make_order(user="", status="pending", total=2),
    ]
    orders += [make_order(user="a", status="Paid", total=0.125)]
    assert ask("dash_top_users_all_selections", orders=orders) == [
        ("all", 1, "a", 2.12),
        ("all", 2, "", 2.0),
        ("cancelled+paid", 1, "a", 2.0),
        ("cancelled+paid+pending", 1, "", 2.0),
        ("cancelled+paid+pending", 2, "a", 2.0),
        ("cancelled+pending", 1, "", 2.0),
        ("paid", 1, "a", 2.0),
        ("paid+pending", 1, "", 2.0),
        ("paid+pending", 2, "a", 2.0),
        ("pending", 1, "", 2.0),
    ]


def test_key_audit_distinguishes_duplicates_from_conflicts(ask):
    payments = [payment("a", user=None)] * 2 + [payment("b"), payment("b", user=None)]
    payments += [payment(""), payment(None)]
    logs = [
        make_log("a", 0, "x"),
        make_log("", 0, "x", None),
        make_log(None, 0, "x", "m"),
    ]
    assert ask("key_integrity_audit", payments, logs, [make_order()]) == [
        ("logs_v2", 3, 1, 0, 0, 1),
        ("order_items", 0, 0, 0, 0, 0),
        ("shop_orders", 1, 0, 0, 0, 1),
        ("transactions_v2", 6, 2, 2, 1, 3),
    ]


def test_column_profile_computes_only_metrics_applicable_to_data_type(ask):
    payments = [
        payment(amount=-1, currency=code, on=None) for code in ("", "RUB ", "RUB", None)
    ]
    profile = ask("column_profile", payments)
    assert len(profile) == 21
    assert [row[1:] for row in profile if row[0] == "transactions_v2"] == [
        ("amount", 0, 1, None, None, 4),
        ("currency", 1, 3, 1, 1, None),
        ("is_fraud", 0, 1, None, None, 0),
        ("transaction_date", 4, 0, None, None, None),
        ("transaction_id", 0, 1, 0, 0, None),
        ("user_id", 0, 1, 0, 0, None),
    ]


def test_currency_conversion_forward_fills_latest_valid_rate(ask):
    rates = [
        (1, make_date(1), "EUR", 9.0),
        (2, make_date(1), "EUR", 0.500001),
        (3, make_date(2), "EUR", 0.0),
    ]
    rates += [(4, make_date(0), "USD", 7.0), (5, None, "EUR", 3.0)]
    payments = [payment(amount=0.01, currency="EUR", on=day) for day in (None, 0, 1, 3)]
    payments += [
        payment(amount=2, on=None),
        payment(amount=2, on=3),
        payment(amount=NAN, on=3),
    ]
    payments += [
        payment(amount=0.009999, currency="EUR", on=4),
        payment(currency="eur", on=4),
    ]
    assert ask("tx_volume_in_base_currency", payments, rates=rates) == [
        (None, 2, 1, 0, 1, 2.0),
        (make_date(0), 1, 0, 0, 1, None),
        (make_date(1), 1, 1, 0, 0, 0.01),
        (make_date(3), 3, 2, 1, 0, 2.01),
        (make_date(4), 2, 1, 1, 1, 0.0),
    ]
