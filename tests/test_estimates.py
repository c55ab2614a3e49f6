"""Approximate columns are within tolerance of the exact results; other columns match exactly."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.analytics import queries
from tallyhouse.analytics.estimates import product_reach
from tallyhouse.sources.dataset import Dataset
from tests.helpers import sort_rows, connect_duckdb


@pytest.fixture(params=["awkward_dir", "empty_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return sort_rows(connect_duckdb(data_dir).sql(sql).fetchall())


def assert_distinct_counts_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert the first two columns match and the rest are within 5% or 2, with zeros exact."""
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
        assert [count == 0 for count in actual[2:]] == [
            count == 0 for count in expected[2:]
        ]


def test_active_users(spark, folder):
    sql = """
        SELECT day, count(*) FILTER (transaction_date = day),
               count(DISTINCT user_id) FILTER (transaction_date = day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT transaction_date AS day FROM transactions_v2)
        JOIN transactions_v2 ON transaction_date BETWEEN day - 29 AND day GROUP BY day"""
    estimated = sort_rows(queries.approx_active_users(spark, folder))
    assert_distinct_counts_close(estimated, query_exact_rows(folder, sql))


@pytest.mark.parametrize("crowd_rows", [2, 100])
def test_product_reach(spark, folder, crowd_rows):
    sql = """
        SELECT product_id, sum(quantity), count(DISTINCT nullif(user_id, '')),
               count(DISTINCT order_id)
        FROM order_items JOIN shop_orders USING (order_id)
        WHERE payment_status = 'paid' GROUP BY ALL"""
    data = Dataset(spark, folder)
    estimated = sort_rows(product_reach(data.orders, data.items, crowd_rows))
    assert_distinct_counts_close(estimated, query_exact_rows(folder, sql))


def test_product_reach_query_matches_direct_call(spark, small_dir):
    data = Dataset(spark, small_dir)
    expected = sort_rows(product_reach(data.orders, data.items))
    assert sort_rows(queries.approx_product_reach(spark, small_dir)) == expected


def test_amount_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    sql = """
        SELECT currency, is_fraud, count(*), list(amount ORDER BY amount)
        FROM transactions_v2 WHERE isfinite(amount) GROUP BY ALL"""
    estimated = sort_rows(queries.approx_amount_quantiles(spark, folder))
    exact = query_exact_rows(folder, sql)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (*_, count, amounts) in zip(estimated, exact):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= count / 1000 + 1 for rank in ranks
            )


def test_heavy_hitters_match_exact_keys_meeting_frequency_threshold(spark, folder):
    sql = """
        SELECT kind, value, count(*) AS n, (sum(count(*)) OVER (PARTITION BY kind)) AS total
        FROM (
            SELECT 'transaction' AS kind, transaction_id AS value FROM logs_v2
            UNION ALL SELECT 'user', user_id FROM transactions_v2
            UNION ALL SELECT 'product', product_id FROM order_items
        ) WHERE value IS NOT NULL GROUP BY kind, value QUALIFY n * 500 >= total"""
    assert sort_rows(queries.approx_heavy_hitters(spark, folder)) == query_exact_rows(
        folder, sql
    )
