"""Tests for comparing exact query results with their DuckDB reference SQL."""

import pytest
from tallyhouse.reports import duckdb_sql as reports_sql
from tallyhouse.reports import queries as reports
from tests.helpers import assert_matches_sql


def test_comparison_detects_one_cent_difference(spark, small_dir):
    reference_sql = reports_sql.TX_BY_CURRENCY
    altered_sql = (
        f"SELECT * REPLACE (total_amount + 0.01 AS total_amount) FROM ({reference_sql})"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(
            reports.tx_by_currency(spark, small_dir), altered_sql, small_dir
        )
