"""Standard SQL reports match their DataFrame equivalents in schema, values and row order."""

import pytest

from tallyhouse.reports import dashboard, logs, orders, transactions
from tallyhouse.reports.warehouse import REPORT_QUERIES, run_sql_report
from tallyhouse.sources.dataset import Dataset, register_views
from tests.helpers import rows


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_sql_reports_equal_dataframe_reports(spark, awkward_dir, name):
    data = Dataset(spark, awkward_dir)
    register_views(some_payments=data.transactions, some_logs=data.logs)
    expected = {
        "currency": transactions.tx_by_currency(data.transactions),
        "fraud": transactions.tx_by_fraud_flag(data.transactions),
        "daily": transactions.tx_daily(data.transactions),
        "calendar": transactions.tx_by_month_weekday(data.transactions),
        "logs_per_tx": logs.logs_per_tx(data.transactions, data.logs),
        "categories": logs.top_log_categories(data.logs),
        "fraud_categories": logs.log_categories_by_fraud(data.transactions, data.logs),
    }[name]
    actual = run_sql_report(spark, name, "some_payments", "some_logs")
    assert actual.dtypes == expected.dtypes
    # Compare as strings because an unrounded amount can be NaN.
    assert str(rows(actual)) == str(rows(expected))
