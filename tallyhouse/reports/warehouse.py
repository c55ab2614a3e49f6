"""Spark SQL versions of the seven transaction and log reports, over caller-named tables or views.

Intended for teams that maintain their reports in SQL. The queries return the same rows as the
`transactions` and `logs` modules and likewise pre-aggregate before joining. Where a join also
compares key hashes, it does so to let Spark split a hot key; see `operators.joins`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import HALF_UP, exact_sum_sql, count_finite_sql
from tallyhouse.reports.transactions import ACCEPTED_CURRENCIES
from tallyhouse.sources.dataset import LOGS_TABLE, TRANSACTIONS_TABLE
from tallyhouse.workspace import materialize

# Base aggregate that the four transaction reports roll up, referenced as `{totals}`.
TOTALS_SQL = f"""
    SELECT currency, is_fraud, transaction_date, count(*) AS payments,
           {exact_sum_sql("amount")} AS volume, {count_finite_sql("amount")} AS amounts
    FROM IDENTIFIER(:transactions)
    GROUP BY ALL"""

_COUNT = "sum(payments) AS tx_count"
_TOTAL = HALF_UP.cents_sql("sum(volume)")
_MEAN = HALF_UP.quotient_sql("sum(volume)", "sum(amounts)")

REPORT_QUERIES = {
    "currency": f"""
        SELECT currency, {_COUNT}, {_TOTAL} AS total_amount, {_MEAN} AS avg_amount
        FROM {{totals}}
        WHERE currency IN {ACCEPTED_CURRENCIES}
        GROUP BY ALL
        ORDER BY total_amount DESC, currency""",
    "fraud": f"""
        SELECT is_fraud, {_COUNT}, {_TOTAL} AS total_amount, {_MEAN} AS avg_check
        FROM {{totals}}
        GROUP BY ALL
        ORDER BY is_fraud""",
    "daily": f"""
        SELECT transaction_date, {_COUNT}, {_TOTAL} AS daily_total, {_MEAN} AS daily_avg
        FROM {{totals}}
        GROUP BY ALL
        ORDER BY transaction_date""",
    "calendar": f"""
        SELECT month(transaction_date) AS tx_month, dayofweek(transaction_date) AS day_of_week,
               {_COUNT}, {_TOTAL} AS total_amount
        FROM {{totals}}
        GROUP BY ALL
        ORDER BY tx_month, day_of_week""",
    "logs_per_tx": """
        WITH payments AS (
            SELECT transaction_id, amount, currency, count(*) AS copies
            FROM IDENTIFIER(:transactions)
            GROUP BY ALL
        ), logged AS (
            SELECT transaction_id AS logged_id, count(log_id) AS events
            FROM IDENTIFIER(:logs)
            GROUP BY ALL
        )
        SELECT transaction_id, amount, currency, copies * coalesce(events, 0) AS log_count
        FROM payments
        LEFT JOIN logged ON hash(transaction_id) = hash(logged_id) AND transaction_id = logged_id
        ORDER BY log_count DESC, transaction_id, amount, currency
        LIMIT 20""",
    "categories": """
        SELECT category, count(*) AS event_count
        FROM IDENTIFIER(:logs)
        GROUP BY ALL
        ORDER BY event_count DESC, category
        LIMIT 10""",
    "fraud_categories": """
        WITH flags AS (
            SELECT transaction_id AS flagged_id, is_fraud, count(*) AS copies
            FROM IDENTIFIER(:transactions)
            GROUP BY ALL
        )
        SELECT category, is_fraud, sum(copies) AS event_count
        FROM IDENTIFIER(:logs) JOIN flags ON transaction_id = flagged_id
        GROUP BY ALL
        ORDER BY is_fraud DESC, event_count DESC, category""",
}


def run_sql_report(
    spark: SparkSession,
    name: str,
    tx_table: str = TRANSACTIONS_TABLE,
    logs_table: str = LOGS_TABLE,
) -> DataFrame:
    """Run one query from `REPORT_QUERIES` against the given tables or views."""
    tables = {"transactions": tx_table, "logs": logs_table}
    return spark.sql(REPORT_QUERIES[name], tables, totals=spark.sql(TOTALS_SQL, tables))


def run_sql_reports(
    spark: SparkSession, tx_table: str, logs_table: str
) -> dict[str, DataFrame]:
    """Return all `REPORT_QUERIES` results by name. The four transaction reports share one scan."""
    tables = {"transactions": tx_table, "logs": logs_table}
    totals = materialize(spark.sql(TOTALS_SQL, tables))
    return {
        name: spark.sql(sql, tables, totals=totals)
        for name, sql in REPORT_QUERIES.items()
    }
