"""DuckDB reference queries for cross-checking the output of each batch job."""

from tallyhouse.functions.duckdb_sql import AMOUNT_MEAN, AMOUNT_SUM
from tallyhouse.reports.duckdb_sql import (
    TX_BY_CURRENCY,
    TX_BY_FRAUD_FLAG,
    TX_DAILY,
    daily_aggregate_sql,
)

MART_OVERVIEW = f"""
    SELECT 'agg_currency' AS mart, currency AS group_key, tx_count AS row_count,
           total_amount, avg_amount
    FROM ({TX_BY_CURRENCY})
    UNION ALL
    SELECT 'agg_fraud', is_fraud::VARCHAR, tx_count, total_amount, avg_check
    FROM ({TX_BY_FRAUD_FLAG})
    UNION ALL
    SELECT 'agg_daily', transaction_date::VARCHAR, tx_count, daily_total, daily_avg
    FROM ({TX_DAILY})
    UNION ALL
    SELECT 'agg_top_categories', category, count(*), NULL, NULL FROM logs_v2 GROUP BY category"""

ALL_TRANSACTIONS = "SELECT * FROM transactions_v2"

EXCHANGED_TRANSACTIONS = """
    SELECT nullif(transaction_id, '') AS transaction_id, nullif(user_id, '') AS user_id, amount,
           nullif(currency, '') AS currency, transaction_date, is_fraud
    FROM transactions_v2"""

EXCHANGED_LOGS = """
    SELECT nullif(log_id, '') AS log_id, nullif(transaction_id, '') AS transaction_id, event_time,
           nullif(category, '') AS category, nullif(message, '') AS message
    FROM logs_v2"""

SORT_KEY_COUNTS = """
    SELECT 'shop_orders' AS table_name, order_date::VARCHAR AS key_1, order_id AS key_2,
           count(*) AS row_count
    FROM shop_orders GROUP BY order_date, order_id
    UNION ALL
    SELECT 'order_items', order_id, item_id, count(*) FROM order_items GROUP BY order_id, item_id"""

UPDATED_ORDERS = """
    SELECT * FROM shop_orders ANTI JOIN order_updates USING (order_id)
    UNION ALL
    SELECT * EXCLUDE (arrival_id, batch_no) FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC, arrival_id DESC) = 1"""

STATUS_HISTORY = """
    WITH observations AS (
        SELECT order_id, false AS delivered, 0 AS batch_no, min(payment_status) AS payment_status
        FROM shop_orders GROUP BY order_id
        UNION ALL
        SELECT order_id, true, batch_no, arg_max(payment_status, arrival_id)
        FROM order_updates GROUP BY ALL
    ), changes AS (
        FROM observations
        QUALIFY payment_status IS DISTINCT FROM
                lag(payment_status) OVER (PARTITION BY order_id ORDER BY delivered, batch_no)
    )
    SELECT order_id, (row_number() OVER periods)::INTEGER AS version_no, payment_status,
           batch_no AS from_batch, lead(batch_no) OVER periods AS to_batch
    FROM changes WINDOW periods AS (PARTITION BY order_id ORDER BY delivered, batch_no)"""

DISTINCT_ITEMS = "SELECT *, count(*) AS copies FROM order_items GROUP BY ALL"

_LATEST_DELIVERIES_CTE = """
    winners AS (
        SELECT * EXCLUDE (arrival_id, batch_no) FROM tx_deliveries WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY batch_no DESC, arrival_id DESC
        ) = 1
    )"""

CORRECTION_CHANGES = f"""
    WITH {_LATEST_DELIVERIES_CTE}, identical AS (FROM winners INTERSECT FROM transactions_v2),
    counted AS (
        SELECT w.*, count(t.transaction_id) AS replaced_rows
        FROM winners w LEFT JOIN transactions_v2 t ON w.transaction_id = t.transaction_id
        GROUP BY ALL
    )
    SELECT * EXCLUDE (replaced_rows),
           CASE WHEN replaced_rows = 0 THEN 'insert'
                WHEN replaced_rows = 1 AND transaction_id IN (SELECT transaction_id FROM identical)
                THEN 'unchanged' ELSE 'update' END AS action,
           replaced_rows
    FROM counted"""

REFRESHED_DAILY_AGGREGATE = f"""
    WITH {_LATEST_DELIVERIES_CTE}, corrected AS (
        FROM transactions_v2 ANTI JOIN winners USING (transaction_id) UNION ALL FROM winners
    ), changed AS (
        FROM transactions_v2 SEMI JOIN winners USING (transaction_id) UNION ALL FROM winners
    )
    SELECT *, EXISTS (
               FROM changed c WHERE c.transaction_date IS NOT DISTINCT FROM d.transaction_date
           ) AS refreshed
    FROM ({daily_aggregate_sql("corrected")}) d"""

NIGHTLY_RESTATEMENTS = f"""
    WITH delivered AS (
        SELECT *, (dense_rank() OVER (ORDER BY batch_no))::INTEGER AS night FROM tx_deliveries
    ), versions AS (
        SELECT *, 0 AS night FROM transactions_v2
        UNION ALL BY NAME
        FROM delivered WHERE transaction_id IS NOT NULL
    ), nights AS (
        SELECT 0 AS night_no UNION SELECT night FROM delivered
    ), sources AS (
        FROM nights JOIN versions ON night <= night_no
        QUALIFY rank() OVER (
            PARTITION BY night_no, transaction_id ORDER BY night DESC, arrival_id DESC
        ) = 1
    ), loads AS (
        SELECT night_no, transaction_date, count(*) AS tx_count, {AMOUNT_SUM} AS daily_total,
               {AMOUNT_MEAN} AS daily_avg, count(*) FILTER (is_fraud = 1) AS fraud_count
        FROM sources GROUP BY night_no, transaction_date
    ), compared AS (
        SELECT *, [tx_count, daily_total, daily_avg, fraud_count] AS figures,
               lag(figures) OVER (PARTITION BY transaction_date ORDER BY night_no) AS earlier
        FROM loads
    )
    SELECT night_no, transaction_date, if(earlier IS NULL, 'new', 'restated') AS change,
           tx_count, daily_total, daily_avg, fraud_count,
           count(*) FILTER (earlier IS NULL) OVER (ORDER BY night_no) AS served_rows
    FROM compared WHERE figures IS DISTINCT FROM earlier"""

CLASSIFIED_RECORDS = """
    WITH records AS (
        SELECT transaction_id, user_id, amount,
               translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz',
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
               transaction_date, is_fraud, count(*) AS copies
        FROM transactions_v2 GROUP BY ALL
    )
    SELECT * EXCLUDE (copies),
           CASE WHEN coalesce(transaction_id, '') = '' THEN 'missing_id'
                WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'conflicting_id'
                WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
                WHEN NOT regexp_full_match(coalesce(currency, ''), '[A-Z]{3}') THEN 'bad_currency'
                WHEN coalesce(year(transaction_date), 0) NOT IN (2024, 2025) THEN 'bad_date'
                WHEN is_fraud NOT IN (0, 1) THEN 'bad_flag'
                ELSE 'clean' END AS outcome,
           copies
    FROM records"""

ERASURE_RECONCILIATION = """
    WITH parents AS (
        SELECT 'transactions_v2' AS family, transaction_id AS link_id, user_id,
               transaction_date AS day
        FROM transactions_v2
        UNION ALL SELECT 'shop_orders', order_id, user_id, order_date FROM shop_orders
    ), marked AS (
        SELECT *, coalesce(user_id, '') <> ''
                  AND count(*) FILTER (day >= '2025-01-01') OVER (PARTITION BY user_id) = 0 AS goes
        FROM parents
    ), children AS (
        SELECT 'logs_v2' AS table_name, 'transactions_v2' AS family, transaction_id AS link_id
        FROM logs_v2
        UNION ALL SELECT 'order_items', 'shop_orders', order_id FROM order_items
    ), judged AS (
        SELECT family AS table_name, link_id, goes FROM marked
        UNION ALL
        SELECT table_name, link_id, coalesce(goes, false)
        FROM children
        LEFT JOIN (SELECT family, link_id, bool_and(goes) AS goes FROM marked GROUP BY ALL)
        USING (family, link_id)
    )
    SELECT table_name, link_id, count(*) FILTER (NOT goes) AS kept_rows,
           count(*) FILTER (goes) AS erased_rows
    FROM judged GROUP BY ALL"""
