"""DuckDB reference queries used to cross-check the standard reports."""

from tallyhouse.functions.duckdb_sql import (
    AMOUNT_MEAN,
    AMOUNT_SUM,
    ORDER_VALUE_MEAN,
    ORDER_VALUE_SUM,
    PRICE_MEAN,
    REVENUE_SUM,
)


def daily_aggregate_sql(source: str) -> str:
    """Build SQL that aggregates transactions by day from a table or parenthesised subquery."""
    return f"""
        SELECT transaction_date, count(*) AS tx_count, {AMOUNT_SUM} AS daily_total,
               {AMOUNT_MEAN} AS daily_avg, count(*) FILTER (is_fraud = 1) AS fraud_count
        FROM {source} GROUP BY ALL"""


TX_BY_CURRENCY = f"""
    SELECT currency, count(*) AS tx_count, {AMOUNT_SUM} AS total_amount, {AMOUNT_MEAN} AS avg_amount
    FROM transactions_v2 WHERE currency IN ('USD', 'EUR', 'RUB') GROUP BY ALL"""

TX_BY_FRAUD_FLAG = f"""
    SELECT is_fraud, count(*) AS tx_count, {AMOUNT_SUM} AS total_amount, {AMOUNT_MEAN} AS avg_check
    FROM transactions_v2 GROUP BY ALL"""

TX_DAILY_FRAUD = daily_aggregate_sql("transactions_v2")

TX_DAILY = f"SELECT * EXCLUDE (fraud_count) FROM ({TX_DAILY_FRAUD})"

TX_BY_MONTH_WEEKDAY = f"""
    SELECT month(transaction_date)::INTEGER AS tx_month,
           (dayofweek(transaction_date) + 1)::INTEGER AS day_of_week,
           count(*) AS tx_count, {AMOUNT_SUM} AS total_amount
    FROM transactions_v2 GROUP BY ALL"""

LOG_COUNTS = """
    SELECT transaction_id, amount, currency, count(log_id) AS log_count
    FROM transactions_v2 LEFT JOIN logs_v2 USING (transaction_id) GROUP BY ALL"""

LOGS_PER_TX = f"""
    {LOG_COUNTS}
    ORDER BY log_count DESC, transaction_id NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST
    LIMIT 20"""

TOP_LOG_CATEGORIES = """
    SELECT category, count(*) AS event_count FROM logs_v2 GROUP BY ALL
    ORDER BY event_count DESC, category NULLS FIRST LIMIT 10"""

LOG_CATEGORIES_BY_FRAUD = """
    SELECT category, is_fraud, count(*) AS event_count
    FROM logs_v2 JOIN transactions_v2 USING (transaction_id) GROUP BY ALL"""

ORDERS_BY_STATUS = f"""
    SELECT payment_status, count(*) AS order_count, {ORDER_VALUE_SUM} AS total_sum,
           {ORDER_VALUE_MEAN} AS avg_order_amount
    FROM shop_orders GROUP BY ALL"""

ITEMS_BY_STATUS = f"""
    SELECT payment_status, count(DISTINCT order_id) AS order_count,
           sum(quantity)::BIGINT AS total_qty, {REVENUE_SUM} AS items_total,
           {PRICE_MEAN} AS avg_unit_price
    FROM shop_orders JOIN order_items USING (order_id) GROUP BY ALL"""

ORDERS_DAILY = f"""
    SELECT order_date, count(*) AS order_count, {ORDER_VALUE_SUM} AS daily_total
    FROM shop_orders GROUP BY ALL"""

TOP_USERS = f"""
    SELECT user_id, count(*) AS order_count, {ORDER_VALUE_SUM} AS total_spent,
           {ORDER_VALUE_MEAN} AS avg_order
    FROM shop_orders GROUP BY ALL ORDER BY total_spent DESC NULLS LAST, user_id LIMIT 10"""

PRODUCT_SALES = f"""
    SELECT product_id, sum(quantity)::BIGINT AS total_qty, {REVENUE_SUM} AS product_revenue
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE payment_status = 'paid' GROUP BY ALL"""

TOP_PRODUCTS = (
    f"{PRODUCT_SALES} ORDER BY product_revenue DESC NULLS LAST, product_id LIMIT 10"
)

REVENUE_BY_DATE = f"SELECT order_date, daily_total AS revenue FROM ({ORDERS_DAILY})"

STATUS_SHARE = f"""
    SELECT payment_status, order_count, total_sum,
           order_count / sum(order_count) OVER () AS order_share,
           total_sum / nullif(sum(total_sum::DECIMAL(30, 2)) OVER (), 0) AS revenue_share
    FROM ({ORDERS_BY_STATUS})"""

TOP_SPENDERS = f"SELECT user_id, total_spent FROM ({TOP_USERS})"

ACTIVE_ORDER_CHART_POINTS = f"""
    WITH live AS (FROM shop_orders WHERE payment_status IN ('paid', 'pending'))
    FROM (
        WITH shop_orders AS (FROM live)
        SELECT 'revenue_by_date' AS chart, order_date::VARCHAR AS label, revenue
        FROM ({REVENUE_BY_DATE})
        UNION ALL BY NAME
        SELECT 'status_share' AS chart, payment_status AS label, total_sum AS revenue,
               order_count, order_share, revenue_share
        FROM ({STATUS_SHARE})
        UNION ALL BY NAME
        SELECT 'top_users' AS chart, user_id AS label, total_spent AS revenue FROM ({TOP_SPENDERS})
    )"""

ACTIVE_ORDER_CHART_VALUES = (
    f"SELECT chart, label, revenue AS value FROM ({ACTIVE_ORDER_CHART_POINTS})"
)

TOP_SPENDERS_BY_SELECTION = f"""
    WITH selections(selection) AS (
        VALUES ('all'), ('cancelled'), ('paid'), ('pending'), ('cancelled+paid'),
               ('cancelled+pending'), ('paid+pending'), ('cancelled+paid+pending')
    ), spending AS (
        SELECT selection, user_id, {ORDER_VALUE_SUM} AS total_spent
        FROM shop_orders JOIN selections
          ON selection = 'all' OR list_contains(string_split(selection, '+'), payment_status)
        GROUP BY ALL
    )
    SELECT selection,
           row_number() OVER (
               PARTITION BY selection ORDER BY total_spent DESC NULLS LAST, user_id
           )::INTEGER AS user_rank,
           user_id, total_spent
    FROM spending QUALIFY user_rank <= 10"""
