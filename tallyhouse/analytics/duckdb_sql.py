"""DuckDB reference queries used to cross-check the results of the exact analyses."""

from tallyhouse.functions.duckdb_sql import (
    AMOUNT,
    ORDER_VALUE,
    ORDER_VALUE_SUM,
    REVENUE_SUM,
    round_half_even,
    round_half_up,
    to_micros,
)
from tallyhouse.reports.duckdb_sql import PRODUCT_SALES

FRAUD_ROLLUP = f"""
    SELECT CASE grouping(currency, tx_year, tx_month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'currency' ELSE 'all'
           END AS rollup_level,
           currency, tx_year, tx_month, count(*) AS tx_count,
           count(*) FILTER (is_fraud = 1) AS fraud_count,
           fraud_count / nullif(tx_count, 0) AS fraud_rate,
           {round_half_up(f"sum({AMOUNT}) FILTER (is_fraud = 1)")} AS fraud_amount
    FROM (
        SELECT *, year(transaction_date)::INTEGER AS tx_year,
               month(transaction_date)::INTEGER AS tx_month
        FROM transactions_v2
    )
    GROUP BY ROLLUP (currency, tx_year, tx_month)"""

DAILY_TREND = f"""
    WITH daily AS (
        SELECT currency, transaction_date, sum({AMOUNT}) AS volume
        FROM transactions_v2 WHERE transaction_date IS NOT NULL GROUP BY ALL
    ), aged AS (
        SELECT d.currency, d.transaction_date, e.volume,
               d.transaction_date - e.transaction_date AS age
        FROM daily d JOIN daily e
          ON d.currency IS NOT DISTINCT FROM e.currency AND e.transaction_date <= d.transaction_date
    )
    SELECT currency, transaction_date,
           {round_half_up("sum(volume) FILTER (age = 0)")} AS daily_total,
           {round_half_up("sum(volume) FILTER (age < 7)")} AS total_7d,
           {round_half_up("sum(volume)")} AS running_total,
           {round_half_up("sum(volume) FILTER (age = 7)")} AS week_ago_total
    FROM aged GROUP BY ALL"""

FRAUD_SPIKE_DAYS = """
    WITH daily AS (
        SELECT transaction_date, count(*) AS tx_count, count(*) FILTER (is_fraud = 1) AS fraud_count
        FROM transactions_v2 WHERE transaction_date IS NOT NULL GROUP BY ALL
    )
    SELECT d.transaction_date, d.tx_count, d.fraud_count, d.fraud_count / d.tx_count AS fraud_rate,
           sum(e.fraud_count) / sum(e.tx_count) AS baseline_rate,
           coalesce(d.fraud_count >= 3
                    AND d.fraud_count * sum(e.tx_count) >= 3 * sum(e.fraud_count) * d.tx_count,
                    false) AS is_spike
    FROM daily d LEFT JOIN daily e ON d.transaction_date - e.transaction_date BETWEEN 1 AND 28
    GROUP BY d.transaction_date, d.tx_count, d.fraud_count"""

USER_VELOCITY = """
    WITH daily AS (
        SELECT user_id, transaction_date, count(*) AS n, count(*) FILTER (is_fraud = 1) AS frauds
        FROM transactions_v2 GROUP BY ALL
    ), aged AS (
        SELECT d.user_id, d.transaction_date, e.n, e.frauds,
               d.transaction_date - e.transaction_date AS age
        FROM daily d JOIN daily e
          ON d.user_id = e.user_id AND e.transaction_date <= d.transaction_date
    )
    SELECT user_id, transaction_date,
           (sum(n) FILTER (age = 0))::BIGINT AS tx_count,
           (sum(n) FILTER (age < 7))::BIGINT AS count_7d,
           (sum(n) FILTER (age < 30))::BIGINT AS count_30d,
           (min(age) FILTER (age > 0))::INTEGER AS days_since_previous,
           coalesce(sum(frauds) FILTER (age > 0), 0)::BIGINT AS earlier_frauds
    FROM aged GROUP BY ALL"""

DOUBLE_CHARGES = """
    SELECT user_id, transaction_date, currency, amount,
           count(DISTINCT transaction_id) AS charge_count,
           min(transaction_id) AS first_id, max(transaction_id) AS last_id
    FROM transactions_v2
    WHERE isfinite(amount) AND amount > 0 AND user_id IS NOT NULL AND currency IS NOT NULL
      AND transaction_date IS NOT NULL
    GROUP BY ALL HAVING charge_count >= 2"""

CATEGORY_LIFT = """
    WITH verdicts AS (
        SELECT transaction_id, count(*) FILTER (is_fraud = 1) > 0 AS fraudulent
        FROM transactions_v2 WHERE transaction_id IS NOT NULL GROUP BY ALL
    )
    SELECT category, count(DISTINCT transaction_id) AS tx_count,
           count(DISTINCT transaction_id) FILTER (fraudulent) AS fraud_count,
           fraud_count / tx_count AS fraud_rate,
           fraud_rate / (SELECT nullif(avg(fraudulent::INTEGER), 0) FROM verdicts) AS lift
    FROM logs_v2 JOIN verdicts USING (transaction_id) GROUP BY category"""

_USER_LINKS = """
    uses AS (
        SELECT DISTINCT user_id, regexp_extract(message, 'device=([0-9a-f]{10})', 1) AS device
        FROM logs_v2 JOIN transactions_v2 USING (transaction_id)
        WHERE user_id IS NOT NULL AND device <> ''
    ), links AS (
        SELECT DISTINCT a.user_id, b.user_id AS linked
        FROM uses a JOIN uses b ON a.device = b.device AND a.user_id <> b.user_id
    ), fraudsters AS (
        SELECT DISTINCT user_id FROM transactions_v2 WHERE is_fraud = 1 AND user_id IS NOT NULL
    )"""

LINKED_USER_RINGS = f"""
    WITH RECURSIVE {_USER_LINKS}, reachable(origin, user_id) AS (
        SELECT user_id, user_id FROM links
        UNION
        SELECT origin, linked FROM reachable JOIN links USING (user_id) WHERE origin < linked
    ), members AS (
        SELECT user_id, min(origin) AS ring_id FROM reachable GROUP BY ALL
    )
    SELECT m.user_id, ring_id, count(*) OVER ring AS ring_size,
           count(f.user_id) OVER ring AS fraud_users
    FROM members m LEFT JOIN fraudsters f ON m.user_id = f.user_id
    WINDOW ring AS (PARTITION BY ring_id)"""

FRAUD_EXPOSURE = f"""
    WITH RECURSIVE {_USER_LINKS},
    reached(user_id, hops, nearest_fraud_user) USING KEY (user_id) AS (
        SELECT user_id, 0, user_id FROM fraudsters
        UNION ALL
        SELECT linked, min(hops) + 1, min(nearest_fraud_user)
        FROM reached JOIN links USING (user_id)
        WHERE linked NOT IN (SELECT user_id FROM recurring.reached)
        GROUP BY linked
    )
    FROM reached"""

_EVENT_ORDER_BY = "ORDER BY event_time, log_id NULLS FIRST, category NULLS FIRST"

TIMELINES = f"""
    SELECT transaction_id, count(*) AS event_count,
           min(event_time) AS first_time, max(event_time) AS last_time,
           first(category {_EVENT_ORDER_BY}) AS first_category,
           last(category {_EVENT_ORDER_BY}) AS last_category, max(gap) AS longest_gap_us
    FROM (
        SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER trail AS gap
        FROM logs_v2 WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL
        WINDOW trail AS (PARTITION BY transaction_id {_EVENT_ORDER_BY})
    ) GROUP BY ALL"""

CATEGORY_TRANSITIONS = f"""
    WITH steps AS (
        SELECT lag(category) OVER trail AS from_category, category AS to_category,
               epoch_us(event_time) - lag(epoch_us(event_time)) OVER trail AS gap
        FROM (SELECT DISTINCT * FROM logs_v2)
        WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL AND category IS NOT NULL
        WINDOW trail AS (PARTITION BY transaction_id {_EVENT_ORDER_BY})
    )
    SELECT from_category, to_category, count(*) AS transition_count,
           avg(gap) / 1000000 AS mean_seconds,
           count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS from_share
    FROM steps WHERE from_category IS NOT NULL GROUP BY from_category, to_category"""

PAYMENT_FUNNEL = """
    WITH started AS (
        SELECT transaction_id, min(event_time) AS start_time FROM logs_v2
        WHERE category = 'auth' AND transaction_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    ), paid AS (
        SELECT transaction_id, min(event_time) AS paid_time
        FROM logs_v2 JOIN started USING (transaction_id)
        WHERE category = 'payment' AND event_time >= start_time GROUP BY ALL
    ), settled AS (
        SELECT transaction_id, min(event_time) AS settled_time
        FROM logs_v2 JOIN paid USING (transaction_id)
        WHERE category = 'settlement' AND event_time >= paid_time GROUP BY ALL
    )
    SELECT start_time::DATE AS start_date, count(*) AS started_count,
           count(paid_time) AS paid_count, count(settled_time) AS settled_count
    FROM started LEFT JOIN paid USING (transaction_id) LEFT JOIN settled USING (transaction_id)
    GROUP BY ALL"""

MESSAGE_PATTERNS = """
    SELECT category, regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern,
           count(*) AS event_count, count(DISTINCT transaction_id) AS transaction_count,
           min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM logs_v2 WHERE message IS NOT NULL GROUP BY ALL"""

ORDER_VALUE_PERCENTILES = """
    SELECT order_month, payment_status, len(amounts) AS order_count,
           amounts[(50 * order_count + 99) // 100] AS p50,
           amounts[(90 * order_count + 99) // 100] AS p90,
           amounts[(99 * order_count + 99) // 100] AS p99
    FROM (
        SELECT date_trunc('month', order_date)::DATE AS order_month, payment_status,
               list(total_amount ORDER BY total_amount) AS amounts
        FROM shop_orders WHERE isfinite(total_amount) GROUP BY ALL
    )"""

COHORT_RETENTION = """
    WITH paid AS (
        SELECT user_id, order_date,
               date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE
                   AS cohort_month
        FROM shop_orders
        WHERE payment_status = 'paid' AND user_id <> '' AND order_date <> DATE '1970-01-01'
    ), cohorts AS (
        SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM paid GROUP BY ALL
    )
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS month_offset,
           count(DISTINCT user_id) AS active_users, cohort_size,
           active_users / cohort_size AS retention
    FROM paid JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size"""


def _quintile_score_sql(column: str) -> str:
    zero_based_rank = f"rank() OVER (ORDER BY {column} NULLS FIRST) - 1"
    return f"(1 + 5 * ({zero_based_rank}) // count(*) OVER ())::INTEGER"


RFM_SCORES = f"""
    SELECT *, {_quintile_score_sql("last_order_date")} AS recency_score,
           {_quintile_score_sql("order_count")} AS frequency_score, {_quintile_score_sql("total_spent")} AS monetary_score
    FROM (
        SELECT user_id, max(order_date) AS last_order_date, count(*) AS order_count,
               {ORDER_VALUE_SUM} AS total_spent
        FROM shop_orders WHERE payment_status = 'paid' AND user_id <> '' GROUP BY ALL
    )"""

_PAID_TOTAL = round_half_even(f"sum({ORDER_VALUE}) FILTER (payment_status = 'paid')")

USER_OVERVIEW = f"""
    WITH payments AS (
        SELECT user_id, count(*) AS payments, count(*) FILTER (is_fraud = 1) AS frauds,
               min(transaction_date) AS first_payment, max(transaction_date) AS last_payment
        FROM transactions_v2 GROUP BY ALL
    ), purchases AS (
        SELECT user_id, count(*) AS purchases,
               count(*) FILTER (payment_status = 'cancelled') AS cancelled,
               {_PAID_TOTAL} AS paid_total,
               min(order_date) AS first_order, max(order_date) AS last_order
        FROM shop_orders GROUP BY ALL
    )
    SELECT user_id, coalesce(payments, 0) AS tx_count, coalesce(frauds, 0) AS fraud_count,
           coalesce(purchases, 0) AS order_count, coalesce(cancelled, 0) AS cancelled_count,
           paid_total, least(first_payment, first_order) AS first_seen,
           greatest(last_payment, last_order) AS last_seen
    FROM payments FULL JOIN purchases USING (user_id) WHERE user_id <> ''"""

TOP_PRODUCTS_BY_MONTH = f"""
    SELECT order_month,
           row_number() OVER (
               PARTITION BY order_month ORDER BY product_revenue DESC NULLS LAST, product_id
           )::INTEGER AS product_rank,
           product_id, total_qty, product_revenue
    FROM (
        SELECT date_trunc('month', order_date)::DATE AS order_month, product_id,
               sum(quantity)::BIGINT AS total_qty, {REVENUE_SUM} AS product_revenue
        FROM order_items JOIN shop_orders USING (order_id)
        WHERE payment_status = 'paid' GROUP BY ALL
    ) QUALIFY product_rank <= 10"""

REVENUE_CONCENTRATION = f"""
    SELECT product_id, product_revenue, row_number() OVER ranking AS product_rank,
           (sum(product_revenue::DECIMAL(30, 2)) OVER ranking)::DOUBLE
               / (sum(product_revenue::DECIMAL(30, 2)) OVER ())::DOUBLE AS cumulative_share
    FROM ({PRODUCT_SALES}) WHERE product_revenue > 0
    WINDOW ranking AS (ORDER BY product_revenue DESC, product_id)"""

PRODUCT_PAIRS = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
        FROM (
            SELECT DISTINCT order_id, product_id FROM order_items JOIN shop_orders USING (order_id)
            WHERE payment_status = 'paid' AND product_id <> ''
        )
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3"""

VOLUME_IN_USD = f"""
    WITH usable AS (
        SELECT currency, rate_date, arg_max(rate, rate_id) AS rate FROM exchange_rates
        WHERE isfinite(rate) AND rate > 0 AND currency <> 'USD' GROUP BY ALL
    ), rated AS (
        SELECT t.*, rate_date, if(t.currency = 'USD', 1, r.rate) AS rate
        FROM transactions_v2 t
        ASOF LEFT JOIN usable r ON t.currency = r.currency AND transaction_date >= rate_date
    )
    SELECT transaction_date, count(*) AS tx_count,
           count({AMOUNT}) FILTER (rate IS NOT NULL) AS converted_count,
           count({AMOUNT}) FILTER (rate_date < transaction_date) AS carried_count,
           count({AMOUNT}) FILTER (rate IS NULL) AS no_rate_count,
           {round_half_up(f"sum({AMOUNT} * {to_micros('rate')})", "1000000::HUGEINT")} AS base_total
    FROM rated GROUP BY transaction_date"""
