"""DuckDB reference queries used to cross-check the data quality results."""

from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tallyhouse.functions.duckdb_sql import ORDER_VALUE_SUM, REVENUE_SUM
from tallyhouse.sources.dataset import MAIN_TABLES, TABLE_SCHEMAS, UPLOAD_TABLES
from tallyhouse.sources.delimited import FEEDS
from tallyhouse.sources.duckdb_sql import validated_lines_sql

_TABLES = {name: TABLE_SCHEMAS[name] for name in MAIN_TABLES}

DAILY_COVERAGE = """
    SELECT feed, row_date, count(*) AS row_count,
           count(DISTINCT transaction_id) AS transaction_count
    FROM (
        SELECT 'transactions' AS feed, transaction_date AS row_date, transaction_id
        FROM transactions_v2
        UNION ALL
        SELECT 'logs', event_time::DATE, transaction_id FROM logs_v2
    ) GROUP BY ALL"""


def _table_audit_sql(table: str, schema: StructType) -> str:
    ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString().upper()}" for field in schema
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
               '{",".join(schema.names)}' AS column_names, '{ddl}' AS schema_ddl
        FROM {table}"""


def _column_profile_sql(table: str, field: StructField) -> str:
    def count_where(applies_to: type, condition: str) -> str:
        is_applicable = isinstance(field.dataType, applies_to)
        return f"count(*) FILTER ({condition})" if is_applicable else "NULL::BIGINT"

    return f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
               {count_where(StringType, "v = ''")} AS empty_count,
               {count_where(StringType, "v LIKE ' %' OR v LIKE '% '")} AS padded_count,
               {count_where(NumericType, "v < 0")} AS negative_count
        FROM (SELECT {field.name} AS v FROM {table})"""


def _key_integrity_sql(table: str, other_table: str, join_key: str) -> str:
    id_col = _TABLES[table].names[0]
    duplicates_clause = f"WHERE {id_col} <> '' GROUP BY {id_col} HAVING count(*) > 1"
    return f"""
        SELECT '{table}' AS table_name,
               (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) FROM {table} WHERE {id_col} IS NULL OR {id_col} = '') AS missing_ids,
               (SELECT count(*) FROM (SELECT {id_col} FROM {table} {duplicates_clause})) AS repeated_ids,
               (SELECT count(*) FROM (SELECT {id_col} FROM (SELECT DISTINCT * FROM {table}) {duplicates_clause})
               ) AS conflicting_ids,
               (SELECT count(*) FROM {table} ANTI JOIN {other_table} USING ({join_key})
               ) AS unmatched_rows"""


TABLE_AUDIT = " UNION ALL ".join(
    _table_audit_sql(table, schema) for table, schema in _TABLES.items()
)

COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, field)
    for table, schema in _TABLES.items()
    for field in schema
)

KEY_INTEGRITY = " UNION ALL ".join(
    [
        _key_integrity_sql("transactions_v2", "logs_v2", "transaction_id"),
        _key_integrity_sql("logs_v2", "transactions_v2", "transaction_id"),
        _key_integrity_sql("shop_orders", "order_items", "order_id"),
        _key_integrity_sql("order_items", "shop_orders", "order_id"),
    ]
)

INVALID_LINES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feed, file_name, line_no, reason, line_text
    FROM ({validated_lines_sql(feed)}) WHERE reason IS NOT NULL"""
    for name, feed in FEEDS.items()
)

ORDER_TOTAL_FINDINGS = f"""
    WITH billed AS (
        SELECT order_id, count(*) AS bills, {ORDER_VALUE_SUM} AS billed_total
        FROM shop_orders GROUP BY ALL
    ), itemised AS (
        SELECT order_id, count(*) AS lines, {REVENUE_SUM} AS items_total
        FROM order_items GROUP BY ALL
    )
    SELECT order_id,
           CASE WHEN bills IS NULL THEN 'no_order' WHEN lines IS NULL THEN 'no_items'
                ELSE 'mismatch' END AS finding,
           coalesce(bills, 0) AS order_rows, coalesce(lines, 0) AS item_rows,
           billed_total, items_total
    FROM billed FULL JOIN itemised USING (order_id)
    WHERE bills IS NULL OR lines IS NULL OR billed_total IS DISTINCT FROM items_total"""

DUPLICATE_UPLOADS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feed, file_name, count(*) AS data_lines,
           count(*) FILTER (source < file_name) AS repeated_lines,
           min(source) FILTER (source < file_name) AS earliest_source
    FROM (
        SELECT file_name, min(file_name) OVER (PARTITION BY line_text) AS source
        FROM {UPLOAD_TABLES[name]}
        WHERE line_no > {int(feed.header)} AND trim(line_text, ' ' || chr(9)) <> ''
    ) GROUP BY ALL""" for name, feed in FEEDS.items())

REVENUE_OVERSTATEMENT = f"""
    SELECT order_date, order_count, order_count - distinct_rows AS copy_count,
           reported_total, distinct_total
    FROM (
        SELECT order_date, count(*) AS order_count, {ORDER_VALUE_SUM} AS reported_total
        FROM shop_orders GROUP BY ALL
    ) JOIN (
        SELECT order_date, count(*) AS distinct_rows, {ORDER_VALUE_SUM} AS distinct_total
        FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY ALL
    ) USING (order_date)"""
