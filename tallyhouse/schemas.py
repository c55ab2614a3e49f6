"""Schemas of the tables that the library reads and writes.

All transaction and log columns are nullable. Order and item columns are non-nullable, and
`quantity` is an unsigned 32-bit integer. Spark enforces neither constraint, so the file loaders
validate both.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Field metadata key for a column's minimum and maximum allowed values.
VALUE_RANGE = "value_range"

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("user_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("transaction_date", DateType()),
        StructField("is_fraud", IntegerType()),
    ]
)

LOGS = StructType(
    [
        StructField("log_id", StringType()),
        StructField("transaction_id", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("category", StringType()),
        StructField("message", StringType()),
    ]
)

ORDERS = StructType(
    [
        StructField("order_id", StringType(), nullable=False),
        StructField("user_id", StringType(), nullable=False),
        StructField("order_date", DateType(), nullable=False),
        StructField("payment_status", StringType(), nullable=False),
        StructField("total_amount", DoubleType(), nullable=False),
    ]
)

ORDER_ITEMS = StructType(
    [
        StructField("item_id", StringType(), nullable=False),
        StructField("order_id", StringType(), nullable=False),
        StructField("product_id", StringType(), nullable=False),
        StructField(
            "quantity",
            LongType(),
            nullable=False,
            metadata={VALUE_RANGE: [0, 2**32 - 1]},
        ),
        StructField("unit_price", DoubleType(), nullable=False),
    ]
)

EXCHANGE_RATES = StructType(
    [
        StructField("rate_id", LongType(), nullable=False),
        StructField("rate_date", DateType()),
        StructField("currency", StringType()),
        StructField("rate", DoubleType()),
    ]
)

TX_DAILY_AGG = StructType(
    [
        StructField("transaction_date", DateType()),
        StructField("tx_count", LongType()),
        StructField("daily_total", DoubleType()),
        StructField("daily_avg", DoubleType()),
        StructField("fraud_count", LongType()),
    ]
)


def with_delivery_fields(schema: StructType) -> StructType:
    """Prepend the incremental load fields: position within the daily batch, and batch number."""
    arrival_id = StructField("arrival_id", LongType(), nullable=False)
    return StructType(
        [arrival_id, StructField("batch_no", IntegerType(), nullable=False), *schema]
    )


TX_DELIVERIES = with_delivery_fields(TRANSACTIONS)
ORDER_UPDATES = with_delivery_fields(ORDERS)
DELIVERY_ORDER = ("batch_no", "arrival_id")

FILE_LINES = StructType(
    [
        StructField("file_name", StringType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        StructField("line_text", StringType(), nullable=False),
    ]
)

ORDERS_SORT_KEY = ("order_date", "order_id")
ORDER_ITEMS_SORT_KEY = ("order_id", "item_id")
