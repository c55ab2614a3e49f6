"""Entry points that run the data quality checks on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import union_all
from tallyhouse.quality import audit, validation
from tallyhouse.sources.dataset import (
    ITEMS_TABLE,
    LOGS_TABLE,
    MAIN_TABLES,
    ORDERS_TABLE,
    TRANSACTIONS_TABLE,
    Dataset,
)
from tallyhouse.workspace import new_temp_path


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and stored schema of each of the four main tables."""
    dataset = Dataset(spark, data_dir)
    return audit.audit_tables(
        {name: dataset.table(name, declared=False) for name in MAIN_TABLES}
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct transactions per feed and day to help detect missing uploads."""
    dataset = Dataset(spark, data_dir)
    return audit.daily_coverage(dataset.transactions, dataset.logs)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct, empty, padded and negative values per column of the main tables."""
    return audit.profile_tables(Dataset(spark, data_dir).main_tables())


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate, conflicting and unmatched keys in the main tables."""
    dataset = Dataset(spark, data_dir)
    payment_tables = {
        TRANSACTIONS_TABLE: dataset.transactions,
        LOGS_TABLE: dataset.logs,
    }
    shop_tables = {ORDERS_TABLE: dataset.orders, ITEMS_TABLE: dataset.items}
    return union_all(
        [
            audit.check_key_integrity(payment_tables, "transaction_id"),
            audit.check_key_integrity(shop_tables, "order_id"),
        ]
    )


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uploaded lines that fail validation to a new quarantine directory and return them."""
    uploads = Dataset(spark, data_dir).uploads()
    return validation.quarantine_invalid_lines(
        uploads, new_temp_path(spark, "quarantine")
    )


def repeated_upload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each uploaded file that also appear in an earlier file."""
    return validation.find_duplicate_uploads(Dataset(spark, data_dir).uploads())
