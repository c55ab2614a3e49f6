"""Helpers for reading corpus tables and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import storage


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    """Read the table at `<base_path>/<table_name>.parquet`."""
    return spark.read.parquet(storage.join(base_path, f"{table_name}.parquet"))


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def doc_key() -> Column:
    """Build a composite join key of `doc_id` and a text hash, tolerating null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "doc_key"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_key` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(doc_key(), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
