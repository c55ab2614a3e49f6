"""Compact row hashes that avoid shuffling wide columns or keeping them in state."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash to distinguish rows that share a key; 1 in 10**19 pairs collide."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    return F.xxhash64(
        *(expr for name in columns for expr in (F.isnull(name), F.col(name)))
    )


def digest(*columns: str) -> Column:
    """Return a SHA-256 row hash that is collision-resistant at any table size."""
    row_json = F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
    return F.unhex(F.sha2(row_json, 256))


def set_fingerprint(column: str) -> Column:
    """Aggregate a group's non-null values into a 64-bit hash. The values must be distinct."""
    return F.bit_xor(F.when(F.isnotnull(column), F.xxhash64(column)))
