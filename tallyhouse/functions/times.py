"""Arithmetic on TIMESTAMP_NTZ values. Arguments are column names or SQL expressions.

`date_trunc` and `timestampdiff` first convert these values to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. The expressions here are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def interval_to_seconds(interval: str) -> Column:
    """Convert an interval to seconds, as a decimal that is safe to sum."""
    return F.expr(f"CAST({interval} AS decimal(18, 6))")


def interval_to_microseconds(interval: str) -> Column:
    """Convert an interval to microseconds."""
    return (interval_to_seconds(interval) * 1_000_000).cast("bigint")


def time_bucket_index(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    # Use 0001-01-01 as the origin so the integer division never operates on negative values.
    elapsed = f"({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    return F.expr(f"{elapsed} DIV INTERVAL '{bucket_seconds}' SECOND")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.expr(
        f"CAST(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp}))"
    )
