"""Calendar lookback windows for tables already aggregated to daily grain."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def calendar_day_window(key: str, date_col: str) -> WindowSpec:
    """Return a window partitioned by `key` whose `rangeBetween` counts calendar days, not rows.

    With one row per key and day, the date range bounds the size of each window partition.
    """
    return Window.partitionBy(key).orderBy(F.unix_date(date_col))


def carry_forward(daily_df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Repeat each row for its own date and the next `days` days, adding its `age` in days.

    Grouping the result by `date_col` gives rolling aggregates for a single time series without
    moving the whole series into one partition.
    """
    exploded = daily_df.withColumn("age", F.expr(f"explode(sequence(0, {days}))"))
    return exploded.withColumn(date_col, F.date_add(date_col, "age"))
