"""Global and per-group top-N selection without a full sort in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column | str], limit: int | None) -> DataFrame:
    """Sort by `order` and return the first `limit` rows, or all rows if `limit` is None."""
    sorted_df = df.orderBy(*order)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_n_per_group(
    df: DataFrame, key: str, order: Sequence[Column | str], limit: int, rank: str
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the column named by `rank`.

    Spark applies a limit of up to 1,000 in each task before the shuffle, so a group of any size
    shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)
