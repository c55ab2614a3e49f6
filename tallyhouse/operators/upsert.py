"""Last-write-wins deduplication and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_cols`.

    Uses an aggregation instead of a window so each task reduces a hot key to one row before the
    shuffle. Version ties are broken by the remaining columns, never by arrival order.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


def anti_join_by_key(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `other_df`, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def semi_join_by_key(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in `other_df`, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def upsert_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `target_df`, replacing all rows with a matching key.

    `updates_df` should have one row per key, e.g. the output of `latest_by_key` or an aggregation.
    """
    return anti_join_by_key(target_df, updates_df, keys).unionByName(
        updates_df.select(*target_df.columns)
    )


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*(F.col(key).alias(f"_listed_{key}") for key in keys))
    return df.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"_listed_{key}")) for key in keys], how
    )
