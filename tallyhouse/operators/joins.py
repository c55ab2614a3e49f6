"""A lookup join for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup_df` that has few rows per key.

    `how` is `inner` or one of the left joins. The keys must have the same types on both sides.

    Spark broadcasts the lookup if its measured size allows. Otherwise adaptive query execution
    splits skewed partitions, but only if both inputs come directly from a shuffle and no
    downstream step relies on the join's partitioning. A lookup that has just been aggregated by
    the key breaks the first condition, and grouping by the key afterwards breaks the second.
    Also joining on the key's hash gives the join its own partitioning, which satisfies both.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    if any(
        df.schema[key].dataType != lookup_df.schema[key].dataType for key in join_keys
    ):
        raise TypeError(f"The keys {join_keys} have different types in the two tables")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    hash_condition = F.hash(*join_keys) == F.hash(*key_aliases.values())
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [hash_condition, *key_conditions],
        how,
    )
    return joined.drop(*key_aliases.values())
