"""Running totals, percentiles and previous-row lookups over groups too large for one task.

A window function sends each group to a single task. These operators first range-partition the
rows by sort order, which Spark balances by size. Windows then run within each partition, and one
summary row per partition carries the result across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize

_PARTITION_ID = "_slice"
_GROUP = "_group"

HOT_GROUP_ROWS = 50_000
_MAX_HOT_GROUPS = 1_000
_SAMPLED_ROWS_PER_HOT_GROUP = 100


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add `running_<name>` and `overall_<name>` for each of `values`, which must not be null.

    The first is the group's cumulative sum through the current row; the second is the group total.
    With no `keys` the whole table is one group. `order` must not have ties.
    """
    # A struct key makes the join null-safe and works even when there are no grouping columns.
    keyed = rows.withColumn(_GROUP, F.struct(F.lit(0).alias("all"), *keys))
    partitioned = _range_partition(keyed, [*keys, *order])

    subtotals = partitioned.groupBy(_GROUP, _PARTITION_ID).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy(_GROUP)
    cumulative_window = group_window.orderBy(_PARTITION_ID)
    offsets = subtotals.select(
        _GROUP,
        _PARTITION_ID,
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(f"running_{name}")
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"overall_{name}") for name in values),
    )

    partition_window = (
        Window.partitionBy(_GROUP, _PARTITION_ID)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.sum(value).over(partition_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, [_GROUP, _PARTITION_ID])
        .withColumns(running_totals)
        .drop(_GROUP, _PARTITION_ID)
    )


def with_rank(
    rows: DataFrame, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number using a single shuffle. `order` must not have ties."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        _PARTITION_ID: F.spark_partition_id(),
        rank_col: F.monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_rows.withColumns({**id_cols, _GROUP: F.lit(0)}))

    # The ids are consecutive within a partition, so one offset per shuffle partition is enough.
    partition_stats = partitioned.groupBy(_GROUP, _PARTITION_ID).agg(
        F.count("*").alias("rows"), F.max(rank_col).alias("end")
    )
    last_rank = F.sum("rows").over(Window.partitionBy(_GROUP).orderBy(_PARTITION_ID))
    offsets = F.broadcast(
        partition_stats.select(
            _PARTITION_ID, (last_rank - F.col("end")).alias("_shift")
        )
    )
    ranked = partitioned.join(offsets, _PARTITION_ID).withColumn(
        rank_col, F.col(rank_col) + F.col("_shift")
    )
    return ranked.drop(_GROUP, _PARTITION_ID, "_shift")


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return `value_count` and one `p<percent>` column per requested percentile for each group.

    Uses the nearest-rank method: the value at position ceil(percent * n / 100) in ascending order,
    with no interpolation. Duplicate values are aggregated into counts before sorting.
    """
    histogram = rows.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    cumulative_counts = with_running_totals(
        histogram, keys, [value_col], {"rows": F.col("copies")}
    )

    def build_percentile_expr(percent: int) -> Column:
        reaches_rank = F.col("running_rows") * 100 >= F.col("overall_rows") * percent
        return F.min(F.when(reaches_rank, F.col(value_col))).alias(f"p{percent}")

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("copies").alias("value_count"), *map(build_percentile_expr, percents)
    )


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_GROUP_ROWS) -> list:
    """Return the non-null keys estimated to have at least `min_rows` rows, up to the top 1,000.

    The result only selects which of two exact query plans a key uses. A key outside the top 1,000
    holds under 0.1% of the table, which the default plan can handle.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_rows)
    counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys = counts.filter(F.col("count") >= min_rows * fraction).orderBy(
        F.desc("count")
    )
    return [row[key] for row in hot_keys.limit(_MAX_HOT_GROUPS).collect()]


def with_previous(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `previous`: the `order` columns of the group's preceding row, or null for its first row.

    Each group is sorted by a single task, so use `with_previous_sliced` for hot keys.
    """
    return rows.withColumn("previous", _previous_row([key], order))


def with_previous_sliced(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add `previous` like `with_previous`, for groups of any size, using one extra shuffle.

    Rows that tie in `order` share a partition, so deduplicate heavily repeated rows first.
    """
    partitioned = _range_partition(rows, [key, *order])
    partition_ends = partitioned.groupBy(key, _PARTITION_ID).agg(
        F.max(F.struct(*order)).alias("_end")
    )
    previous_ends = partition_ends.select(
        key,
        _PARTITION_ID,
        F.lag("_end")
        .over(Window.partitionBy(key).orderBy(_PARTITION_ID))
        .alias("previous"),
    )
    return (
        partitioned.join(previous_ends, [key, _PARTITION_ID])
        .withColumn(
            "previous",
            F.coalesce(_previous_row([key, _PARTITION_ID], order), "previous"),
        )
        .drop(_PARTITION_ID)
    )


def _previous_row(keys: Sequence[str], order: Sequence[str]) -> Column:
    # Build the struct after the lag: lagging a struct would shuffle each column twice.
    window = Window.partitionBy(*keys).orderBy(*order)
    lagged_cols = (F.lag(name).over(window).alias(name) for name in order)
    return F.when(F.lag(F.lit(True)).over(window), F.struct(*lagged_cols))


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Range boundaries are randomly sampled, so materialize to give every consumer the same ones.
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            _PARTITION_ID, F.spark_partition_id()
        )
    )
