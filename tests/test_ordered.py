"""Range-partitioned windows match the result of sorting each group in a single partition."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import duckdb_sql, trails
from tallyhouse.operators import ordered
from tallyhouse.sources.dataset import Dataset
from tests.helpers import assert_matches_sql, sort_rows, table

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "key string, position int"


def generate_skewed_records(keys: list, positions: list[int]) -> list[tuple]:
    rng = random.Random(1)
    return [
        (rng.choice(["hot"] * len(keys) + keys), position) for position in positions
    ]


def group_positions_by_key(records: list[tuple]) -> dict:
    return {
        key: [row[1] for row in group]
        for key, group in groupby(sort_rows(records), lambda r: r[0])
    }


def test_running_totals_span_partitions_and_reset_per_group(spark):
    records = generate_skewed_records(["a", "z", "", None], list(range(-200, 400)))
    totals = ordered.with_running_totals(
        table(spark, SCHEMA, records), ["key"], ["position"], {"sum": F.col("position")}
    )
    assert sort_rows(totals) == [
        (key, position, running_total, sum(positions))
        for key, positions in group_positions_by_key(records).items()
        for position, running_total in zip(positions, accumulate(positions))
    ]


def test_running_totals_support_global_descending_order(spark):
    ranked = ordered.with_running_totals(
        spark.range(500), [], [F.desc("id")], {"n": F.lit(1)}
    )
    assert sort_rows(ranked) == [(value, 500 - value, 500) for value in range(500)]


def test_ranks_are_consecutive_across_partitions(spark):
    ranked = ordered.with_rank(spark.range(500), [F.desc("id")], "rank")
    assert sort_rows(ranked) == [(value, 500 - value) for value in range(500)]


def test_percentiles_are_exact_with_many_duplicates(spark):
    records = generate_skewed_records(["a", None], [7] * 300 + list(range(401))) + [
        ("single", 5)
    ]
    percents = (1, 50, 90, 100)
    result = ordered.exact_percentiles(
        table(spark, SCHEMA, records), ["key"], "position", percents
    )
    assert sort_rows(result) == [
        (
            key,
            len(values),
            *(values[math.ceil(p * len(values) / 100) - 1] for p in percents),
        )
        for key, values in group_positions_by_key(records).items()
    ]


@pytest.mark.parametrize(
    "operator", [ordered.with_previous, ordered.with_previous_sliced]
)
def test_lag_handles_ties_and_nulls(spark, operator):
    records = generate_skewed_records(
        ["a", "z"], [None] * 5 + [3] * 50 + list(range(300))
    )
    result = operator(table(spark, SCHEMA, records), "key", ["position"])
    actual = result.selectExpr(
        "key", "position", "previous IS NULL", "previous.position"
    )
    assert sort_rows(actual) == sort_rows(
        (key, position, index == 0, positions[index - 1] if index else None)
        for key, positions in group_positions_by_key(records).items()
        for index, position in enumerate(positions)
    )


def test_find_hot_keys_detects_large_groups_and_ignores_null(spark):
    keys = spark.range(600_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert ordered.find_hot_keys(keys, "key") == [-1]


@pytest.mark.parametrize(
    ("analysis", "sql"),
    [
        (trails.timelines, duckdb_sql.TIMELINES),
        (trails.category_transitions, duckdb_sql.CATEGORY_TRANSITIONS),
    ],
    ids=["timelines", "transitions"],
)
@pytest.mark.parametrize("hot_trail_rows", [1, 50])
def test_hot_key_handling_matches_reference_sql(
    spark, awkward_dir, analysis, sql, hot_trail_rows
):
    result = analysis(Dataset(spark, awkward_dir).logs, hot_trail_rows)
    assert_matches_sql(result, sql, awkward_dir)
