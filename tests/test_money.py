"""Sums and means are computed exactly and rounded once with the specified rounding mode."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException, SparkRuntimeException

from tallyhouse.functions.money import HALF_EVEN, HALF_UP, exact_revenue, exact_sum
from tallyhouse.session import overriding
from tests.datasets import INF, NAN
from tests.helpers import sort_rows, rows, table


def aggregate_amounts(spark, amounts):
    df = table(spark, "amount double", [(amount,) for amount in amounts])
    agg_exprs = [
        f("amount") for mode in (HALF_UP, HALF_EVEN) for f in (mode.total, mode.mean)
    ]
    return rows(df.agg(*agg_exprs))[0]


def round_half_up(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def round_half_even(value: Fraction) -> float:
    return round(value * 100) / 100


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.10, 0.15], (0.25, 0.13, 0.25, 0.12)),
        ([-0.10, -0.15], (-0.25, -0.13, -0.25, -0.12)),
        ([1.005], (1.01, 1.01, 1.0, 1.0)),
        ([2.675], (2.68, 2.68, 2.68, 2.68)),
        ([0.125, 0.125, 0.125001], (0.38, 0.13, 0.38, 0.13)),
        ([0.005, 0.005, 0.004999], (0.01, 0.0, 0.01, 0.0)),
        ([1e15, 0.01, -1e15], (0.01, 0.0, 0.01, 0.0)),
        ([3.0, None, NAN, INF, -INF], (3.0, 3.0, 3.0, 3.0)),
        ([None, NAN], (None, None, None, None)),
    ],
)
def test_ties_near_ties_and_missing_amounts(spark, amounts, expected):
    assert aggregate_amounts(spark, amounts) == expected


micro_amounts = st.one_of(st.integers(-20_000, 20_000), st.integers(-(10**15), 10**15))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(micro_amounts, min_size=1, max_size=7), min_size=40, max_size=40)
)
def test_aggregates_match_exact_fractions_after_repartition(spark, groups):
    records = [
        (key, value / 10**6) for key, group in enumerate(groups) for value in group
    ]
    grouped = (
        table(spark, "key int, amount double", records).repartition(5).groupBy("key")
    )
    agg_exprs = [
        f("amount") for mode in (HALF_UP, HALF_EVEN) for f in (mode.total, mode.mean)
    ]

    expected = []
    for key, group in enumerate(groups):
        total = Fraction(sum(group), 10**6)
        mean = total / len(group)
        expected.append(
            (
                key,
                round_half_up(total),
                round_half_up(mean),
                round_half_even(total),
                round_half_even(mean),
            )
        )
    assert sort_rows(grouped.agg(*agg_exprs)) == expected


def test_revenue_stays_exact_beyond_64_bits(spark):
    max_quantity = 2**32 - 1
    items = [(1234.567, max_quantity)] * 3 + [(5e12 + 0.25, max_quantity), (NAN, 1)]
    revenue = table(spark, "price double, n bigint", items).agg(
        exact_revenue("price", "n")
    )
    assert rows(revenue) == [
        ((Decimal("3703.701") + Decimal("5000000000000.25")) * max_quantity,)
    ]


def test_sum_overflow_raises(spark):
    with pytest.raises(ArithmeticException):
        table(spark, "amount double", [(9e18,), (9e18,)]).agg(
            exact_sum("amount")
        ).collect()


def test_amount_overflow_raises_with_ansi_mode_disabled(spark):
    with overriding(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(SparkRuntimeException, match="Overflow"):
            table(spark, "amount double", [(1e19,)]).agg(exact_sum("amount")).collect()
