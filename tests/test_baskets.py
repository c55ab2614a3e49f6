"""Pair counts, neighbour counts and PageRank match a dense co-occurrence matrix reference."""

import random

import numpy as np
import pytest

from tallyhouse.analytics import queries
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.pagerank import pagerank
from tests.helpers import sort_rows, connect_duckdb, table

BASKET_ITEMS_SCHEMA = "basket int, item int"


def generate_basket_items() -> list[tuple]:
    rng = random.Random(5)
    sizes = [60, 55, 50] + [rng.choice([1, 2, 3, 4, 12]) for _ in range(60)]
    records = [
        (b, item)
        for b, size in enumerate(sizes)
        for item in rng.sample(range(80), size)
    ]
    # Add a path graph, on which plain power iteration oscillates, and an isolated item.
    return records + [(100, 90), (100, 91), (101, 91), (101, 92), (102, 99)]


def matrix(basket_items: list[tuple]) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the sorted items, the basket count per item and the co-occurrence matrix."""
    baskets, items = (sorted(set(column)) for column in zip(*basket_items))
    basket_index, item_index = (
        {key: n for n, key in enumerate(keys)} for keys in (baskets, items)
    )
    incidence = np.zeros((len(baskets), len(items)))
    for basket, item in basket_items:
        incidence[basket_index[basket], item_index[item]] = 1
    totals = incidence.sum(axis=0)
    return items, totals, incidence.T @ incidence - np.diag(totals)


def compute_reference_pagerank(basket_items: list[tuple]) -> dict:
    items, _, pair_counts = matrix(basket_items)
    linked = np.flatnonzero(pair_counts.any(axis=0))
    weights = pair_counts[np.ix_(linked, linked)]
    n = len(linked)
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    return {items[index]: score for index, score in zip(linked, scores)}


@pytest.mark.parametrize(("min_shared", "tile_side"), [(1, 4), (3, 4), (4, 256)])
def test_frequent_pairs_with_oversized_and_tiled_baskets(spark, min_shared, tile_side):
    basket_items = generate_basket_items()
    items, totals, pair_counts = matrix(basket_items)
    assert sort_rows(
        Baskets(
            table(spark, BASKET_ITEMS_SCHEMA, basket_items), tile_side
        ).frequent_pairs(min_shared)
    ) == [
        (items[a], items[b], pair_counts[a, b], totals[a], totals[b])
        for a, b in np.argwhere(np.triu(pair_counts) >= min_shared)
    ]


def test_neighbor_counts_with_oversized_and_tiled_baskets(spark):
    basket_items = generate_basket_items()
    items, _, pair_counts = matrix(basket_items)
    counts = Baskets(
        table(spark, BASKET_ITEMS_SCHEMA, basket_items), tile_side=4
    ).neighbor_counts()
    assert sort_rows(counts) == list(zip(items, (pair_counts > 0).sum(axis=0)))


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    size = 200_000
    full_basket = spark.range(size).selectExpr("-1L AS basket", "id AS item")
    pair_baskets = spark.range(2 * size).selectExpr(
        "id DIV 2 AS basket", f"id % {size} AS item"
    )
    baskets = Baskets(full_basket.union(pair_baskets))
    assert sort_rows(baskets.frequent_pairs(3).groupBy("shared").count()) == [
        (3, size // 2)
    ]
    assert sort_rows(baskets.neighbor_counts().groupBy("neighbors").count()) == [
        (size - 1, size)
    ]


def test_many_large_baskets_avoid_pair_explosion(spark):
    # Materializing all item pairs would produce four billion rows.
    count, size = 20, 20_000
    disjoint = spark.range(count * size).selectExpr(
        f"id DIV {size} AS basket", "id AS item"
    )
    small = table(
        spark,
        BASKET_ITEMS_SCHEMA,
        [(basket, item) for basket in (-1, -2) for item in (0, 1, size)],
    )
    baskets = Baskets(disjoint.union(small))
    assert sort_rows(baskets.frequent_pairs(3)) == [(0, 1, 3, 3, 3)]
    neighbors = sort_rows(baskets.neighbor_counts().groupBy("neighbors").count())
    assert neighbors == [(size - 1, count * size - 3), (size, 2), (size + 1, 1)]


def test_pagerank_scores_are_within_tolerance(spark):
    basket_items = generate_basket_items()
    scores = dict(
        sort_rows(pagerank(Baskets(table(spark, BASKET_ITEMS_SCHEMA, basket_items))))
    )
    assert scores == pytest.approx(compute_reference_pagerank(basket_items), rel=1e-3)


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_copurchase_rank_matches_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    paid_items_sql = """
        SELECT DISTINCT order_id, product_id FROM order_items JOIN shop_orders USING (order_id)
        WHERE payment_status = 'paid' AND product_id <> ''"""
    basket_items = connect_duckdb(data_dir).sql(paid_items_sql).fetchall()
    items, _, pair_counts = matrix(basket_items)
    neighbors = {
        item: count
        for item, count in zip(items, (pair_counts > 0).sum(axis=0))
        if count
    }

    result = queries.product_copurchase_rank(spark, data_dir).collect()
    assert {row.product_id: row.neighbor_count for row in result} == neighbors
    scores = {row.product_id: row.score for row in result}
    assert scores == pytest.approx(compute_reference_pagerank(basket_items), rel=1e-3)


def test_copurchase_rank_is_empty_without_orders(spark, empty_dir):
    assert queries.product_copurchase_rank(spark, empty_dir).isEmpty()
