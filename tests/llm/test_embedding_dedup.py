"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tallyhouse.llm import embedding_dedup, queries
from tallyhouse.llm.embedding_dedup import StableHashing, find_near_duplicate_vectors
from tests.helpers import sort_rows, table
from tests.llm import corpora

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_neighbor_counts_and_groups_match_brute_force_with_tiled_buckets(spark):
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.normal(size=(150, 32)))
    cluster_ids = np.concatenate([np.zeros(150, int), rng.integers(150, size=300)])
    vectors = (centroids[cluster_ids] + rng.normal(scale=0.024, size=(450, 32))).astype(
        np.float32
    )
    vectors = np.concatenate([vectors, vectors[:20], 4 * vectors[200:220]])
    labels = rng.integers(2, size=len(vectors))
    ids = rng.permutation(len(vectors)).tolist()

    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    group_ids = corpora.compute_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        group_ids,
        np.equal(ids, group_ids).tolist(),
    )

    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, StableHashing(miss_rate=1e-7), tile_rows=16
    )
    assert sort_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("finer_from", [100_000, 1])
def test_query_matches_brute_force_at_any_hash_granularity(
    spark, medium_dir, monkeypatch, finer_from
):
    monkeypatch.setattr(embedding_dedup, "_FINER_TABLES_FROM", finer_from)
    records = corpora.read_table_rows(medium_dir, "embeddings")
    ids = [row["vec_id"] for row in records]
    labels = np.array([row["label"] for row in records])
    unit_vectors = l2_normalize(
        np.array([row["embedding"] for row in records], np.float64)
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    group_ids = corpora.compute_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        group_ids,
        np.equal(ids, group_ids).tolist(),
    )
    assert sort_rows(queries.embedding_groups(spark, medium_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    "vectors, others", [(0, 0.002), (10**7, 0.0005), (10**11, 0.0001)]
)
def test_default_hash_tables_have_high_recall_at_threshold_and_few_false_positives(
    vectors, others
):
    rng = np.random.default_rng(1)
    anchors, random_vectors = (
        l2_normalize(rng.normal(size=(5000, 64))) for _ in range(2)
    )
    orthogonal = l2_normalize(
        random_vectors - anchors * (anchors * random_vectors).sum(axis=1, keepdims=True)
    )
    neighbors = 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal
    hash_keys = StableHashing().for_size(vectors).keys
    assert (hash_keys(anchors) == hash_keys(neighbors)).any(axis=1).mean() > 0.995
    assert (hash_keys(anchors) == hash_keys(orthogonal)).any(axis=1).mean() < others


def test_handles_edge_case_rows(spark):
    records = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (None, [1e30, 1e28], 0),
        (3, [1, 0], 1),
        (4, [1, 0], None),
        (5, [1, 0], None),
        (6, [1, 0, 0], 0),
        (7, [-1, 0], 0),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 0]] * 2
    records += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    embeddings_df = corpora.with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, records)
    )
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in records[3:]]
    expected_duplicates = [(None, 2, 1, False), (1, 2, 1, True), (1, 2, 1, True)]
    assert (
        sort_rows(find_near_duplicate_vectors(embeddings_df))
        == expected_duplicates + expected_singletons
    )


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )


def test_rejects_invalid_min_cosine():
    with pytest.raises(ValueError):
        StableHashing(min_cosine=1.0)
