"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries, simhash
from tallyhouse.llm.groups import with_component
from tallyhouse.llm.tiles import map_tiles
from tests.helpers import sort_rows, table
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_hamming_distance(
    fingerprints: list[int], max_distance: int = 4
) -> list[tuple[int, int]]:
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def compute_expected_groups(records: list[tuple]) -> list[tuple]:
    ids = [record[0] for record in records]
    fingerprints = [compute_reference_simhash(record[1]) for record in records]
    return sort_rows(
        zip(
            ids,
            fingerprints,
            corpora.compute_component_ids(
                ids, find_pairs_within_hamming_distance(fingerprints)
            ),
        )
    )


def test_query_matches_brute_force(spark, medium_dir):
    records = [
        (row["doc_id"], row["text"])
        for row in corpora.read_table_rows(medium_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in compute_expected_groups(records)
    ]
    assert sort_rows(queries.simhash_groups(spark, medium_dir)) == expected
    assert any(doc_id != group_id for doc_id, _, group_id in expected)


def test_handles_edge_case_rows(spark):
    docs = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_records())
    )
    result_rows = simhash.find_near_duplicate_groups(docs).collect()
    unsigned_rows = [
        (doc_id, fingerprint % (1 << 64), group_id)
        for doc_id, fingerprint, group_id in result_rows
    ]
    assert sort_rows(unsigned_rows) == compute_expected_groups(
        corpora.make_edge_case_records()
    )


@pytest.mark.parametrize(
    "distance, grid_blocks, tile_rows, crowd",
    [(4, 2, 16, 600), (3, 3, 4096, 600), (3, 1, 900, 5000)],
)
def test_components_match_brute_force_for_skewed_buckets_and_chains(
    spark, distance, grid_blocks, tile_rows, crowd
):
    rng = random.Random(5)

    def flip_bits(fingerprint: int, num_flips: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    centers = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = {
        flip_bits(center, num_flips) for center in centers for num_flips in (0, 3, 4, 5)
    }
    fingerprints |= {flip_bits(centers[2], rng.randint(2, 7)) for _ in range(crowd)}
    chain = [rng.getrandbits(64)]
    for _ in range(6):
        chain.append(flip_bits(chain[-1], distance))
    fingerprints = sorted(fingerprints.union(chain))
    node_ids = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    nodes_df = table(spark, "node bigint", zip(node_ids))
    edges_df = simhash.link_fingerprints(nodes_df, distance, grid_blocks, tile_rows)
    expected = zip(
        node_ids,
        corpora.compute_component_ids(
            node_ids, find_pairs_within_hamming_distance(fingerprints, distance)
        ),
    )
    assert sort_rows(with_component(nodes_df, edges_df)) == sort_rows(expected)


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    def list_pairs(tiles):
        nodes = tiles.rows["node"].to_pylist()
        bounds = zip(tiles.start, tiles.left_end, tiles.right_start, tiles.end)
        pairs = [
            {"a": nodes[i], "b": nodes[j], "size": end - start}
            for start, left_end, right_start, end in bounds
            for i in range(start, left_end)
            for j in range(max(right_start, i + 1), end)
        ]
        schema = pa.schema(dict.fromkeys(["a", "b", "size"], pa.int64()))
        return pa.RecordBatch.from_pylist(pairs, schema)

    members_df = spark.range(100).selectExpr(
        "id AS node", "'hot' AS bucket", "100 AS bucket_size"
    )
    pair_rows = map_tiles(
        members_df, ["bucket"], 10, list_pairs, "a long, b long, size long"
    ).collect()
    pair_counts = Counter(frozenset((row.a, row.b)) for row in pair_rows)
    assert len(pair_counts) == 100 * 99 // 2 and set(pair_counts.values()) == {1}
    assert max(row.size for row in pair_rows) < 40


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    records = [
        (8, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text.upper()),
        (5, generate_text(2)),
        (5, generate_text(3)),
        (None, generate_text(4)),
        (None, generate_text(4)),
        (7, None),
        (6, ""),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, records))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        records[i] for i in (1, 4, 5, 6, 9)
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
