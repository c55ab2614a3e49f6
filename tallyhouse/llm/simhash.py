"""Detect near-duplicate documents with SimHash and a segment-popcount embedding.

A 64-bit fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes
one count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming
distance. (Wider segments would concentrate most fingerprints in the few middle counts.)

The range join uses grids. The 32 axes are assigned round-robin to `max_distance + grid_blocks`
blocks, and each combination of `grid_blocks` blocks defines a grid. Embeddings within
`max_distance` differ in at most that many blocks, so they share a cell in at least one grid.
Candidate pairs in a cell are filtered by Manhattan distance, then verified by Hamming distance.
There are no false negatives for any choice of parameters.
"""

from bisect import bisect
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    Batches,
    chunk_batches,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    split_words,
)
from tallyhouse.llm.groups import UnionFind, with_component, with_component_id
from tallyhouse.llm.tiles import Tiles, map_tiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize, materialize_measured

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_ROWS = 1 << 15

# Grids span one more block for each threshold that the distinct fingerprint count reaches.
_GRID_REFINEMENT_THRESHOLDS = (30_000_000, 500_000_000, 10_000_000_000)
_SEED = 42
_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_CHUNK_BYTES = 1 << 19
# Tiles with more rows than this are searched individually; the rest are batched together.
_LARGE_TILE_ROWS = 1024
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in the connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Null and blank
    texts have fingerprint zero and are linked as usual, as are rows with a null id. `component_id`
    is null only if every id in the group is null. Duplicate input rows produce duplicate output.
    """
    doc_nodes, edges = _link_documents(docs, shingle_words, max_distance)
    grouped = with_component_id(
        doc_nodes.select("doc_key.doc_id", "node"), edges, "doc_id"
    )
    return grouped.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties between rows with the same
    id and text are broken arbitrarily.
    """
    doc_nodes, edges = _link_documents(docs, shingle_words, max_distance)
    distinct_docs = doc_nodes.groupBy("doc_key", "node").agg(
        (F.count("*") > 1).alias("repeated")
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_key.doc_id"), "doc_key", "repeated")
    ).alias("first")
    representatives = (
        with_component(distinct_docs, edges).groupBy("component").agg(first_doc)
    )
    keys_to_keep, metrics = materialize_measured(
        representatives.select("first.doc_key", "first.repeated"),
        repeats=F.bool_or("repeated"),
    )
    rows = corpus.to_keyed_rows(docs)
    deduplicated = rows.join(
        keys_to_keep.filter("NOT repeated"), "doc_key", "left_semi"
    )
    if metrics["repeats"]:
        exact_duplicates = rows.join(
            keys_to_keep.filter("repeated"), "doc_key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["doc_key"]))
    return deduplicated.select("row.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_key` and 64-bit SimHash `fingerprint` as a long.

    A bit is set if it is set in the XXH64 of more than half the text's shingles, counting
    duplicates. A shingle is `shingle_words` ASCII-lowercased words joined by spaces. A shorter text
    forms a single shingle, and a text without words has none.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            fingerprints = _compute_majority_bits(
                *_hash_shingles(chunk["text"], shingle_words)
            )
            yield pa.record_batch(
                {"doc_key": chunk["doc_key"], "fingerprint": fingerprints}
            )

    schema = "doc_key struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint"
    texts = docs.select(corpus.doc_key(), corpus.sanitize_text())
    return map_batches(texts, fingerprint_batches, schema)


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    grid_blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (`origin`, `node`) edges that connect the near-duplicate fingerprints in `node`.

    The edges produce the same connected components as the full set of matching pairs.

    A higher `grid_blocks` means more shuffle data but fewer comparisons. At distance 4, values of
    2, 3 and 4 give 15, 35 and 70 grids, where unrelated fingerprints collide at rates of about 1
    in 30 thousand, 500 thousand and 6 million. The default grows with the number of fingerprints.
    """
    distinct_nodes, metrics = materialize_measured(
        nodes.select("node").distinct(), count=F.count("*")
    )
    if grid_blocks is None:
        grid_blocks = 2 + bisect(_GRID_REFINEMENT_THRESHOLDS, metrics["count"])
    if (
        max_distance < 0
        or grid_blocks < 1
        or max_distance + grid_blocks > _NUM_SEGMENTS
    ):
        raise ValueError(
            f"max_distance and grid_blocks must fit into {_NUM_SEGMENTS} segments"
        )
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in _build_grid_masks(max_distance, grid_blocks)
        )
    )
    # Encode each segment's popcount in two bits: a sum bit and a carry bit.
    popcounts_sql = f"((node ^ (node >>> 1)) & {_LOW_BITS_MASK}) | ((node & (node << 1)) & ~{_LOW_BITS_MASK})"
    cells = distinct_nodes.select("node", F.explode(masks).alias("axes")).selectExpr(
        "node", f"xxhash64(axes, ({popcounts_sql}) & axes) AS cell"
    )
    cell_sizes = cells.groupBy("cell").agg(F.count("*").alias("bucket_size"))
    oversized_cells = materialize(cell_sizes.filter(F.col("bucket_size") > tile_rows))
    members = lookup_join(cells, oversized_cells, "cell", "left")
    link_fn = partial(_link_within_cells, max_distance=max_distance)
    return map_tiles(
        members, ["cell"], tile_rows, link_fn, "origin bigint, node bigint"
    )


def _link_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    doc_nodes = materialize(
        compute_fingerprints(docs, shingle_words).toDF("doc_key", "node")
    )
    return doc_nodes, link_fingerprints(doc_nodes, max_distance)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and the shingle count of each text."""
    words, text_offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = flatten_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(text_offsets) - 1
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1

    skipped_words = text_offsets[:-1] - lengths_to_offsets(shingle_counts)[:-1]
    first_words = np.arange(shingle_counts.sum()) + np.repeat(
        skipped_words, shingle_counts
    )
    starts = word_offsets[first_words].tolist()
    ends = (word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1).tolist()
    data = word_bytes.tobytes()
    hashes = [
        xxh64_intdigest(data[start:end], _SEED) for start, end in zip(starts, ends)
    ]
    return np.array(hashes, "<u8"), shingle_counts


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Take a bitwise majority vote over each text's hashes, counting one byte at a time."""
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _build_grid_masks(max_distance: int, grid_blocks: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the segments used as its axes."""
    n_blocks = max_distance + grid_blocks
    block_masks = [
        sum(0b11 << 2 * segment for segment in range(block, _NUM_SEGMENTS, n_blocks))
        for block in range(n_blocks)
    ]
    grid_masks = [sum(subset) for subset in combinations(block_masks, grid_blocks)]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _encode_unary_counts(bits: np.ndarray) -> np.ndarray:
    """Encode segment popcounts as 00, 01 or 11, so Manhattan distance is the popcount of an XOR."""
    low = bits & _LOW_BITS_MASK
    high = bits >> 1 & _LOW_BITS_MASK
    return low | high | (low & high) << 1


def _link_within_cells(tiles: Tiles, max_distance: int) -> pa.RecordBatch:
    nodes = tiles.rows["node"].to_numpy()
    bits = nodes.view(np.uint64)
    is_large = tiles.end - tiles.start > _LARGE_TILE_ROWS
    roots = _find_roots_pairwise(bits, tiles, ~is_large, max_distance)
    for start, end in zip(tiles.start[is_large], tiles.end[is_large]):
        roots[start:end] = start + _find_roots_by_flood_fill(
            bits[start:end], max_distance
        )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"origin": nodes[roots[is_non_root]], "node": nodes[is_non_root]}
    )


def _find_roots_pairwise(
    bits: np.ndarray, tiles: Tiles, is_small: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find component roots in all small tiles at once, comparing one pair per row at each step."""
    embeddings = _encode_unary_counts(bits)
    union_find = UnionFind(len(bits))
    rows = np.arange(len(bits))
    tile_ids = np.repeat(np.arange(len(tiles.start)), tiles.end - tiles.start)
    right_starts = np.maximum(rows + 1, tiles.right_start[tile_ids])
    n_pairs = np.where(
        is_small[tile_ids] & (rows < tiles.left_end[tile_ids]),
        tiles.end[tile_ids] - right_starts,
        0,
    )
    # Sort by pair count so that the rows with comparisons remaining always form a suffix.
    order = np.argsort(n_pairs, kind="stable")
    left_embeddings = embeddings[order]
    right_starts = right_starts[order]
    for step, first_active in enumerate(
        np.searchsorted(n_pairs[order], range(n_pairs.max()), "right")
    ):
        manhattan = np.bitwise_count(
            left_embeddings[first_active:]
            ^ embeddings[step:][right_starts[first_active:]]
        )
        candidates = first_active + np.flatnonzero(manhattan <= max_distance)
        left = order[candidates]
        right = right_starts[candidates] + step
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_find.join(left[is_match], right[is_match])
    return union_find.roots


def _find_roots_by_flood_fill(bits: np.ndarray, max_distance: int) -> np.ndarray:
    """Find component roots in one tile by breadth-first search, comparing only to unvisited rows.

    A dense cluster of near-duplicates is visited in a few steps, so most of its pairs are skipped.
    """
    embeddings = _encode_unary_counts(bits)
    roots = np.arange(len(bits))
    unvisited = roots.copy()
    unvisited_embeddings = embeddings
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        unvisited_embeddings = unvisited_embeddings[1:]
        for row in component:
            candidates = np.flatnonzero(
                np.bitwise_count(unvisited_embeddings ^ embeddings[row]) <= max_distance
            )
            matches = candidates[
                np.bitwise_count(bits[unvisited[candidates]] ^ bits[row])
                <= max_distance
            ]
            if len(matches):
                component.extend(unvisited[matches])
                unvisited = np.delete(unvisited, matches)
                unvisited_embeddings = np.delete(unvisited_embeddings, matches)
        roots[component] = component[0]
    return roots
