"""Near-duplicate vector detection using p-stable LSH, with an exact cosine check per candidate.

Unit vectors with cosine similarity c are sqrt(2 - 2c) apart. Each hash table projects them onto
random Gaussian directions and quantises each projection into bins (Datar et al.,
"Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004). Vectors whose bins all
match in a table share a bucket and become candidate pairs.

Exact duplicates are hashed once. Buckets are first built from ids only, and vectors are shuffled
only to buckets that can produce a new link.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.llm.groups import UnionFind, with_component_id
from tallyhouse.llm.tiles import Tiles, map_tiles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

TILE_ROWS = 2048

_MAX_UNSPLIT_ROWS = 64
# Above this many vectors per label, tables get more projections for each tenfold increase.
_FINER_TABLES_FROM = 100_000
_PROJECTIONS_PER_TENFOLD = 3
_BUCKET_COLUMNS = ("label", "dimension", "table_no", "key")
# Bin width, as a multiple of the maximum distance between linked vectors.
_BIN_WIDTH_RADII = 8.0
# Probability that two vectors at that distance fall into the same bin.
_BIN_COLLISION_PROBABILITY = 1 - math.sqrt(2 / math.pi) / _BIN_WIDTH_RADII


@dataclass(frozen=True)
class StableHashing:
    """LSH tables with a false negative rate of at most `miss_rate` for pairs at `min_cosine`.

    More similar pairs are missed far less often. With 16 `projections` per table, two orthogonal
    vectors collide with a probability of about one in a million.
    """

    min_cosine: float = 0.98
    projections: int = 16
    miss_rate: float = 0.001
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            -1 < self.min_cosine < 1 and 0 < self.miss_rate < 1 and self.projections > 0
        ):
            raise ValueError(
                "Needs -1 < min_cosine < 1, 0 < miss_rate < 1 and projections > 0"
            )

    @property
    def tables(self) -> int:
        """The number of hash tables required to achieve `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(_BIN_COLLISION_PROBABILITY**self.projections))
        )

    def for_size(self, num_vectors: int) -> "StableHashing":
        """Return a copy scaled to limit collisions among `num_vectors` at the same miss rate."""
        orders_of_magnitude = math.log10(max(num_vectors / _FINER_TABLES_FROM, 1))
        extra_projections = round(_PROJECTIONS_PER_TENFOLD * orders_of_magnitude)
        return replace(self, projections=self.projections + extra_projections)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a bucket key per vector (row) and table (column), with two bits per projection."""
        bin_width = _BIN_WIDTH_RADII * math.sqrt(2 - 2 * self.min_cosine)
        rng = np.random.default_rng(self.seed)
        keys = np.empty((len(unit_vectors), self.tables), np.int64)
        for table_no in range(self.tables):
            directions = rng.standard_normal((unit_vectors.shape[1], self.projections))
            bins = np.floor(
                unit_vectors @ directions / bin_width + rng.random(self.projections)
            )
            multipliers = rng.integers(1 << 62, size=self.projections) * 2 + 1
            keys[:, table_no] = bins.astype(np.int64) @ multipliers
        return (keys.view(np.uint64) >> max(64 - 2 * self.projections, 0)).view(
            np.int64
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    hashing: StableHashing = StableHashing(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group near-duplicate rows of (`vec_id`, `embedding`, `label`) into connected components.

    Two vectors are linked if they have the same label and dimension, share a bucket, and have a
    double-precision cosine similarity of at least `hashing.min_cosine`. The hash tables are scaled
    to the largest label without changing the miss rate.

    Returns one row per input row: `vec_id`, `n_links` (the number of other directly linked rows),
    `component_id` (the smallest id in the component) and `kept` (true for rows with that id).

    A row has no links if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Repeated rows count as duplicates of each other. Rows with a null id are
    linked as usual but never kept.
    """
    is_valid = F.expr("""
        label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))""")
    # Hash the columns in both orders to get a 128-bit content fingerprint.
    content_hash = F.expr(
        "struct(xxhash64(label, embedding) AS a, xxhash64(embedding, label) AS b)"
    )
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    hashed_rows = vectors.select(
        vec_id, "label", "embedding", F.when(is_valid, content_hash).alias("content")
    )
    ids = materialize(hashed_rows.select("vec_id", "content"))
    distinct_vectors = materialize(
        hashed_rows.filter("content IS NOT NULL")
        .groupBy("content", "label", "embedding")
        .agg(F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    [max_label_count] = (
        distinct_vectors.groupBy("label").count().agg(F.max("count")).first()
    )
    links = materialize(
        _link_distinct_vectors(
            distinct_vectors, hashing.for_size(max_label_count or 0), tile_rows
        )
    )
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = distinct_vectors.join(link_counts, "node", "left").selectExpr(
        "content", "node", "copies - 1 + coalesce(partners, 0) AS n_links"
    )
    members = lookup_join(ids.filter("content IS NOT NULL"), nodes, "content").drop(
        "content"
    )
    valid_rows = with_component_id(members, links, "vec_id").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_rows = ids.filter("content IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return valid_rows.union(invalid_rows).withColumn(
        "kept", F.expr("(vec_id = component_id) IS TRUE")
    )


def _link_distinct_vectors(
    distinct: DataFrame, hashing: StableHashing, tile_rows: int
) -> DataFrame:
    """Return the root (`origin`) and newly linked row count (`partners`) per tile and `node`."""
    vectors = distinct.selectExpr(
        "node", "label", "size(embedding) AS dimension", "embedding"
    )
    schema = f"{vectors.drop('embedding').schema.toDDL()}, keys array<bigint>"
    bucket_keys = materialize(
        map_batches(vectors, partial(_hash_batches, hashing=hashing), schema)
    )
    bucket_entries = bucket_keys.select(
        "*", F.posexplode("keys").alias("table_no", "key")
    ).drop("keys")

    # Deduplicate buckets: one with the same members as in an earlier table adds no new links.
    candidate_buckets = (
        bucket_entries.groupBy(*_BUCKET_COLUMNS)
        .agg(
            F.count("*").alias("bucket_size"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .filter("bucket_size > 1")
        .groupBy("label", "dimension", "bucket_size", "members")
        .agg(
            F.min("table_no").alias("table_no"),
            F.min_by("key", "table_no").alias("key"),
        )
    )
    bucket_members = (
        lookup_join(bucket_entries, candidate_buckets.drop("members"), _BUCKET_COLUMNS)
        .join(bucket_keys.select("node", "keys"), "node")
        .join(distinct.select("node", "copies", "embedding"), "node")
        .withColumn("earlier_keys", F.slice("keys", 1, "table_no"))
        .drop("keys")
    )
    find_links = partial(_link_within_buckets, min_cosine=hashing.min_cosine)
    schema = "origin bigint, node bigint, partners bigint"
    # Scale tiles with bucket size to parallelise medium buckets and limit replication of huge ones.
    tile_size = F.least(
        F.sqrt(_MAX_UNSPLIT_ROWS * F.col("bucket_size")), F.lit(tile_rows)
    )
    return map_tiles(bucket_members, _BUCKET_COLUMNS, tile_size, find_links, schema)


def _hash_batches(batches: Batches, hashing: StableHashing) -> Batches:
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            keys = hashing.keys(_to_unit_vectors(rows["embedding"]))
            key_lists = pa.FixedSizeListArray.from_arrays(keys.ravel(), hashing.tables)
            yield rows.drop_columns("embedding").append_column(
                "keys", key_lists.cast(pa.list_(pa.int64()))
            )


def _link_within_buckets(tiles: Tiles, min_cosine: float) -> pa.RecordBatch:
    """Link each tile's pairs by cosine similarity, only in the first table where they collide."""
    nodes = tiles.rows["node"].to_numpy()
    copy_counts = tiles.rows["copies"].to_numpy()
    vectors = tiles.rows["embedding"]
    earlier_keys = tiles.rows["earlier_keys"]
    link_counts = np.zeros_like(copy_counts)
    roots = np.arange(len(nodes))
    for start, left_end, right_start, end in zip(
        tiles.start, tiles.left_end, tiles.right_start, tiles.end
    ):
        unit_vectors = _to_unit_vectors(vectors[start:end])
        num_left = left_end - start
        right_offset = right_start - start
        is_match = np.triu(
            unit_vectors[:num_left] @ unit_vectors[right_offset:].T >= min_cosine,
            1 - right_offset,
        )
        for keys in (
            _to_matrix(earlier_keys[start:end]).T.copy() if is_match.any() else ()
        ):
            is_match &= keys[:num_left, None] != keys[right_offset:]
        left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        right += right_offset
        np.add.at(link_counts, start + left, copy_counts[start + right])
        np.add.at(link_counts, start + right, copy_counts[start + left])
        union_find = UnionFind(end - start)
        union_find.join(left, right)
        roots[start:end] = start + union_find.roots
    links = pa.record_batch(
        {"origin": nodes[roots], "node": nodes, "partners": link_counts}
    )
    return links.filter(link_counts > 0)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring very large or small elements.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
