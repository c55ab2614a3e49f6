"""Skew-tolerant pairwise comparison of rows within buckets.

A bucket with more than `tile_rows` rows is hash-partitioned into parts of about that size. Each
pair of parts, including a part paired with itself, forms a *tile* that any task can process. Each
pair of rows in a bucket is compared in exactly one tile. Comparisons run on arrays, so pairs are
never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles, with arrays of row offsets that have one entry per tile.

    Within a tile, compare each row i in `start:left_end` with each row j > i in `right_start:end`.
    """

    rows: pa.RecordBatch
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray


def map_tiles(
    members: DataFrame,
    bucket_keys: Sequence[str],
    tile_rows: Column | int,
    compare_fn: Callable[[Tiles], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Split buckets into tiles, apply `compare_fn` to each batch of tiles and return its output.

    `members` must have non-null `bucket_keys` columns, a `node` that is unique within its bucket,
    and `bucket_size`, which may be null for a bucket that fits in one tile.
    """
    num_parts = F.ceil(F.coalesce("bucket_size", F.lit(1)) / tile_rows).cast("int")
    part = F.pmod(F.hash("node"), num_parts)
    other_part = F.col("other_part")
    tile_cols = {
        "low": F.least(part, other_part),
        "high": F.greatest(part, other_part),
        "on_right": part > other_part,
    }
    tile_keys = [*bucket_keys, "low", "high"]
    tiled = (
        members.withColumn("other_part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .withColumns(tile_cols)
        .drop("other_part", "bucket_size")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "on_right")
    )
    return map_batches(
        tiled,
        lambda batches: map(compare_fn, _iter_complete_tiles(batches, tile_keys)),
        schema,
    )


def _iter_complete_tiles(batches: Batches, tile_keys: Sequence[str]) -> Iterator[Tiles]:
    """Realign sorted batches to tile boundaries, buffering only the last tile seen."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        key_changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]) for name in tile_keys
        ]
        bounds = np.flatnonzero(
            np.append(True, np.any([*map(np.asarray, key_changes)], axis=0))
        )
        if len(bounds) > 1:
            yield _build_tiles(rows.slice(0, bounds[-1]), bounds)
        buffered = [rows.slice(bounds[-1])]
    for rows in buffered:
        yield _build_tiles(rows, np.array([0, len(rows)]))


def _build_tiles(rows: pa.RecordBatch, bounds: np.ndarray) -> Tiles:
    start, end = bounds[:-1], bounds[1:]
    left_end = end - np.add.reduceat(
        np.asarray(rows["on_right"]), start, dtype=np.int64
    )
    is_diagonal = np.asarray(pc.equal(rows["low"], rows["high"]))[start]
    return Tiles(rows, start, left_end, np.where(is_diagonal, start, left_end), end)
