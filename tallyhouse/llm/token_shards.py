"""Store a tokenized corpus in wavelet matrix shards that serve as both data and index.

`<output_dir>/shards` contains one Zstandard-compressed file per shard. Each is a single-row Parquet
file, so Spark can commit it safely on any file system. Documents never span shards. Columns:

    part, start_in_part    range partition ID and the shard's token offset within that partition
    n_tokens               number of tokens in the shard
    doc_ids, doc_lengths   ordered document IDs and their token counts
    planes                 bit planes of the `WaveletMatrix` of the shard's token IDs

`<output_dir>/parts` stores the global token offset of each partition. It is written last and acts
as the completion marker.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse import storage
from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    Batches,
    to_binary_array,
    chunk_batches,
    map_batches,
    lengths_to_offsets,
)
from tallyhouse.llm.tokenizing import worker_encoder
from tallyhouse.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 21

_SHARD_SCHEMA = """part int, start_in_part bigint, n_tokens bigint,
    doc_ids array<bigint>, doc_lengths array<bigint>, planes array<binary>"""
_PART_SCHEMA = "part int, part_start bigint"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1,
    "parquet.enable.dictionary": False,
}
_CHUNK_BYTES = 1 << 23
_LOOKUP_BATCH_SIZE = 1 << 16

# A run of consecutive documents: (document IDs, concatenated token IDs, document lengths).
_EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of token shards. Token positions are global and zero-based."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32) per document."""

        def decode(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": to_binary_array(
                    shard.matrix.decode().astype("<u4"), shard.doc_offsets
                ),
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _map_shards(self._shards(), decode, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return `position` and `token_id` for `[start, end)`, reading only overlapping shards."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            stop = min(end, shard.start + shard.matrix.length)
            for positions in _iter_position_batches(max(start, shard.start), stop):
                token_ids = shard.matrix.access(positions - shard.start)
                yield {"position": positions, "token_id": token_ids}

        overlaps = f"start < {end:d} AND start + n_tokens > {start:d}"
        # Filter on `part` so Parquet statistics can skip the bit planes of other partitions.
        part_bounds = (
            self._shards().filter(overlaps).agg(F.min("part"), F.max("part")).first()
        )
        overlapping_df = (
            self._shards().filter(F.col("part").between(*part_bounds)).filter(overlaps)
        )
        return _map_shards(
            overlapping_df, read_tokens, "position bigint, token_id bigint"
        )

    def token_counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id`. Returns no rows if there are no shards."""
        distinct_ids = sorted(set(token_ids))

        def count_in_shard(shard: _Shard) -> Iterator[dict]:
            counts = [shard.matrix.count(token_id) for token_id in distinct_ids]
            yield {
                "token_id": np.array(distinct_ids, np.int64),
                "n": np.array(counts, np.int64),
            }

        counts_df = _map_shards(
            self._shards(), count_in_shard, "token_id bigint, n bigint"
        )
        return counts_df.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def locate(shard: _Shard) -> Iterator[dict]:
            for ranks in _iter_position_batches(0, shard.matrix.count(token_id)):
                local_positions = shard.matrix.select(token_id, ranks)
                doc_indices = (
                    np.searchsorted(shard.doc_offsets, local_positions, "right") - 1
                )
                yield {
                    "position": shard.start + local_positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": local_positions - shard.doc_offsets[doc_indices],
                }

        return _map_shards(
            self._shards(), locate, "position bigint, doc_id bigint, offset bigint"
        )

    def _shards(self) -> DataFrame:
        shards_df = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            storage.join(self.folder, "shards")
        )
        # Small enough to broadcast: at most one row per shuffle partition of the write job.
        parts_df = self.spark.read.schema(_PART_SCHEMA).parquet(
            storage.join(self.folder, "parts")
        )
        start = F.col("part_start") + F.col("start_in_part")
        return shards_df.join(F.broadcast(parts_df), "part").withColumn("start", start)


def write_token_shards(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    order_by: Column | str = "doc_id",
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each `text`, append `end_id`, and write the token shards to a new directory.

    `tokenizer_path` is a local JSON file for the `tokenizers` library. A shard is closed after the
    document that brings it to at least `shard_tokens`. Null or empty text encodes to just `end_id`.
    Documents are sorted ascending by `order_by`, nulls first, with ties broken by ID and text hash.
    Rows are not deduplicated.
    """
    spark = docs_df.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def build_shards(batches: Batches) -> Batches:
        encoder = worker_encoder(definition.value, end_id)
        chunks = chunk_batches(batches, "text", _CHUNK_BYTES)
        encoded = (
            (chunk["doc_id"], *encoder.encode(chunk["text"])) for chunk in chunks
        )
        return _shards_to_batches(
            _split_into_shards(encoded, shard_tokens), TaskContext.get().partitionId()
        )

    sort_keys = ["place", "doc_id", F.xxhash64("text")]
    sorted_df = (
        docs_df.select(
            F.struct(order_by).alias("place"), corpus.doc_id(), corpus.sanitize_text()
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("place")
    )
    shards_path = storage.join(output_dir, "shards")
    map_batches(sorted_df, build_shards, _SHARD_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(shards_path)

    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(shards_path)
    parts_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts_df.select("part", part_start.alias("part_start")).write.parquet(
        storage.join(output_dir, "parts")
    )
    return TokenShards(spark, output_dir)


def stored_order(docs_df: DataFrame) -> Column:
    """Return a sort key that preserves storage order, using the Parquet file name and row index.

    Spark scans the largest files first, so partition order alone does not reflect storage order.
    It is only used as a fallback when file metadata is unavailable.
    """
    try:
        metadata = docs_df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    return F.struct(metadata["file_name"], metadata["row_index"])


def _split_into_shards(
    chunks: Iterable[_EncodedChunk], shard_tokens: int
) -> Iterator[list[_EncodedChunk]]:
    buffer, remaining = [], shard_tokens
    for doc_ids, token_ids, lengths in chunks:
        offsets, start = lengths_to_offsets(lengths), 0
        while start < len(lengths):
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining), len(lengths)
            )
            # `take` copies the IDs, whereas a slice would keep the batch's texts in memory.
            shard_doc_ids = doc_ids.take(np.arange(start, end))
            buffer.append(
                (
                    shard_doc_ids,
                    token_ids[offsets[start] : offsets[end]],
                    lengths[start:end],
                )
            )
            remaining = remaining - (offsets[end] - offsets[start])
            start = end
            if remaining <= 0:
                yield buffer
                buffer, remaining = [], shard_tokens
    if buffer:
        yield buffer


def _shards_to_batches(
    shards: Iterable[list[_EncodedChunk]], partition_id: int
) -> Batches:
    start = 0
    for chunks in shards:
        doc_ids, token_ids, lengths = zip(*chunks)
        matrix = WaveletMatrix.of(np.concatenate(token_ids))
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "start_in_part": [start],
                "n_tokens": [matrix.length],
                "doc_ids": _to_single_list_array(pa.concat_arrays(doc_ids)),
                "doc_lengths": _to_single_list_array(pa.array(np.concatenate(lengths))),
                "planes": [[plane.packed for plane in matrix.planes]],
            }
        )
        start += matrix.length


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _map_shards(
    shards_df: DataFrame, read_shard: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `read_shard` to each shard and build a DataFrame from the column dicts it yields."""

    def read_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_struct_array():
                matrix = WaveletMatrix(row["planes"].as_py(), row["n_tokens"].as_py())
                offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                shard = _Shard(
                    row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                )
                yield from map(pa.record_batch, read_shard(shard))

    return map_batches(shards_df, read_batches, schema)


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _LOOKUP_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, end))
