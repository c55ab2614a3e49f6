"""Utilities for running NumPy code over a DataFrame's Arrow batches in size-bounded chunks."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterator[pa.RecordBatch]

# End-of-text sentinel. It cannot collide with a real word, since words are never empty.
END_OF_TEXT = ""

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow`, making this library importable on workers when run from a checkout.

    Sets a small Arrow batch size unless the session already configures one, because the JVM and
    the Python worker each hold several copies of a batch, all outside the executor heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    environment = df.sparkSession.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])
    return df.mapInArrow(transform, schema)


def chunk_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches into chunks of at most `max_bytes` of `column`, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + ROW_BYTES
        starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the final element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, with `END_OF_TEXT` after each text, and per-text offsets.

    Words are split on ASCII whitespace: the space character and U+0009 to U+000D.
    """
    # Append a trailing space so that the split emits the empty end-of-text sentinel.
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()), END_OF_TEXT, " "
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded_texts))
    return words.flatten(), lengths_to_offsets(pc.list_value_length(words).to_numpy())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and per-value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of `values` between consecutive `offsets`."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
