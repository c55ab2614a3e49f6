"""Word tokenization and exact corpus token counts for the language models.

Each text is split into ASCII-lowercased words, followed by one `END_OF_TEXT`. The vocabulary grows
with the corpus, so it stays in a DataFrame. Only a bounded list of the most frequent tokens, which
covers most of any text, is collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import Batches, chunk_batches, map_batches, split_words
from tallyhouse.workspace import materialize_measured

# Together, these limits cap the collected list at about 23 MB.
MAX_FREQUENT_TOKENS = 1 << 19
MAX_FREQUENT_TOKEN_BYTES = 32

CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """Token counts (`token`, `n`): all tokens in `counts`, the most frequent in `frequent`."""

    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int


def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all tokens as one dictionary-encoded array, along with each text's offset into it."""
    tokens, offsets = split_words(pc.ascii_lower(texts))
    return tokens.dictionary_encode(), offsets


def count_tokens(
    docs_df: DataFrame, max_frequent: int = MAX_FREQUENT_TOKENS
) -> Vocabulary:
    """Count the tokens in `text`. `max_frequent` affects speed and memory, not results."""
    chunk_counts_df = map_batches(
        docs_df.select(corpus.sanitize_text()),
        _count_batch_tokens,
        "token string, n bigint",
    )
    counts_df, totals = materialize_measured(
        chunk_counts_df.groupBy("token").agg(F.sum("n").alias("n")),
        tokens=F.sum("n"),
        distinct=F.count("*"),
    )
    # Find the frequency cutoff from a histogram (at most 250 buckets) to avoid a global sort.
    eligible_df = counts_df.filter(F.octet_length("token") <= MAX_FREQUENT_TOKEN_BYTES)
    bucket = F.floor(4 * F.log2("n"))
    remaining, cutoff_bucket = max_frequent, -1
    for bucket_id, size in sorted(
        eligible_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - size) < 0:
            cutoff_bucket = bucket_id
            break
    frequent = eligible_df.filter(bucket > cutoff_bucket).toArrow().combine_chunks()
    return Vocabulary(counts_df, frequent, totals["tokens"] or 0, totals["distinct"])


def lookup_frequent_counts(frequent: pa.Table, distinct_tokens: pa.Array) -> np.ndarray:
    """Return each token's count from `frequent`, or 0 if it is not listed."""
    indices = pc.index_in(frequent["token"], distinct_tokens)
    counts = np.zeros(len(distinct_tokens), np.int64)
    counts[indices.drop_null().to_numpy()] = (
        frequent["n"].filter(indices.is_valid()).to_numpy()
    )
    return counts


def _count_batch_tokens(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches, "text", CHUNK_BYTES):
        tokens, _ = tokenize(chunk["text"])
        yield pa.record_batch(
            {"token": tokens.dictionary, "n": np.bincount(tokens.indices)}
        )
