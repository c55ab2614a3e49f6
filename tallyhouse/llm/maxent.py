"""Train a hashed maximum-entropy language model on a corpus and use it to score texts.

See `class_softmax` for the model definition. Training runs one epoch of synchronous mini-batch
updates. Each step broadcasts the weights, computes a partial gradient per task, sums the partial
gradients by block in a shuffle, and scales each weight's update by its curvature. Texts are
assigned to steps by hash, so partitioning affects the model only through floating-point rounding.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import corpus, vocabulary
from tallyhouse.llm.batches import (
    END_OF_TEXT,
    Batches,
    to_binary_array,
    chunk_batches,
    flatten_bytes,
    map_batches,
)
from tallyhouse.llm.class_softmax import (
    NUM_LEAVES,
    NUM_DEDICATED_LEAVES,
    WIDTH,
    ClassSoftmax,
    to_symbols,
)
from tallyhouse.llm.vocabulary import CHUNK_BYTES, Vocabulary, tokenize
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import Scratch, materialize

# The broadcast weight matrix takes 128 bytes per row, 8 MB by default.
FEATURE_ROWS = 1 << 16
STEPS = 6

# Three features are updated at once, so a full Newton step for each would overshoot.
_LEARNING_RATE = 0.5
# Precision of the Gaussian prior on each weight, which damps updates to rare features.
_PRIOR_PRECISION = 2.0
# Each task emits counts for all weights, so it needs this many tokens to amortize that cost.
_TOKENS_PER_TASK = 3_000_000
_NUM_BLOCKS = 256
# Single-precision sums stay accurate over this many bytes of symbols.
_SUMMED_BYTES = 1 << 21


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model: its `vocabulary`, the tokens with a dedicated leaf, and the softmax."""

    vocabulary: Vocabulary
    own_tokens: pa.Array
    softmax: ClassSoftmax


def train_maxent(
    docs: DataFrame,
    feature_rows: int = FEATURE_ROWS,
    steps: int = STEPS,
    frequent_tokens: int = vocabulary.MAX_FREQUENT_TOKENS,
) -> MaxEntModel:
    """Train a model on all tokens in the `text` column, including those of duplicate rows.

    Empty input produces a model that treats all tokens as equally unknown.
    """
    vocab = vocabulary.count_tokens(docs, frequent_tokens)
    is_word = F.octet_length("token").between(1, vocabulary.MAX_FREQUENT_TOKEN_BYTES)
    top_tokens = (
        vocab.counts.filter(is_word)
        .orderBy(F.desc("n"), "token")
        .take(NUM_DEDICATED_LEAVES - 1)
    )
    dedicated_tokens = pa.array([END_OF_TEXT, *(row["token"] for row in top_tokens)])

    weights = np.zeros((feature_rows, WIDTH), np.float32)
    leaf_counts = _compute_leaf_counts(vocab.counts, dedicated_tokens)
    precision = np.full_like(weights, _PRIOR_PRECISION)
    max_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(vocab.n_tokens // (steps * _TOKENS_PER_TASK), max_tasks) or 1
    with Scratch(docs.sparkSession) as scratch:
        encoded = scratch.materialize(_encode(docs, dedicated_tokens, steps))
        for step in range(steps):
            mini_batch = (
                encoded.filter(F.col("step") == step)
                .select("symbols")
                .coalesce(num_tasks)
            )
            observed, expected = _compute_feature_counts(
                mini_batch, ClassSoftmax(leaf_counts, weights)
            )
            curvature = (observed + expected) / 2
            weights += _LEARNING_RATE * (observed - expected) / (precision + curvature)
            # Discount curvature from earlier batches, which was computed with less accurate weights.
            precision += curvature / steps
    return MaxEntModel(vocab, dedicated_tokens, ClassSoftmax(leaf_counts, weights))


def score_texts(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the text's log10 probability under the model. `base_score` is the same under a
    unigram baseline with add-one smoothing. `n_known` counts tokens seen in training; both models
    give out-of-vocabulary tokens a count of 0 before smoothing. A null or empty text consists of
    a single end-of-text token.
    """
    vocab = model.vocabulary
    row_id = F.monotonically_increasing_id()
    partial_scores = materialize(_score_locally(docs, model).withColumn("row", row_id))
    # Only rare token counts require a join. Out-of-vocabulary tokens contribute log10(1) = 0.
    rare_scores = (
        lookup_join(
            partial_scores.select("row", F.explode("rare").alias("token")),
            vocab.counts,
            "token",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    log_counts = F.col("listed_logs") + F.coalesce("rare_logs", F.lit(0.0))
    log_total = math.log10(vocab.n_tokens + vocab.n_distinct + 1)
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("context_logs")).alias("score"),
    )


def _compute_leaf_counts(
    token_counts: DataFrame, dedicated_tokens: pa.Array
) -> np.ndarray:
    """Sum add-one smoothed token counts per leaf. Each shared leaf includes one unseen token."""

    def assign_leaves(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "token", CHUNK_BYTES):
            leaves = (
                to_symbols(chunk["token"], dedicated_tokens).astype(np.int32)
                % NUM_LEAVES
            )
            yield pa.record_batch({"leaf": leaves, "n": chunk["n"]})

    leaves = map_batches(token_counts, assign_leaves, "leaf int, n bigint")
    totals = (np.arange(NUM_LEAVES) >= NUM_DEDICATED_LEAVES).astype(np.float64)
    for leaf, smoothed_count in (
        leaves.groupBy("leaf").agg(F.sum(F.col("n") + 1)).collect()
    ):
        totals[leaf] += smoothed_count
    totals[0] = max(totals[0], 1)
    return totals


def _encode(docs: DataFrame, dedicated_tokens: pa.Array, steps: int) -> DataFrame:
    """Encode each text as packed `symbols` and assign it to a training `step`."""

    def encode_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text", CHUNK_BYTES):
            tokens, offsets = tokenize(chunk["text"])
            symbols = to_symbols(tokens.dictionary, dedicated_tokens).take(
                tokens.indices
            )
            yield pa.record_batch(
                {"step": chunk["step"], "symbols": to_binary_array(symbols, offsets)}
            )

    step = F.pmod(F.hash(corpus.doc_key()), F.lit(steps)).alias("step")
    texts = docs.select(step, corpus.sanitize_text())
    return map_batches(texts, encode_batches, "step int, symbols binary")


def _compute_feature_counts(texts: DataFrame, softmax: ClassSoftmax) -> np.ndarray:
    """Return the observed and expected feature counts per weight, summed over all `symbols`."""
    broadcast_softmax = texts.sparkSession.sparkContext.broadcast(softmax)
    shape = (2, *softmax.weights.shape)

    def compute_partial_counts(batches: Batches) -> Batches:
        totals = np.zeros(shape, np.float32)
        for chunk in chunk_batches(batches, "symbols", _SUMMED_BYTES):
            counts = np.zeros(shape, np.float32)
            symbols = flatten_bytes(chunk["symbols"])[0].view(np.uint16)
            broadcast_softmax.value.add_feature_counts(symbols, *counts)
            totals += counts
        return _blocks_to_batches(
            dict(enumerate(np.array_split(totals.ravel(), _NUM_BLOCKS)))
        )

    schema = "block int, counts binary"
    partial_counts = map_batches(texts, compute_partial_counts, schema).repartition(
        "block"
    )
    totals = np.zeros(shape, np.float32)
    blocks = np.array_split(totals.ravel(), _NUM_BLOCKS)
    for block, counts in map_batches(partial_counts, _sum_blocks, schema).collect():
        blocks[block] += np.frombuffer(counts, np.float32)
    broadcast_softmax.destroy()
    return totals


def _sum_blocks(batches: Batches) -> Batches:
    sums = defaultdict(float)
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            sums[block] += np.frombuffer(counts.as_buffer(), np.float32).astype(
                np.float64
            )
    return _blocks_to_batches(sums)


def _blocks_to_batches(blocks: dict[int, np.ndarray]) -> Batches:
    for block, counts in blocks.items():
        packed = counts.astype(np.float32).tobytes()
        yield pa.record_batch(
            {"block": pa.array([block], pa.int32()), "counts": [packed]}
        )


def _score_locally(docs: DataFrame, model: MaxEntModel) -> DataFrame:
    """Compute map-side partial scores per text and list the `rare` tokens that need a count lookup."""
    model_parts = (model.softmax, model.own_tokens, model.vocabulary.frequent)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_parts)

    def score_batches(batches: Batches) -> Batches:
        softmax, dedicated_tokens, frequent = broadcast_model.value
        log_leaf_counts = np.log10(softmax.leaf_counts.clip(1))
        for chunk in chunk_batches(batches, "text", CHUNK_BYTES):
            tokens, offsets = tokenize(chunk["text"])
            symbols = to_symbols(tokens.dictionary, dedicated_tokens).take(
                tokens.indices
            )
            counts = vocabulary.lookup_frequent_counts(
                frequent, tokens.dictionary
            ).take(tokens.indices)
            context_logs = (
                softmax.log10_leaf_probabilities(symbols)
                - log_leaf_counts[symbols % NUM_LEAVES]
            )
            rare_indices = np.flatnonzero(counts == 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_listed": np.add.reduceat(
                        counts > 0, offsets[:-1], dtype=np.int64
                    ),
                    "listed_logs": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
                    "context_logs": np.add.reduceat(context_logs, offsets[:-1]),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, offsets),
                        tokens.take(rare_indices).dictionary_decode(),
                    ),
                }
            )

    schema = """doc_id bigint, n_tokens bigint, n_listed bigint,
        listed_logs double, context_logs double, rare array<string>"""
    return map_batches(
        docs.select(corpus.doc_id(), corpus.sanitize_text()), score_batches, schema
    )
