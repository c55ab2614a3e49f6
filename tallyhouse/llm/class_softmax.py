"""Feature hashing and class-factored softmax for the maximum-entropy language model.

Tokens are assigned to 32 classes of 32 *leaves* each. The end-of-text token and the most frequent
words get dedicated leaves. All other tokens are hashed into the remaining leaves by suffix, which
captures most of what context can predict about a rare word. Given the history h,

    P(token | h) = P(class | h) * P(leaf | class, h) * P(token | leaf).

The first two factors are softmaxes over a unigram bias plus the weights of three hashed features:
the previous token, the previous two tokens, and the second-to-last token alone (a skip bigram).
The third uses only the bias, so it equals the token's fraction of its leaf's smoothed count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import flatten_bytes

WIDTH = 32
NUM_LEAVES = WIDTH * WIDTH
NUM_DEDICATED_LEAVES = NUM_LEAVES // 2

_SUFFIX_BYTES = 3
_CHUNK_TOKENS = 1 << 12
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_POWERS = np.cumprod(np.full(64, _HASH_MULTIPLIER), dtype=np.uint32)


def to_symbols(tokens: pa.Array, dedicated_tokens: pa.Array) -> np.ndarray:
    """Encode each token in 16 bits: its leaf (low bits) and a disambiguating hash (high bits).

    `dedicated_tokens` lists the tokens of the first leaves, starting with end-of-text as symbol 0.
    """
    data, offsets = flatten_bytes(tokens)
    starts, ends = offsets[:-1], offsets[1:]
    distance_to_end = np.repeat(ends, ends - starts) - np.arange(len(data))
    prefix_sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(
        data * _HASH_POWERS[distance_to_end % len(_HASH_POWERS)], out=prefix_sums[1:]
    )
    token_hashes = _mix_hash32(prefix_sums[ends] - prefix_sums[starts])
    suffix_hashes = _mix_hash32(
        prefix_sums[ends] - prefix_sums[np.maximum(starts, ends - _SUFFIX_BYTES)]
    )
    hashed_symbols = (
        token_hashes * NUM_LEAVES
        + NUM_DEDICATED_LEAVES
        + suffix_hashes % (NUM_LEAVES - NUM_DEDICATED_LEAVES)
    )
    dedicated_symbols = pc.index_in(tokens, dedicated_tokens).fill_null(-1).to_numpy()
    return np.where(dedicated_symbols >= 0, dedicated_symbols, hashed_symbols).astype(
        np.uint16
    )


@dataclass(frozen=True)
class ClassSoftmax:
    """Factored softmax with smoothed per-leaf counts and `WIDTH` weights per hashed feature."""

    leaf_counts: np.ndarray
    weights: np.ndarray

    def log10_leaf_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return log10(P(class | h) * P(leaf | class, h)) per symbol. Expects complete texts."""
        log_probs = np.zeros(len(symbols))
        for chunk, _, targets, scores in self._predictions(symbols):
            target_scores = scores.take(WIDTH * np.arange(len(targets)) + targets)
            log_probs[chunk] += np.log10(target_scores / np.einsum("ij->i", scores))
        return log_probs

    def add_feature_counts(
        self, symbols: np.ndarray, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate the observed and expected counts of each (feature, target) pair in place.

        The difference between the two arrays is the gradient of the log-likelihood.
        """
        # View adjacent floats as one complex number to halve the work of the slow scatter-add.
        expected_pairs = expected.view(np.complex64).ravel()
        column_indices = np.tile(np.arange(WIDTH // 2), _CHUNK_TOKENS)
        for _, features, targets, scores in self._predictions(symbols):
            np.add.at(
                observed.ravel(), (features * WIDTH + targets).ravel(), np.float32(1)
            )
            probabilities = np.einsum(
                "ij,i->ij", scores, 1 / np.einsum("ij->i", scores)
            )
            for row_indices in features:
                flat_indices = np.repeat(row_indices * (WIDTH // 2), WIDTH // 2)
                flat_indices += column_indices[: len(flat_indices)]
                np.add.at(
                    expected_pairs,
                    flat_indices,
                    probabilities.view(np.complex64).ravel(),
                )

    def _predictions(self, symbols: np.ndarray) -> Iterator[tuple]:
        """Yield (slice, feature rows, targets, unnormalised scores) per chunk and softmax level."""
        leaf_priors = self.leaf_counts.reshape(WIDTH, WIDTH) / self.leaf_counts.sum()
        leaf_bias = leaf_priors.astype(np.float32)
        class_bias = leaf_priors.sum(axis=1).astype(np.float32)
        history = np.concatenate([np.zeros(2, np.uint32), symbols])
        for start in range(0, len(symbols), _CHUNK_TOKENS):
            chunk = slice(start, start + _CHUNK_TOKENS)
            prev1 = history[1:-1][chunk]
            # Mask context that would cross the boundary with the previous text.
            prev2 = history[:-2][chunk] * (prev1 != 0)
            contexts = _mix_hash32(np.stack([prev1, prev2 << 16 | prev1, prev2]))
            contexts = _mix_hash32(
                contexts + np.arange(len(contexts), dtype=np.uint32)[:, None]
            )
            classes, leaf_offsets = np.divmod(history[2:][chunk] % NUM_LEAVES, WIDTH)
            for keys, bias, targets in (
                (contexts, class_bias, classes),
                (
                    _mix_hash32(contexts + classes + 1),
                    leaf_bias.take(classes, axis=0),
                    leaf_offsets,
                ),
            ):
                features = keys.astype(np.intp) * len(self.weights) >> 32
                yield chunk, features, targets, self._odds(features, bias)

    def _odds(self, features: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Compute the unnormalised softmax scores."""
        scores = self._factors.take(features[0], axis=0)
        for row_indices in features[1:]:
            scores *= self._factors.take(row_indices, axis=0)
        scores *= bias
        return scores

    @cached_property
    def _factors(self) -> np.ndarray:
        return np.exp(self.weights)


def _mix_hash32(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective 32-bit hash in which every output bit depends on every input bit."""
    keys = (keys ^ keys >> 16) * _HASH_MULTIPLIER + _HASH_MULTIPLIER
    keys = (keys ^ keys >> 15) * _HASH_MULTIPLIER
    return keys ^ keys >> 16
