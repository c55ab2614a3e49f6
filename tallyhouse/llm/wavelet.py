"""Wavelet matrix (Claude and Navarro, 2012), the storage layout of a token shard.

The matrix stores one bit plane per bit of the IDs, most significant first. Between planes, IDs are
stably partitioned by the current bit, zeros first. Rank queries map a position from one plane to
the next, which supports access, rank and select without decoding the sequence.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)
# IDs are reordered between planes in chunks whose indices fit in the CPU cache.
_CHUNK_BITS = 1 << 16


class BitPlane:
    """A packed bit vector with a cumulative popcount for each 512-bit block."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed, self.length = packed, length

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        data = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(data, count=self.length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at `positions`."""
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the bits equal to `bits` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        ones_in_block = np.bitwise_count(self._blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[block] + ones_in_block
        return np.where(bits, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of `bit` at each zero-based rank."""
        ones = self._ones_before[:-1]
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        positions = _BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = self.packed.ljust(
            (self.length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0"
        )
        return np.frombuffer(padded, "<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(
            0, np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum()
        )


class WaveletMatrix:
    """A sequence of `length` token IDs, stored as packed bit planes."""

    def __init__(self, planes: Sequence[bytes], length: int) -> None:
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from `ids`, with one plane per bit of the largest ID."""
        planes = []
        for shift in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            ids = np.concatenate(
                [
                    ids[chunk].take(indices)
                    for chunk, indices in _stable_partition_indices(bits)
                ]
            )
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Decode the full sequence, working from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            permuted, ids = ids, np.empty_like(ids)
            permuted[plane.zeros :] |= 1 << shift
            for chunk, indices in _stable_partition_indices(plane.unpack()):
                ids[chunk][indices], permuted = (
                    permuted[: len(indices)],
                    permuted[len(indices) :],
                )
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at `positions`."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ids = ids << 1 | bits
            positions = plane.rank(bits, positions) + bits * plane.zeros
        return ids

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token_id` before each position."""
        leaf_positions = self._descend(token_id, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, token_id: int) -> int:
        """Count all occurrences of `token_id`."""
        return int(self.rank(token_id, np.array([self.length]))[0])

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of `token_id` at each zero-based rank."""
        positions = self._descend(token_id, np.array([0])) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Map `positions` through all planes to leaf level, following the bits of `token_id`."""
        if token_id >> len(self.planes):
            return np.zeros_like(positions)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bit = token_id >> shift & 1
            positions = plane.rank(bit, positions) + bit * plane.zeros
        return positions


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (chunk slice, indices within it) in the next plane's order: all zeros, then ones."""
    for mask in (~bits, bits):
        for start in range(0, max(len(bits), 1), _CHUNK_BITS):
            chunk = slice(start, start + _CHUNK_BITS)
            yield chunk, np.flatnonzero(mask[chunk])
