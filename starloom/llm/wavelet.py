"""Wavelet matrix: an integer sequence stored as bit planes and searchable without decoding.

Plane 0 holds the most significant bit of each value. Each later plane holds the next bit, with the
values stably sorted by the previous bit. See Claude, Navarro and Ordóñez, "The wavelet matrix",
Information Systems 47, 2015.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# The rank directory has one 32-bit count per block, a 3% space overhead on the planes.
_BLOCK_BITS = 1024
_BLOCK_BYTES = _BLOCK_BITS // 8
_COUNT = np.dtype("<u4")
_QUERY_BATCH_SIZE = 4096
# Sized so that a chunk's positions fit in the CPU cache.
_SORT_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes[level, block]`` holds bits; ``ranks[level, block]`` counts preceding set bits."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """Index fewer than 2^32 unsigned values, using one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        n_levels = max_value.bit_length()
        n_blocks = len(values) // _BLOCK_BITS + 1
        planes = np.zeros((n_levels, n_blocks, _BLOCK_BYTES), np.uint8)
        for level, plane in enumerate(planes):
            bits = (values & (1 << (n_levels - 1 - level))) != 0
            packed = np.packbits(bits, bitorder="little")
            plane.reshape(-1)[: len(packed)] = packed
            sorted_values = np.empty_like(values)
            for chunk, positions, target in _stable_sort(bits):
                values[chunk].take(positions, out=sorted_values[target], mode="clip")
            values = sorted_values
        ranks = np.zeros((n_levels, n_blocks + 1), _COUNT)
        ranks[:, 1:] = (
            np.bitwise_count(planes.view(np.uint64)).sum(axis=2).cumsum(axis=1)
        )
        return cls(len(values), planes, ranks)

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> WaveletMatrix:
        """Load a matrix from its serialized planes and ranks without copying them."""
        n_blocks = length // _BLOCK_BITS + 1
        return cls(
            length,
            np.frombuffer(planes, np.uint8).reshape(-1, n_blocks, _BLOCK_BYTES),
            np.frombuffer(ranks, _COUNT).reshape(-1, n_blocks + 1),
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            values[self.length - np.count_nonzero(bits) :] |= 1 << shift
            unsorted = np.empty_like(values)
            for chunk, positions, target in _stable_sort(bits):
                unsorted[chunk][positions] = values[target]
            values = unsorted
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (plane.reshape(-1)[positions // 8] >> (positions % 8)) & 1
            values = values * 2 + bits
            positions = self._descend(level, positions, bits)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, end)``."""
        lower, upper = self._final_range(
            value, start, self.length if end is None else end
        )
        return int(upper - lower)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._final_range(value, 0, self.length))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = (value >> shift) & 1
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _final_range(self, value: int, start: int, end: int) -> np.ndarray:
        """Map the occurrences of ``value`` in ``[start, end)`` to a range after the last sort."""
        if value >> len(self.planes):
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            bounds = self._descend(level, bounds, (value >> shift) & 1)
        return bounds

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ranks = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ranks, positions - ranks)

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ranks[level, -1])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        ranks = self.ranks[level, blocks].astype(np.int64)
        for batch in _runs(len(positions)):
            mask_widths = np.clip(
                bit_offsets[batch, None] - 8 * np.arange(_BLOCK_BYTES), 0, 8
            )
            prefix_bits = self.planes[level, blocks[batch]] & ((1 << mask_widths) - 1)
            ranks[batch] += np.bitwise_count(prefix_bits).sum(axis=1, dtype=np.int64)
        return ranks

    def _select(self, level: int, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based ordinal k."""
        block_ranks = self.ranks[level].astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        blocks = np.searchsorted(block_ranks, ordinals, side="right") - 1
        positions = blocks * _BLOCK_BITS
        local_ordinals = ordinals - block_ranks[blocks]
        for batch in _runs(len(ordinals)):
            unique_blocks, inverse_indices = np.unique(
                blocks[batch], return_inverse=True
            )
            bits = np.unpackbits(self.planes[level, unique_blocks], bitorder="little")
            matches = np.flatnonzero(bits == bit)
            block_starts = np.searchsorted(matches, inverse_indices * _BLOCK_BITS)
            positions[batch] += (
                matches[block_starts + local_ordinals[batch]] % _BLOCK_BITS
            )
        return positions


def _stable_sort(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (source chunk, positions in chunk, target slice) moves that sort zeros before ones."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), _SORT_CHUNK_SIZE):
            chunk = slice(start, start + _SORT_CHUNK_SIZE)
            [positions] = mask[chunk].nonzero()
            yield chunk, positions, slice(offset, offset + len(positions))
            offset += len(positions)


def _runs(count: int) -> list[slice]:
    return [
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, count, _QUERY_BATCH_SIZE)
    ]
