"""Vectorized 64-bit hashing of words and word n-grams over batches of texts.

Hashes are deterministic across machines. The collision probability for two distinct words or
n-grams is about 2^-64.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class HashedWords(NamedTuple):
    """Flattened word hashes. The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def make_separator_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = make_separator_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = make_separator_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def hash_words(texts: Sequence[bytes], table: bytes) -> HashedWords:
    """Normalize UTF-8 texts with ``table``, split them on spaces, and hash each word."""
    # The padding allows an 8-byte read from any position in a word.
    padded = (b" " + b" ".join(texts) + b" " * 8).translate(table)
    # Only spaces map to zero, so zero-padding a word cannot make it collide with another.
    data = np.frombuffer(padded, np.uint8) ^ ord(" ")
    in_word = data != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = mix64(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    if len(long_words := np.flatnonzero(lengths > 8)):
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        offsets = 8 * ranges(np.ones_like(n_chunks), n_chunks)
        masks = _BYTE_PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        chunk_hashes = mix64(uint64_view[starts[word_indices] + offsets] & masks)
        chunk_hashes = mix64(chunk_hashes + offsets.astype(np.uint64) * _STEP)
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
        )
    return HashedWords(
        hashes,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def iter_ngram_hashes(word_hashes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every start position, for each n from 1 to ``max_n``."""
    hashes = word_hashes
    yield hashes
    for n in range(2, max_n + 1):
        hashes = mix64(hashes[:-1] * _STEP + word_hashes[n - 1 :])
        yield hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _STEP
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
