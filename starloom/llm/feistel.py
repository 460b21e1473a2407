"""Keyed permutations over integer ranges of arbitrary size.

A balanced Feistel network permutes a domain rounded up to the next power of four, and is reapplied
until the result is in range (cycle walking). See Black and Rogaway, "Ciphers with arbitrary finite
domains", CT-RSA 2002.
"""

import hashlib
from dataclasses import dataclass, field

_PASSES = 10


@dataclass(frozen=True)
class CyclicPermutation:
    """A secret-keyed cyclic permutation of ``range(size)`` for each ``tweak`` and ``size``."""

    key: bytes = field(repr=False)

    def __post_init__(self):
        if not self.key:
            raise ValueError("the key must not be empty")

    def move(self, value: int, size: int, tweak: str, steps: int) -> int:
        """Return the element ``steps`` positions after ``value`` in the cycle.

        Unlike plain encryption, a single step has no fixed points when ``size > 1``.
        """
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{size:x}:".encode()
        )
        half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        half_bytes = (half_bits + 7) // 8
        modulus = 1 << half_bits

        def cycle_walk(block: int, rounds: range) -> int:
            while True:
                halves = list(divmod(block, modulus))
                for round_idx in rounds:
                    hasher = keyed_hash.copy()
                    hasher.update(
                        bytes([round_idx])
                        + halves[1 - round_idx % 2].to_bytes(half_bytes)
                    )
                    halves[round_idx % 2] ^= (
                        int.from_bytes(hasher.digest(half_bytes)) % modulus
                    )
                if (block := halves[0] * modulus + halves[1]) < size:
                    return block

        position = cycle_walk(value, range(_PASSES))
        return cycle_walk((position + steps) % size, range(_PASSES)[::-1])
