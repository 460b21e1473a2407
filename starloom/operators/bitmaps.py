"""Bitmap-encoded sets of integer keys, with one bit per key and nearby keys packed into one row.

Any integer keys are supported. Denser keys need fewer rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each row stores a block of 2^8 consecutive keys as 64-bit words.
_BLOCK_BITS = 8
_WORDS_PER_BLOCK = (1 << _BLOCK_BITS) // 64


def block_index_expr(key: str) -> str:
    """Return a SQL expression for the index of the block that contains a key."""
    return f"shiftright(bigint(`{key}`), {_BLOCK_BITS})"


def _word_index_expr(key: str) -> str:
    """Return a SQL expression for the index of the word that contains a key."""
    return f"shiftright(bigint(`{key}`), 6)"


def _bit_mask_expr(key: str) -> str:
    """Return a SQL expression for a mask with only the key's bit set."""
    return f"shiftleft(1L, int(`{key}` & 63))"


@dataclass(frozen=True)
class BitmapKeySet:
    """A key bitmap small enough to broadcast, used to filter a table without shuffling it."""

    key: str
    blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> BitmapKeySet:
        """Build a set from the values of the ``key`` column. Null is never a member."""
        word_offset = f"pmod({_word_index_expr(key)}, {_WORDS_PER_BLOCK})"
        words = (
            F.expr(f"bit_or(if({word_offset} = {n}, {_bit_mask_expr(key)}, 0L))")
            for n in range(_WORDS_PER_BLOCK)
        )
        by_block = df.groupBy(F.expr(block_index_expr(key)).alias("_block"))
        return cls(key, by_block.agg(F.array(*words).alias("_words")))

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Return the rows whose key is in the set (``left_semi``) or not in it (``left_anti``)."""
        word = f"_words[int(pmod({_word_index_expr(self.key)}, {_WORDS_PER_BLOCK}))]"
        is_member = f"{block_index_expr(self.key)} = _block AND ({word} & {_bit_mask_expr(self.key)}) != 0"
        return df.join(F.broadcast(self.blocks), F.expr(is_member), how)
