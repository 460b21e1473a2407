"""Detect benchmark items in documents, allowing word substitutions, insertions and deletions.

An item with a budget of ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle
any matching passage contains at least one piece verbatim. The text around each exact piece hit is
then verified using Myers, "A fast bit-vector algorithm for approximate string matching", JACM 1999,
with words as symbols.

Items are broadcast in blocks of bounded size. With a single block, documents are not shuffled.
Otherwise each block gets its own scan, so a task never holds more than one, and the matches are
joined back to the documents.
"""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import make_text_udf
from starloom.llm.words import (
    PUNCTUATION_TABLE,
    HashedWords,
    lengths_to_offsets,
    hash_words,
    ranges,
    mix64,
    iter_ngram_hashes,
)
from starloom.operators.skew import HotKeys
from starloom.operators.unions import union_all
from starloom.sources.scratch import materialize

_MATCHES = "array<struct<item_id bigint, edits int, first_word int, end_word int>>"

_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
# Thai, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = re.compile(r"[฀-๿぀-ヿ㐀-鿿]")
# UTF-8 bytes of ASCII and accented Latin letters. Text with only these skips both regexes.
_PLAIN_BYTES = bytes([*range(0xC0), 0xC3, 0xC4, 0xC5])

_HASH_FILTER_BITS = 24
# Maximum number of leading words hashed per piece. A prefix this long is selective enough.
_PIECE_WORDS = 8
# Hits are verified in chunks whose windows total roughly this many words.
_WORDS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class MatchTolerance:
    """Settings for fuzzy matching of benchmark items.

    An item of ``n`` words matches with up to ``n * edit_percent // 100`` word-level edits. Items
    shorter than ``least_words`` words are skipped, since they occur in ordinary text by chance.
    Each broadcast block of items contains roughly ``block_chars`` characters.
    """

    edit_percent: int = 20
    least_words: int = 5
    block_chars: int = 32 << 20

    def __post_init__(self):
        if not 0 <= self.edit_percent < 100 or self.least_words < 1:
            raise ValueError("an item must have a word, and keep one after its edits")

    def budget[N: (int, np.ndarray)](self, num_words: N) -> N:
        """Return the maximum number of edits allowed for an item of ``num_words`` words."""
        return num_words * self.edit_percent // 100


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add a ``matches`` column with the best match in ``text`` for each benchmark item found.

    Texts are compared word by word, ignoring case, punctuation and Unicode normalization form. Each
    match has an ``item_id``, its number of ``edits`` and a range from ``first_word`` (inclusive) to
    ``end_word`` (exclusive). Ties go to the earliest passage. Matches are sorted by item.

    Null or empty texts and items never match. Duplicate items count once, while duplicate documents
    each get a result. Input columns are preserved, except that an existing ``matches`` column is
    replaced. Either input may be empty.
    """
    return _with_matches(docs, "matches", benchmark, tolerance)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows of ``docs`` in which ``with_benchmark_matches`` finds no match, unchanged."""
    matches_col = f"matches_{uuid4().hex}"
    annotated = _with_matches(docs, matches_col, benchmark, tolerance)
    return annotated.filter(F.size(matches_col) == 0).drop(matches_col)


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of ``pattern``'s first best match in ``text``."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    # Vertical deltas: bit i is set if the distance increases (v_pos) or decreases (v_neg) from
    # row i to row i + 1 of the current column.
    v_pos, v_neg = full_mask, 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _CandidateWindows(NamedTuple):
    """Text windows to verify, each paired with the item it may contain."""

    texts: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PieceIndex:
    """Hash-sorted index of the pieces in a block of items, with each piece's item and offset."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], tolerance: MatchTolerance
    ):
        self.item_ids = item_ids
        self.words = _hash_normalized_words(texts)
        self.sizes = np.diff(self.words.bounds)
        self.budgets = tolerance.budget(self.sizes)

        counts = np.where(self.sizes >= tolerance.least_words, self.budgets + 1, 0)
        items = np.repeat(np.arange(len(counts)), counts)
        piece_idx = ranges(0 * counts, counts)
        offsets = piece_idx * self.sizes[items] // counts[items]
        ends = (piece_idx + 1) * self.sizes[items] // counts[items]
        lengths = np.minimum(ends - offsets, _PIECE_WORDS)
        self.lengths = set(lengths.tolist())

        hashes = np.zeros(len(items), np.uint64)
        for length, ngram_hashes in self._sequences(self.words):
            mask = lengths == length
            hashes[mask] = ngram_hashes[self.words.bounds[items[mask]] + offsets[mask]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = items[order]
        self.offsets = offsets[order]
        self.window_words = lengths_to_offsets(
            (self.sizes + 2 * self.budgets)[self.items]
        )

        self.piece_sieve = _build_hash_filter(hashes)
        self.word_sieve = _build_hash_filter(
            _hash_runs_with_item(self.words.hashes, np.arange(len(counts)), self.sizes)
        )

    def match(self, texts: list[str | None]) -> list[list[tuple]]:
        """Return each text's matches as (item id, edits, first word, end word) tuples."""
        words = _hash_normalized_words(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for text_idx, item, start, end in self._candidates(words):
            pattern = self.words.hashes[
                slice(*self.words.bounds[item : item + 2])
            ].tolist()
            window = words.hashes[start:end].tolist()
            edits, match_end = find_best_match_end(pattern, window)
            candidate = (edits, start + match_end - int(words.bounds[text_idx]))
            if candidate < best_matches[text_idx].get(item, (self.budgets[item] + 1,)):
                _, length = find_best_match_end(pattern[::-1], window[:match_end][::-1])
                best_matches[text_idx][item] = (*candidate, length)
        return [
            [
                (self.item_ids[item], edits, end - n, end)
                for item, (edits, end, n) in best.items()
            ]
            for best in best_matches
        ]

    def _sequences(self, words: HashedWords) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed piece length n with the n-gram hashes at every word position."""
        by_length = enumerate(
            iter_ngram_hashes(words.hashes, max(self.lengths, default=1)), 1
        )
        return (
            (length, hashes) for length, hashes in by_length if length in self.lengths
        )

    def _candidates(self, words: HashedWords) -> Iterator[list[int]]:
        """Yield [text, item, start, end] for windows with enough word overlap with their item.

        Each item word missing from the window costs an edit. This prefilter avoids verifying every
        item that shares a common instruction when a text contains only that instruction.
        """
        for positions, pieces in self._hits(words):
            windows = self._windows(words, positions, pieces)
            items = windows.items
            lengths = windows.ends - windows.starts
            salted_hashes = _hash_runs_with_item(
                words.hashes[ranges(windows.starts, lengths)], items, lengths
            )
            overlap = np.diff(
                lengths_to_offsets(self.word_sieve[_hash_filter_slots(salted_hashes)])[
                    lengths_to_offsets(lengths)
                ]
            )
            is_candidate = overlap >= self.sizes[items] - self.budgets[items]
            yield from np.column_stack(windows)[is_candidate].tolist()

    def _hits(self, words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (positions, pieces) of exact hits in chunks, since many items may share a piece."""
        for _, hashes in self._sequences(words):
            candidates = np.flatnonzero(self.piece_sieve[_hash_filter_slots(hashes)])
            start = np.searchsorted(self.hashes, hashes[candidates], side="left")
            end = np.searchsorted(self.hashes, hashes[candidates], side="right")
            positions, start, end = np.stack([candidates, start, end])[:, start < end]
            chunk_ids = (
                np.cumsum(self.window_words[end] - self.window_words[start])
                // _WORDS_PER_CHUNK
            )
            for low, high in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
            ):
                counts = end[low:high] - start[low:high]
                yield np.repeat(positions[low:high], counts), ranges(
                    start[low:high], counts
                )

    def _windows(
        self, words: HashedWords, positions: np.ndarray, pieces: np.ndarray
    ) -> _CandidateWindows:
        """Return the windows around these hits that could contain a match, merging overlaps."""
        texts = np.searchsorted(words.bounds, positions, side="right") - 1
        hits = np.stack([positions - self.offsets[pieces], texts, self.items[pieces]])
        aligned_starts, texts, items = hits[:, np.lexsort(hits)]
        padding = self.budgets[items]
        starts = np.maximum(aligned_starts - padding, words.bounds[texts])
        ends = np.minimum(
            aligned_starts + self.sizes[items] + padding, words.bounds[texts + 1]
        )
        is_boundary = (
            (np.diff(items) != 0) | (np.diff(texts) != 0) | (starts[1:] > ends[:-1])
        )
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        return _CandidateWindows(
            texts[is_first], items[is_first], starts[is_first], ends[is_last]
        )


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    blocks = _split_benchmark(benchmark, tolerance.block_chars)
    text = F.col("text").cast("string")
    if len(blocks) == 1:
        return docs.withColumn(
            output_col, F.sort_array(_build_matches_column(text, blocks[0], tolerance))
        )

    fingerprint = F.xxhash64(text).alias("fingerprint")
    checksum = F.xxhash64(F.lit(1), text)

    def match_block(block: DataFrame) -> DataFrame:
        matches = _build_matches_column(text, block, tolerance).alias("matches")
        annotated = docs.select(fingerprint, checksum.alias("found_in"), matches)
        return materialize(annotated.filter("size(matches) > 0").distinct())

    all_matches = F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches")
    doc_matches = (
        union_all(map(match_block, blocks))
        .groupBy("fingerprint", "found_in")
        .agg(all_matches)
    )
    keyed_docs = docs.select(
        fingerprint, checksum.alias("checksum"), F.struct("*").alias("row")
    )
    joined = HotKeys.find(keyed_docs, "fingerprint").join(
        keyed_docs, doc_matches, "fingerprint", "left", F.expr("checksum = found_in")
    )
    row_with_matches = F.col("row").withField(
        output_col, F.coalesce("matches", F.array())
    )
    return joined.select(row_with_matches.alias("row")).select("row.*")


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) item_id", "CAST(text AS string) text"
    )
    items = items.filter("text != ''").distinct()
    count = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 1) / block_chars
    )
    return [
        items.filter(f"pmod(xxhash64(item_id, text), {count}) = {n}")
        for n in range(count)
    ]


def _build_matches_column(
    text: Column, block: DataFrame, tolerance: MatchTolerance
) -> Column:
    spark = block.sparkSession
    index = PieceIndex(*block.toArrow().to_pydict().values(), tolerance)
    match_fn = partial(_match_texts, spark.sparkContext.broadcast(index))
    return make_text_udf(spark, match_fn, _MATCHES)(text)


def _match_texts(index: Broadcast, texts: list[str | None]) -> list[list[tuple]]:
    return index.value.match(texts)


def _hash_runs_with_item(
    word_hashes: np.ndarray, items: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Rehash consecutive runs of word hashes, salting each run with its item index."""
    return mix64(word_hashes + np.repeat(items, lengths).astype(np.uint64))


def _build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a single-hash Bloom filter, with no false negatives and few false positives."""
    slots = np.zeros(1 << _HASH_FILTER_BITS, bool)
    slots[_hash_filter_slots(hashes)] = True
    return slots


def _hash_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_FILTER_BITS)).view(np.int64)


def _hash_normalized_words(texts: list[str | None]) -> HashedWords:
    return hash_words(
        [_normalize_text(text or "") for text in texts], PUNCTUATION_TABLE
    )


def _normalize_text(text: str) -> bytes:
    text = (
        unicodedata.normalize("NFKC", text)
        .casefold()
        .replace("×", " ")
        .replace("÷", " ")
    )
    encoded = text.encode()
    if encoded.translate(None, _PLAIN_BYTES):
        return _UNSPACED_SCRIPTS.sub(
            r" \g<0> ", _NON_ASCII_PUNCTUATION.sub(" ", text)
        ).encode()
    return encoded
