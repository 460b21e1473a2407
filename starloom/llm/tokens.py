"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.tasks import get_or_create_cached
from starloom.llm.words import lengths_to_offsets

# Binary columns store each token id as a little-endian uint32.
TOKEN_ID = np.dtype("<u4")

# Pipeline of a tokenizer that lowercases, drops whitespace and encodes letter runs independently.
_WORD_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Such a tokenizer always encodes a word of these letters and trailing punctuation as two parts.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION = "!#$%&*,.:;?"

# The cache uses about 30 MB per Python worker. Words over the byte or id limit are not cached.
_WORD_BYTES, _WORD_IDS = 24, 16
_REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialized with the job so executors need no local copy."""

    definition: str

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read the tokenizer file ``name`` from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def encoder(self) -> "Encoder":
        """Return this process's encoder, which is cached across tasks."""
        return get_or_create_cached(self, partial(_create_encoder, self.definition))


class Encoded(NamedTuple):
    """Flattened token ids. The ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def as_binary(self) -> pa.Array:
        """Return one binary value per text, with its ids packed as ``TOKEN_ID``."""
        offsets = pa.array(self.bounds * TOKEN_ID.itemsize, pa.int32()).buffers()[1]
        values = pa.py_buffer(self.ids.astype(TOKEN_ID, copy=False))
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, offsets, values]
        )


class Encoder:
    """Encodes texts without truncating, padding or adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array, end_id: int) -> Encoded:
        """Encode each text and append ``end_id``. Null text is treated as empty."""
        ids, bounds = self._encode(texts.fill_null(""))
        return Encoded(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def _encode(self, texts: pa.Array) -> Encoded:
        return self._tokenize(texts.to_pylist())

    def _tokenize(self, texts: list[str]) -> Encoded:
        id_lists = [
            encoding.ids
            for batch in batched(texts, 64)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID)
        return Encoded(ids, lengths_to_offsets([len(id_list) for id_list in id_lists]))


class WordEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster by caching them per word."""

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._memory = _WordCache(len(self._ends_word) - 1)

    def _encode(self, texts: pa.Array) -> Encoded:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        # Most words differ from a cached word only in case or trailing punctuation.
        distinct = words.dictionary.cast(pa.string())
        suffixes = pc.utf8_ltrim(distinct, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        letters = pc.utf8_lower(
            pc.ascii_rtrim(pc.if_else(is_plain, distinct, ""), _PUNCTUATION)
        )
        encodings = pc.binary_join_element_wise(
            self._spell(letters, self._tokenize_letters),
            self._spell(pc.if_else(is_plain, suffixes, distinct), self._tokenize),
            b"",
        )
        encoded_words = encodings.cast(pa.large_binary()).take(words.indices)
        _, offsets, values = encoded_words.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[split.offsets.to_numpy()]
            // TOKEN_ID.itemsize
        )
        return Encoded(np.frombuffer(values, TOKEN_ID, bounds[-1]), bounds)

    def _spell(
        self, parts: pa.Array, tokenize: Callable[[list[str]], Encoded]
    ) -> pa.Array:
        """Return each part's token ids as a binary value, tokenizing only cache misses."""
        parts = parts.dictionary_encode()
        hit_indices, cached = self._memory.recall(parts.dictionary)
        miss_indices = np.delete(np.arange(len(parts.dictionary)), hit_indices)
        uncached_parts = parts.dictionary.take(miss_indices)
        tokenized = tokenize(uncached_parts.to_numpy(zero_copy_only=False).tolist())
        self._memory.keep(uncached_parts, tokenized)
        inverse_indices = np.empty(len(parts.dictionary), np.int64)
        inverse_indices[np.append(hit_indices, miss_indices)] = np.arange(
            len(inverse_indices)
        )
        encodings = pa.concat_arrays([cached.as_binary(), tokenized.as_binary()])
        return encodings.take(inverse_indices[parts.indices.to_numpy()])

    def _tokenize_letters(self, words: list[str]) -> Encoded:
        """Tokenize letter-only words together to cut overhead, then split on end-of-word tokens."""
        ids = self._tokenize([" ".join(batch) for batch in batched(words, 100)]).ids
        word_ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        word_offsets = lengths_to_offsets([1 if word else 0 for word in words])
        if word_offsets[-1] != len(word_ends) - 1:
            raise ValueError("the tokenizer does not mark the end of every word")
        return Encoded(ids, word_ends[word_offsets])


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids by word. A collision evicts the old entry."""

    def __init__(self, max_token_id: int):
        # 0xFF never occurs in UTF-8, so an empty slot cannot match any word.
        self._keys = np.full((_REMEMBERED_WORDS, _WORD_BYTES), 0xFF, np.uint8).view(
            np.uint64
        )
        self._ids = np.zeros(
            (_REMEMBERED_WORDS, _WORD_IDS), np.min_scalar_type(max_token_id)
        )
        self._counts = np.zeros(_REMEMBERED_WORDS, np.uint8)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, Encoded]:
        """Return the indices and token ids of the words found in the cache."""
        word_indices, keys, slots = self._locate(words)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        slots = slots[is_hit]
        counts = self._counts[slots]
        id_mask = np.arange(_WORD_IDS, dtype=np.uint8) < counts[:, None]
        ids = self._ids.take(slots, axis=0)[id_mask]
        return word_indices[is_hit], Encoded(
            ids, lengths_to_offsets(counts.astype(np.int64))
        )

    def keep(self, words: pa.Array, encoded: Encoded) -> None:
        """Cache the words that are within the byte and id limits."""
        word_indices, keys, slots = self._locate(words)
        counts = np.diff(encoded.bounds)[word_indices]
        cacheable = np.flatnonzero(counts <= _WORD_IDS)
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        positions = encoded.bounds[word_indices[selected], None] + np.arange(_WORD_IDS)
        self._keys[slots], self._counts[slots] = keys[selected], counts[selected]
        self._ids[slots] = np.pad(encoded.ids, (0, _WORD_IDS))[positions]

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, space-padded keys and slots of the words within the byte limit."""
        indices = np.flatnonzero(pc.binary_length(words).to_numpy() <= _WORD_BYTES)
        padded = pc.ascii_rpad(words.take(indices), _WORD_BYTES)
        width = _WORD_BYTES // 8
        keys = np.frombuffer(
            padded.buffers()[2], np.uint64, len(indices) * width
        ).reshape(-1, width)
        hashes = np.zeros(len(indices), np.uint64)
        for column in keys.T:
            hashes = (hashes ^ column) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 32
        return indices, keys, (hashes % len(self._counts)).astype(np.int64)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types required for encoding."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )


def _create_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        WordEncoder if _encodes_words_independently(json.loads(definition)) else Encoder
    )(definition)


def _encodes_words_independently(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [step["type"] for step in normalizers] == _WORD_NORMALIZERS
        and (normalizers[1]["pattern"], normalizers[1]["content"])
        == ({"Regex": r"\s+"}, " ")
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and pre_tokenizers[0]["behavior"] == "Removed"
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )
