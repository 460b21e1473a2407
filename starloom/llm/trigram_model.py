"""Language identification using naive Bayes over hashed byte trigrams."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import Batches, map_batches, slice_text_batches
from starloom.llm.words import make_separator_table, lengths_to_offsets

# Code for any language the model was not trained on.
UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# The model is broadcast and takes 256 KB per language.
_MAX_LANGUAGES = 255
_LETTERS_ONLY = make_separator_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
# Each byte appears in three trigrams, which naive Bayes would treat as independent evidence.
_OVERLAP = 3
# For languages with at least this many texts, drop trigrams that occur in only one text. Otherwise
# a mislabelled text would reinforce its own label.
_FEW_TEXTS = 20


@dataclass(frozen=True)
class TrigramModel:
    """``weights[language, bucket]`` is a trigram's log-likelihood ratio against a uniform model.

    The last language is ``UNDETERMINED``, in which all trigrams are equally likely, and the last
    bucket is a sentinel for ignored trigrams. Both have weight 0.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def with_likelihoods(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``has_letters`` and a per-language ``log_likelihoods`` array."""
        weights = df.sparkSession.sparkContext.broadcast(self.weights)
        passthrough_ddl = df.drop("text").schema.toDDL()
        schema = (
            f"{passthrough_ddl}, has_letters boolean, log_likelihoods array<double>"
        )
        return map_batches(df, partial(_score_texts, weights), schema)


def fit_trigram_model(
    labelled: DataFrame, texts_per_language: int = 20_000
) -> TrigramModel:
    """Fit on ``text`` and ``lang``, sampling up to about ``texts_per_language`` whole texts each.

    Sampling is by text hash, so it is deterministic. Rows without a text or a label are excluded.
    If there are more than 255 languages, only the most frequent are kept.
    """
    examples = labelled.select(
        primary_language(F.col("lang")).alias("lang"),
        F.col("text").cast("string").alias("text"),
    ).filter(F.col("lang") != UNDETERMINED)
    sizes = (
        examples.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(_MAX_LANGUAGES)
    )
    sample = examples.join(F.broadcast(sizes), "lang").filter(
        F.pmod(F.xxhash64("text"), F.col("count")) < texts_per_language
    )
    schema = "lang string, bucket bigint, seen bigint, texts bigint"
    partials = map_batches(sample.select("lang", "text"), _count_trigrams, schema)
    totals = partials.groupBy("lang", "bucket").agg(
        *(F.sum(c).alias(c) for c in ("seen", "texts"))
    )
    doc_freq_filter = f"texts > 1 OR count < {_FEW_TEXTS}"
    stats = totals.join(F.broadcast(sizes), "lang").filter(doc_freq_filter).toArrow()

    languages = stats["lang"].unique().sort()
    counts = np.zeros((len(languages), _BUCKETS))
    indices = (
        pc.index_in(stats["lang"], languages).to_numpy(),
        stats["bucket"].to_numpy(),
    )
    counts[indices] = stats["seen"].to_numpy()
    # Witten-Bell smoothing: estimate the probability of unseen trigrams from the distinct count.
    n_total = counts.sum(axis=1, keepdims=True)
    n_distinct = (counts > 0).sum(axis=1, keepdims=True)
    weights = (
        np.log((counts * _BUCKETS + n_distinct) / (n_total + n_distinct)) / _OVERLAP
    )
    padded = np.pad(weights, (0, 1)).astype(np.float32)
    return TrigramModel((*languages.to_pylist(), UNDETERMINED), padded)


def primary_language(tag: Column) -> Column:
    """Extract the lowercase primary subtag of a tag such as ``en-GB``, or null if there is none."""
    primary = F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]+)", 1)
    return F.nullif(primary, F.lit(""))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and each text's start offset."""
    lowered = [(text or "").lower().encode() for text in texts.to_pylist()]
    data = np.frombuffer(
        (b" " + b" ".join(lowered) + b"  ").translate(_LETTERS_ONLY), np.uint8
    )
    codes = data.astype(np.uint32)
    codes = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    buckets = codes * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    buckets = np.where(data[1:-1] == ord(" "), _BUCKETS, buckets).astype(np.intp)
    return buckets, lengths_to_offsets([len(text) + 1 for text in lowered])[:-1]


def _count_trigrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros((2, _BUCKETS + 1), np.int64)
    )
    for batch in slice_text_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            buckets, starts = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            term_freq, doc_freq = counts[language]
            term_freq += np.bincount(buckets, minlength=len(term_freq))
            for doc_buckets in np.split(buckets, starts[1:]):
                doc_freq[doc_buckets] += 1
    for language, (term_freq, doc_freq) in counts.items():
        nonzero = np.flatnonzero(term_freq[:_BUCKETS])
        columns = [
            pa.repeat(language, len(nonzero)),
            nonzero,
            term_freq[nonzero],
            doc_freq[nonzero],
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "seen", "texts"])


def _score_texts(weights: Broadcast, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        buckets, starts = _hash_trigrams(batch["text"])
        scores = [
            np.add.reduceat(lang_weights[buckets], starts)
            for lang_weights in weights.value
        ]
        has_letters = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
        scored = batch.drop_columns("text").append_column("has_letters", has_letters)
        yield scored.append_column("log_likelihoods", list(np.array(scores, float).T))
