"""Pack examples into sequences, subject to limits on tokens, segments and loss tokens.

Examples are hash-partitioned into pools of bounded size, which also mixes their sources. Each pool
is packed greedily, one sequence at a time: among the examples that still fit, pick the one whose
demand vector has the largest dot product with the remaining capacity, with both normalized by the
limits. See Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import (
    Batches,
    arrow_schema,
    map_batches,
    return_free_memory,
    slice_text_batches,
)
from starloom.llm.tokens import TOKEN_ID, Vocabulary, select_id_and_text
from starloom.llm.words import lengths_to_offsets, ranges

_PIECE_SCHEMA = "example_id bigint, start bigint, example_tokens bigint, token_ids binary, loss_mask binary"
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, n_loss_tokens bigint, token_ids binary, "
    "loss_mask binary, segments array<struct<"
    "example_id bigint, start bigint, length bigint, example_tokens bigint, offset bigint>>"
)

# Target number of pieces per pool. Each piece is at most one sequence long.
_PIECES_PER_POOL = 2048
# Maximum number of packed sequences per output batch.
_SEQUENCE_BATCH_SIZE = 128


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and padding options.

    If ``widest_gap`` is set, an example is split to fill any larger gap that no whole example fits.
    This suits continuous text; instruction data is better left unsplit. If ``bare_powers_of_two``
    is set, sequences whose length is a power of two are not padded.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    widest_gap: int | None = None
    pad_id: int = 0
    bare_powers_of_two: bool = False

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    example_id: int | None
    start: int
    example_tokens: int
    token_ids: bytes
    loss_mask: bytes

    def demand(self) -> tuple[int, int, int]:
        return len(self.loss_mask), 1, len(self.loss_mask) - self.loss_mask.count(0)

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.token_ids[start * TOKEN_ID.itemsize : end * TOKEN_ID.itemsize]
        mask = self.loss_mask[start:end]
        return _Piece(
            self.example_id, self.start + start, self.example_tokens, ids, mask
        )

    def longest_part(
        self, start: int, max_tokens: int, max_loss_tokens: int
    ) -> "_Piece":
        loss_indices = np.flatnonzero(
            np.frombuffer(self.loss_mask[start : start + max_tokens], bool)
        )
        length = (
            max_tokens
            if len(loss_indices) <= max_loss_tokens
            else int(loss_indices[max_loss_tokens])
        )
        return self.part(start, start + length)


def pack_examples(
    examples: DataFrame, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Pack rows of ``example_id``, binary ``token_ids`` and ``loss_mask`` into sequences.

    The mask has one byte per token, where zero excludes the token from the loss. Tokens past the
    end of the mask are included, so a null mask includes all tokens. An example is split if it
    exceeds a limit on its own, and each of its tokens belongs to exactly one piece.

    Each sequence has a unique ``sequence_id``, padded ``token_ids`` and ``loss_mask``, the unpadded
    ``n_tokens``, ``n_loss_tokens`` and its ordered ``segments``. The result is independent of input
    partitioning unless thousands of rows are exact duplicates, including the id. Such rows hash to
    the same pool, which a single task then packs in chunks, in arrival order.

    Examples with no tokens are dropped. Rows with a duplicate or null id are all packed. Extra
    columns are ignored, and empty input produces no sequences.
    """
    examples = examples.selectExpr(
        "CAST(example_id AS bigint) AS example_id",
        "token_ids",
        "CAST(loss_mask AS binary) AS loss_mask",
    )
    num_pools = _count_pools(
        examples, f"length(token_ids) / {TOKEN_ID.itemsize}", limits
    )
    return _pack(examples, iter, limits, num_pools)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, limits: PackingLimits
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and pack, with loss on every token.

    Null text is treated as empty and yields only ``end_id``. See ``pack_examples`` for details.
    """
    texts = select_id_and_text(docs)
    # Byte length is an approximate upper bound on the token count and needs no tokenization.
    num_pools = _count_pools(texts, "octet_length(text)", limits)
    return _pack(texts, partial(_encode, vocabulary, end_id), limits, num_pools)


def pack_conversations(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
) -> DataFrame:
    """Tokenize and pack ``chat.format_conversations`` output, with loss only on ``loss_spans``.

    Each conversation part becomes an example identified by its ``conv_id`` and terminated by
    ``end_id``, which is excluded from the loss. Tokens never cross a span boundary. Null text and
    null spans are treated as empty. See ``pack_examples`` for details.
    """
    texts = conversations.selectExpr(
        "CAST(conv_id AS bigint) AS conv_id", "text", "loss_spans"
    )
    num_pools = _count_pools(texts, "octet_length(text)", limits)
    return _pack(
        texts, partial(_encode_with_masks, vocabulary, end_id), limits, num_pools
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``sequence_id`` and its slice of ``token_ids``."""
    slice_expr = f"substring(token_ids, offset * {TOKEN_ID.itemsize} + 1, length * {TOKEN_ID.itemsize})"
    segments = sequences.selectExpr("sequence_id", "token_ids", "inline(segments)")
    return segments.withColumn("token_ids", F.expr(slice_expr))


def _pack(
    df: DataFrame,
    to_examples: Callable[[Batches], Batches],
    limits: PackingLimits,
    num_pools: int,
) -> DataFrame:
    """Pack rows, fusing ``to_examples`` with splitting so each task needs one Python worker."""
    piece_schema = arrow_schema(_PIECE_SCHEMA)
    sequence_schema = arrow_schema(_SEQUENCE_SCHEMA)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_id = key[0].as_py()
        for pieces in _chunk_pieces(batches):
            sequences = []
            for packed in _fill_sequences(pieces, limits):
                sequences.append(
                    {"sequence_id": sequence_id, **_build_sequence_row(packed, limits)}
                )
                sequence_id += num_pools
                if len(sequences) == _SEQUENCE_BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(sequences, sequence_schema)
                    sequences = []
            if sequences:
                yield pa.RecordBatch.from_pylist(sequences, sequence_schema)
        return_free_memory()

    def split_examples(batches: Batches) -> Batches:
        return _split_to_limits(limits, piece_schema, to_examples(batches))

    pieces = map_batches(df, split_examples, _PIECE_SCHEMA)
    pool_id = F.pmod(F.xxhash64("example_id", "start", "token_ids"), F.lit(num_pools))
    return (
        pieces.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, _SEQUENCE_SCHEMA)
    )


def _count_pools(df: DataFrame, token_count_expr: str, limits: PackingLimits) -> int:
    tokens_per_piece = min(limits.tokens, limits.loss_tokens)
    piece_count_df = df.selectExpr(
        f"count(*) + coalesce(sum(floor({token_count_expr} / {tokens_per_piece})), 0)"
    )
    return max(math.ceil(piece_count_df.first()[0] / _PIECES_PER_POOL), 1)


def _encode(vocabulary: Vocabulary, end_id: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        ids = vocabulary.encoder().encode(batch["text"], end_id).as_binary()
        columns = [batch["doc_id"], ids, pa.nulls(len(batch))]
        yield pa.record_batch(columns, names=["example_id", "token_ids", "loss_mask"])


def _encode_with_masks(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Batches:
    for batch in slice_text_batches(batches):
        runs = [_runs(text or "", spans or []) for _, text, spans in _iter_rows(batch)]
        run_counts = np.array([len(example_runs) for example_runs in runs])
        ids, run_offsets = vocabulary.encoder().encode(
            pa.array(chain.from_iterable(runs)), end_id
        )
        loss_mask = np.repeat(
            ranges(0 * run_counts, run_counts) % 2 == 1, np.diff(run_offsets)
        )
        # The encoder appends ``end_id`` to every run. Keep only the last one in each example.
        example_offsets, keep_mask = run_offsets[
            lengths_to_offsets(run_counts)
        ], np.ones(len(ids), bool)
        keep_mask[np.setdiff1d(run_offsets, example_offsets) - 1] = False
        columns = [
            pa.array(
                [
                    values[start:end][keep_mask[start:end]].tobytes()
                    for start, end in pairwise(example_offsets)
                ]
            )
            for values in (ids, loss_mask)
        ]
        names = ["example_id", "token_ids", "loss_mask"]
        yield pa.record_batch([batch["conv_id"], *columns], names=names)


def _runs(text: str, spans: list[dict]) -> list[str]:
    """Split the text at span boundaries, so that odd-indexed runs are the loss spans."""
    boundaries = [
        offset
        for span in spans
        for offset in (span["start"], span["start"] + span["length"])
    ]
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def _split_to_limits(
    limits: PackingLimits, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in batches:
        for row_offset in range(0, len(batch), 512):
            pieces = []
            for example_id, ids, mask in _iter_rows(batch.slice(row_offset, 512)):
                num_tokens = len(ids or b"") // TOKEN_ID.itemsize
                example = _Piece(
                    example_id,
                    0,
                    num_tokens,
                    ids,
                    (mask or b"")[:num_tokens].ljust(num_tokens, b"\1"),
                )
                start = 0
                while start < num_tokens:
                    piece = example.longest_part(
                        start, limits.tokens, limits.loss_tokens
                    )
                    pieces.append(piece._asdict())
                    start += len(piece.loss_mask)
            yield pa.RecordBatch.from_pylist(pieces, schema)
        return_free_memory()


def _chunk_pieces(batches: Batches) -> Iterator[list[_Piece]]:
    """Yield a pool's pieces as one chunk, or several if duplicate rows have made it oversized."""
    pieces: list[_Piece] = []
    for batch in batches:
        pieces += map(_Piece._make, _iter_rows(batch.select(_Piece._fields)))
        if len(pieces) >= 4 * _PIECES_PER_POOL:
            yield pieces
            pieces = []
    if pieces:
        yield pieces


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _fill_sequences(
    pieces: list[_Piece], limits: PackingLimits
) -> Iterator[list[_Piece]]:
    # Ties are broken by position, so sort to make the result independent of input order.
    pieces = sorted(pieces, key=lambda piece: (piece.example_id is None, piece))
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand() for piece in pieces], float).T.copy()
    pending = np.ones(len(pieces), bool)
    while pending.any():
        packed, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            fits = pending & (demands <= remaining[:, None]).all(axis=0)
            scores = (remaining / capacity**2) @ demands
            if fits.any():
                best = (scores * fits).argmax()
                piece, pending[best] = pieces[best], False
            elif (
                limits.widest_gap is not None
                and remaining[0] > limits.widest_gap
                and remaining[2]
            ):
                best = (scores * pending).argmax()
                piece = pieces[best].longest_part(
                    0, int(remaining[0]), int(remaining[2])
                )
                pieces[best] = pieces[best].part(len(piece.loss_mask), limits.tokens)
                demands[:, best] = pieces[best].demand()
            else:
                break
            packed.append(piece)
            remaining -= piece.demand()
        yield packed


def _build_sequence_row(pieces: list[_Piece], limits: PackingLimits) -> dict:
    *offsets, num_tokens = lengths_to_offsets(
        [len(piece.loss_mask) for piece in pieces]
    ).tolist()
    padding = (
        0
        if limits.bare_powers_of_two and num_tokens.bit_count() == 1
        else limits.tokens - num_tokens
    )
    ids = b"".join(piece.token_ids for piece in pieces)
    mask = b"".join(piece.loss_mask for piece in pieces)
    return {
        "n_tokens": num_tokens,
        "n_loss_tokens": num_tokens - mask.count(0),
        "token_ids": ids + np.full(padding, limits.pad_id, TOKEN_ID).tobytes(),
        "loss_mask": mask + bytes(padding),
        "segments": [
            (
                piece.example_id,
                piece.start,
                len(piece.loss_mask),
                piece.example_tokens,
                offset,
            )
            for piece, offset in zip(pieces, offsets, strict=True)
        ],
    }
