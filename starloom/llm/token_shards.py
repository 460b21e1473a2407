"""Sharded storage for a corpus's token ids, with random access, counting and search.

Each shard is a wavelet matrix over whole documents, stored as a single-row, Zstandard-compressed
Parquet file. Spark writes the files, so any storage it supports works, and a failed task leaves no
partial output. The shards written by one task form a *run*::

    <folder>/shards/part-*.parquet   run, run_offset, n_tokens, doc_ids, doc_lengths, planes, ranks
    <folder>/runs/part-*.parquet     run, run_start

A shard's first token is at corpus position ``run_start + run_offset``. The runs table is written
last, so its presence marks the folder as complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tasks import Batches, map_batches, slice_text_batches
from starloom.llm.tokens import Encoded, Vocabulary, select_id_and_text
from starloom.llm.wavelet import WaveletMatrix
from starloom.llm.words import lengths_to_offsets

_SHARD_SCHEMA = (
    "run int, run_offset bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_lengths array<bigint>, planes binary, ranks binary"
)
_RUN_SCHEMA = "run int, run_start bigint"


class _Document(NamedTuple):
    run: int
    doc_id: int | None
    ids: np.ndarray


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``folder`` must not already contain shards. A shard is closed once it reaches ``shard_tokens``
    and may exceed that size, as documents are never split. Null text is treated as empty. Every row
    is written: duplicate ids are ordered by text, and null ids sort last. Other columns are
    ignored, and empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    by_id = F.asc_nulls_last("doc_id")
    ordered = (
        select_id_and_text(docs)
        .repartitionByRange(by_id)
        .sortWithinPartitions(by_id, "text")
    )
    build = partial(_build_shards, vocabulary, end_id, shard_tokens)
    shards = map_batches(
        ordered.withColumn("run", F.spark_partition_id()), build, _SHARD_SCHEMA
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(
        f"{folder}/shards"
    )

    written = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    # There is only one row per write task, so an unpartitioned window is safe.
    totals = written.groupBy("run").agg(F.sum("n_tokens").alias("n_tokens"))
    run_start = F.sum("n_tokens").over(Window.orderBy("run")) - F.col("n_tokens")
    totals.select("run", run_start.alias("run_start")).write.parquet(f"{folder}/runs")
    return TokenShards(spark, folder)


@dataclass(frozen=True)
class TokenShards:
    """Reader for ``write_token_shards`` output. Positions are 0-based corpus token offsets."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and binary ``token_ids``."""

        def decode(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "token_ids": Encoded(shard.matrix.decode(), shard.bounds).as_binary(),
            }

        return self._ask(
            decode, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for positions in ``[start, end)``."""

        def read_range(shard: _Shard) -> dict:
            bounds = np.clip(
                [start - shard.start, end - shard.start], 0, shard.matrix.length
            )
            positions = np.arange(*bounds)
            return {
                "position": shard.start + positions,
                "token_id": shard.matrix.access(positions),
            }

        # The run filter is pushed down to Parquet statistics, so other runs' planes are skipped.
        exprs = (
            f"coalesce(max(run) FILTER (WHERE run_start <= {pos:d}L), 0)"
            for pos in (start, end)
        )
        first_run, last_run = self._runs().selectExpr(*exprs).first()
        overlaps = f"start < {end}L AND start + n_tokens > {start}L"
        predicate = f"run BETWEEN {first_run} AND {last_run} AND {overlaps}"
        return self._ask(read_range, "position bigint, token_id bigint", predicate)

    def counts(self, token_ids: list[int]) -> DataFrame:
        """Return ``token_id`` and ``occurrences`` for each given id, without decoding any shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> dict:
            counts = np.fromiter(map(shard.matrix.count, unique_ids.tolist()), np.int64)
            return {"token_id": unique_ids, "occurrences": counts}

        shard_counts = self._ask(count_tokens, "token_id bigint, occurrences bigint")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``doc_id``, document ``offset`` and corpus ``position`` for each occurrence."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.bounds[doc_indices],
                "position": shard.start + positions,
            }

        return self._ask(
            find_occurrences, "doc_id bigint, offset bigint, position bigint"
        )

    def _runs(self) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(f"{self.folder}/runs")

    def _ask(
        self, query: Callable[[_Shard], dict], schema: str, where: str = "true"
    ) -> DataFrame:
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")
        # The runs table has one row per write task, so it is small enough to broadcast.
        joined = shards.join(F.broadcast(self._runs()), "run")
        joined = joined.withColumn("start", F.expr("run_start + run_offset")).filter(
            where
        )
        return map_batches(joined, partial(_query_shards, query), schema)


def _query_shards(query: Callable[[_Shard], dict], batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            planes = row["planes"].as_buffer()
            ranks = row["ranks"].as_buffer()
            matrix = WaveletMatrix.from_bytes(row["n_tokens"].as_py(), planes, ranks)
            bounds = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
            shard = _Shard(row["start"].as_py(), row["doc_ids"].values, bounds, matrix)
            yield pa.record_batch(query(shard))


def _build_shards(
    vocabulary: Vocabulary, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    buffer: list[_Document] = []
    tokens_written = tokens_seen = 0
    for document in _encode_documents(vocabulary, end_id, batches):
        buffer.append(document)
        tokens_seen += len(document.ids)
        if tokens_seen - tokens_written >= shard_tokens:
            yield _build_shard_row(buffer, tokens_written)
            buffer, tokens_written = [], tokens_seen
    if buffer:
        yield _build_shard_row(buffer, tokens_written)


def _encode_documents(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[_Document]:
    for batch in slice_text_batches(batches):
        run = batch["run"][0].as_py()
        encoded = vocabulary.encoder().encode(batch["text"], end_id)
        spans = pairwise(encoded.bounds.tolist())
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), spans, strict=True
        ):
            yield _Document(run, doc_id, encoded.ids[start:end])


def _build_shard_row(documents: list[_Document], run_offset: int) -> pa.RecordBatch:
    runs, doc_ids, token_ids = zip(*documents, strict=True)
    matrix = WaveletMatrix.build(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "run": pa.array(runs[:1], pa.int32()),
            "run_offset": [run_offset],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [list(map(len, token_ids))],
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
        }
    )
