"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Based on Abbas et al., "SemDeDup", 2023, with three changes. Each vector is assigned to every cell
with a nearby boundary, with no cap, so pairs that straddle a boundary are also found. Centroids
that meet the similarity threshold share a cell, which keeps large near-duplicate groups together.
Oversized cells are split into blocks, and each block pair is processed independently.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import links
from starloom.llm.tasks import Batches, map_batches
from starloom.sources.scratch import materialize

# Centroids are broadcast, so cap their total number of values (64 MB).
_MAX_CENTROID_VALUES = 16 << 20
_MAX_CELLS = 1 << 18
# A task computes cosine similarities in tiles of roughly this size.
_TILE_ROWS = 1024
_TILE_CELLS = _TILE_ROWS**2
# Upper bound on the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-5

_IS_FINITE_NONZERO = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) "
    "AND exists(embedding, x -> x != 0)"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the near-duplicate search.

    Two vectors are linked if they share a cell and have a cosine similarity of at least
    ``threshold``. Each vector is assigned to the cells of its ``probes`` nearest centroids, and to
    every cell that may contain the midpoint of one of its links. For a vector that meets the
    threshold with a centroid, as in any dense cluster, all link directions are covered, so no link
    between two such vectors is missed. For other vectors, the margin is ``leeway`` standard
    deviations of a link in a random direction. An infinite ``leeway`` guarantees full recall but
    can cost more than an all-pairs comparison.

    If ``cells`` is unset, the cell count is chosen to balance assignment and comparison costs.
    Each task holds two blocks of roughly ``block_rows`` vectors.
    """

    threshold: float = 0.95
    probes: int = 4
    cells: int | None = None
    iterations: int = 3
    block_rows: int = 8192
    leeway: float = 2.0


class _Tile(NamedTuple):
    block: links.Block
    directions: np.ndarray
    cells: pa.ListArray


def find_near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Cosine similarity on ``embedding`` is computed in double precision, so pairs below the threshold
    are never linked. A pair above it is missed only if it shares no cell. ``component_id`` is the
    smallest id in the connected component, and the vector with that id is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get the
    same ``kept`` value. Rows with a null id are compared but never kept. Extra columns are ignored,
    and empty input returns no rows.
    """
    items = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS id",
        f"if({_IS_FINITE_NONZERO}, embedding, NULL) AS embedding",
    ).selectExpr(
        "*", "xxhash64(embedding) AS fingerprint", "xxhash64(1, embedding) AS checksum"
    )
    nodes = links.merge_exact_duplicates(
        items.filter("embedding IS NOT NULL"), "embedding"
    )

    centroids = fit_centroids(nodes, config)
    cells = _merge_similar_cells(centroids, config.threshold)
    index_bc = vectors.sparkSession.sparkContext.broadcast((centroids, cells))
    node_vectors = nodes.select("node", "copies", "embedding")
    schema = f"{node_vectors.schema.toDDL()}, cells array<bigint>"
    assigned = materialize(
        map_batches(node_vectors, partial(_assign_cells, index_bc, config), schema)
    )

    def compare_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        summaries = _compare_blocks(
            rows, key[0].as_py(), key[1] == key[2], config.threshold
        )
        return pa.Table.from_batches(links.to_summary_batches(summaries))

    block_pairs = _explode_block_pairs(assigned, config.block_rows).groupBy(
        "cell", "low", "high", "length"
    )
    summaries = block_pairs.applyInArrow(compare_pair, links.SUMMARY_SCHEMA)
    return links.with_components(items.drop("embedding"), nodes, summaries).selectExpr(
        "id AS vec_id",
        "n_links",
        "component_id",
        "coalesce(id = component_id, false) AS kept",
    )


def fit_centroids(vectors: DataFrame, config: SearchConfig) -> np.ndarray:
    """Fit spherical k-means and return unit centroids. All vectors must be finite and nonzero.

    Centroids use the most common embedding dimension. Other vectors are truncated or zero-padded
    to that dimension for cell assignment.
    """
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    if count == 0:
        return np.ones((1, 1), np.float32)
    num_cells = config.cells or math.ceil(config.probes * math.sqrt(count / 2))
    num_cells = max(min(num_cells, _MAX_CELLS, _MAX_CENTROID_VALUES // dim), 1)

    embeddings = vectors.select("embedding").filter(F.size("embedding") == dim)
    # Downsample first so that each task does not send a full set of seed candidates.
    bucket = F.pmod(F.xxhash64("embedding"), F.lit(count))
    seeds = (
        embeddings.filter(bucket < 2 * num_cells + 32)
        .orderBy(bucket, "embedding")
        .limit(num_cells)
    )
    centroids = _to_unit_vectors(seeds.toArrow()["embedding"], dim).astype(np.float32)

    def merge_sums(sums: pa.Table) -> pa.Table:
        total = _to_matrix(sums["total"], dim).sum(axis=0)
        return pa.table({"cell": sums["cell"][:1], "total": [total]})

    schema = "cell bigint, total array<double>"
    for _ in range(config.iterations):
        centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
        partial_sums = map_batches(
            embeddings, partial(_sum_by_cell, centroids_bc), schema
        )
        sums = partial_sums.groupBy("cell").applyInArrow(merge_sums, schema).toArrow()
        centroids_bc.destroy()
        centroids[sums["cell"].to_numpy()] = _to_unit_vectors(sums["total"], dim)
    return centroids


def _merge_similar_cells(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Return a cell id for each centroid, using greedy leader clustering.

    Each unassigned centroid in turn starts a cell with all unassigned centroids whose similarity
    to it is at least ``threshold``.
    """
    cells = np.full(len(centroids), -1)
    step = _TILE_CELLS // len(centroids)
    for start in range(0, len(centroids), step):
        is_similar = centroids[start : start + step] @ centroids.T >= threshold
        for leader, members in enumerate(is_similar, start):
            if cells[leader] < 0:
                cells[members & (cells < 0)] = cells[leader] = leader
    return cells


def _explode_block_pairs(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector once per (``low``, ``high``) block pair that includes its block."""
    exploded = assigned.withColumn("cell", F.explode("cells"))
    # Safe to broadcast: one row per cell, so at most _MAX_CELLS rows.
    sizes = exploded.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    paired = exploded.join(F.broadcast(sizes), "cell").selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return paired.selectExpr(
        *exploded.columns,
        "block <= other AS in_low",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "size(embedding) AS length",
    )


def _sum_by_cell(centroids_bc: Broadcast, batches: Batches) -> Batches:
    totals = np.zeros(centroids_bc.value.shape)
    for batch in batches:
        unit_vectors = _to_unit_vectors(batch["embedding"], totals.shape[1])
        np.add.at(
            totals,
            _find_nearest_centroids(unit_vectors, centroids_bc.value),
            unit_vectors,
        )
    if len(cells := np.flatnonzero(totals.any(axis=1))):
        yield pa.record_batch({"cell": cells, "total": list(totals[cells])})


def _assign_cells(
    index_bc: Broadcast, config: SearchConfig, batches: Batches
) -> Batches:
    centroids, cells = index_bc.value
    step = _TILE_CELLS // len(centroids)
    for batch in batches:
        for tile in (batch.slice(start, step) for start in range(0, len(batch), step)):
            unit_vectors = _to_unit_vectors(tile["embedding"], centroids.shape[1])
            rows, centroid_idx = np.nonzero(
                _compute_probe_mask(unit_vectors, centroids, config)
            )
            membership = np.zeros((len(tile), len(centroids)), bool)
            membership[rows, cells[centroid_idx]] = True
            yield tile.append_column(
                "cells", pa.array(list(map(np.flatnonzero, membership)))
            )


def _compute_probe_mask(
    unit_vectors: np.ndarray, centroids: np.ndarray, config: SearchConfig
) -> np.ndarray:
    """Return a vector-by-centroid mask of the cells that each vector is assigned to."""
    cosines = unit_vectors.astype(np.float32) @ centroids.T
    max_cosine = cosines.max(axis=1, keepdims=True)
    # Both endpoints of a link lie within half the link angle of the cell containing its midpoint.
    # The sine of the angle to a boundary is the cosine difference divided by the centroid distance.
    distances = np.sqrt(
        np.abs(2 - 2 * centroids[cosines.argmax(axis=1)] @ centroids.T)
        + _ROUNDING_TOLERANCE
    )
    max_margin = math.sqrt(max(1 - config.threshold, 0) / 2)
    scaled_margin = max_margin * min(config.leeway / math.sqrt(centroids.shape[1]), 1)
    margin = np.where(max_cosine >= config.threshold, max_margin, scaled_margin).astype(
        np.float32
    )
    mask = max_cosine - cosines <= margin * distances + _ROUNDING_TOLERANCE
    # A vector truncated to all zeros lies on every boundary and would otherwise probe every cell.
    mask &= unit_vectors.any(axis=1, keepdims=True)
    probes = min(config.probes, len(centroids))
    np.put_along_axis(
        mask, np.argpartition(cosines, -probes)[:, -probes:], True, axis=1
    )
    return mask


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    step = _TILE_CELLS // len(centroids)
    tiles = np.split(
        unit_vectors.astype(np.float32), range(step, len(unit_vectors), step)
    )
    return np.hstack([(tile @ centroids.T).argmax(axis=1) for tile in tiles])


def _compare_blocks(
    rows: pa.Table, cell: int, same_block: bool, threshold: float
) -> Iterator[np.ndarray]:
    low = _split_into_tiles(rows.filter(pc.field("in_low")))
    high = _split_into_tiles(rows.filter(~pc.field("in_low")))
    yield np.empty((3, 0), np.int64)
    for left, right in (
        combinations_with_replacement(low, 2) if same_block else product(low, high)
    ):
        linked = left.directions @ right.directions.T >= threshold
        if left is right:
            linked = np.triu(linked, 1)
        if not linked.any():
            continue
        # Deduplicate pairs that share several cells by counting them only in the lowest one.
        left_idx = np.flatnonzero(linked.any(axis=1))
        right_idx = np.flatnonzero(linked.any(axis=0))
        is_duplicate = _share_earlier_cell(
            cell, left.cells.take(left_idx), right.cells.take(right_idx)
        )
        if is_duplicate.any():
            linked[np.ix_(left_idx, right_idx)] &= ~is_duplicate
        if left is right:
            yield links.summarize_links_within(left.block, linked | linked.T)
        else:
            yield links.summarize_links_between(left.block, right.block, linked)


def _share_earlier_cell(
    cell: int, left: pa.ListArray, right: pa.ListArray
) -> np.ndarray:
    """Return a mask of the (left, right) list pairs that share a cell id lower than ``cell``."""
    common = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    earlier_cells = common[common < cell]
    has_overlap = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(earlier_cells), _TILE_ROWS):
        chunk = earlier_cells[start : start + _TILE_ROWS]
        has_overlap |= (
            _build_membership_matrix(left, chunk)
            @ _build_membership_matrix(right, chunk).T
            > 0
        )
    return has_overlap


def _build_membership_matrix(lists: pa.ListArray, cells: np.ndarray) -> np.ndarray:
    """Multi-hot encode each list over ``cells``, which must be sorted."""
    rows = pc.list_parent_indices(lists).to_numpy()
    values = lists.flatten().to_numpy()
    in_cells = np.isin(values, cells)
    matrix = np.zeros((len(lists), len(cells)), np.float32)
    matrix[rows[in_cells], np.searchsorted(cells, values[in_cells])] = 1
    return matrix


def _split_into_tiles(rows: pa.Table) -> list[_Tile]:
    return [
        _Tile(
            links.Block(tile["node"].to_numpy(), tile["copies"].to_numpy()),
            _to_unit_vectors(tile["embedding"], len(tile["embedding"][0])),
            tile["cells"].combine_chunks(),
        )
        for tile in (
            rows.slice(start, _TILE_ROWS) for start in range(0, len(rows), _TILE_ROWS)
        )
    ]


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert lists to a float64 matrix, truncating or zero-padding each row to ``dim``."""
    lists = pc.list_slice(lists, 0, dim)
    matrix = np.zeros((len(lists), dim))
    has_value = np.arange(dim) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(lists).to_numpy()
    return matrix


def _to_unit_vectors(lists: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = _to_matrix(lists, dim)
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
