"""Cluster near duplicates from block-wise comparisons without materializing pairs.

Exact duplicates are first merged into a single *node*. Comparing two blocks of nodes then yields
one summary row per linked node, regardless of how many links it has in that comparison.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.skew import HotKeys, salted_join
from starloom.sources.scratch import materialize

# ``links`` sums the item counts of adjacent nodes. ``root`` is a node in the same component.
SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"


class Block(NamedTuple):
    """A block of node ids and the number of identical items each node represents."""

    nodes: np.ndarray
    copies: np.ndarray


def summarize_links_within(block: Block, adjacency: np.ndarray) -> np.ndarray:
    """Build summary columns from the symmetric adjacency matrix of a single block."""
    diagonal = np.eye(len(adjacency), dtype=bool)
    adjacency = adjacency & ~diagonal
    # Add self-loops so that a node's row and column end up in the same component.
    roots, _ = _find_component_roots(adjacency | (diagonal & adjacency.any(axis=0)))
    return _build_summary(block, adjacency @ block.copies, block.nodes[roots])


def summarize_links_between(
    left: Block, right: Block, adjacency: np.ndarray
) -> np.ndarray:
    """Build summary columns from the adjacency matrix between two disjoint blocks."""
    left_roots, right_roots = _find_component_roots(adjacency)
    left_summary = _build_summary(
        left, adjacency @ right.copies, left.nodes[left_roots]
    )
    return np.hstack(
        [
            left_summary,
            _build_summary(right, left.copies @ adjacency, left.nodes[right_roots]),
        ]
    )


def to_summary_batches(summaries: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Convert summaries to Arrow record batches matching ``SUMMARY_SCHEMA``."""
    for chunk in batched(summaries, 256):
        yield pa.record_batch(list(np.hstack(chunk)), names=["node", "links", "root"])


def merge_exact_duplicates(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate on the content key (``fingerprint``, ``checksum``) and materialize the result.

    Each row has a ``node`` id, the number of ``copies``, their minimum id as ``first_id``, and the
    ``extra_columns`` of an arbitrary copy.
    """
    deduplicated = items.groupBy("fingerprint", "checksum").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(column).alias(column) for column in extra_columns),
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def with_components(
    items: DataFrame, nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id``. Items without a node form singleton components."""
    summaries = materialize(summaries)
    node_components = (
        nodes.join(
            summaries.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(summaries.select("node", "root")), "node", "left")
        .selectExpr(
            "fingerprint",
            "checksum AS node_checksum",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    linked_nodes = materialize(node_components.filter("n_links > 0"))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = salted_join(linked_nodes, component_ids, "component")
    joined = HotKeys.find(items, "fingerprint").join(
        items, clusters, "fingerprint", "left", F.expr("checksum = node_checksum")
    )
    return joined.selectExpr(
        *items.columns,
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
    )


def _build_summary(
    block: Block, link_counts: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    return np.stack([block.nodes, link_counts, roots])[:, link_counts > 0]


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the lowest row index reachable from each linked row and column, using BFS."""
    row_roots, column_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        row_frontier = [root] if row_roots[root] < 0 else []
        while len(row_frontier):
            row_roots[row_frontier] = root
            column_frontier = adjacency[row_frontier].any(axis=0) & (column_roots < 0)
            column_roots[column_frontier] = root
            row_frontier = np.flatnonzero(
                adjacency[:, column_frontier].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots
