"""Connected components by iterative randomized contraction.

In each iteration, every task finds the components of its local edges and proposes a random
representative for each node. Each node selects one of its candidates, and edge endpoints are
replaced by their representatives. The graph shrinks by a constant factor per iteration regardless
of its shape, so even a chain converges in O(log n) iterations. Based on Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

import random
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import HotKeys
from starloom.sources.scratch import materialize

# Maximum number of Arrow batches a task holds in memory (a million edges by default).
_MAX_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as two bigint endpoint columns.

    Returns ``node`` and ``component`` for each node that has an edge to another node. A
    component's label is one of its own nodes.
    """
    remaining_edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    labels = remaining_edges.toDF("node", "component").limit(0)
    contractions: list[tuple[DataFrame, int]] = []
    while edge_count := remaining_edges.count():
        representatives = materialize(
            _choose_representatives(remaining_edges, seed=len(contractions))
        )
        contractions.append((representatives, 2 * edge_count))
        hot_nodes = HotKeys.find(remaining_edges, "a", "b", size=edge_count)
        for endpoint in ("a", "b"):
            joined = hot_nodes.join(
                remaining_edges,
                representatives.withColumnRenamed("node", endpoint),
                endpoint,
            )
            remaining_edges = joined.drop(endpoint).withColumnRenamed(
                "representative", endpoint
            )
        remaining_edges = materialize(_normalize_edges(remaining_edges))

    # Propagate labels in reverse order so that each large early mapping is joined only once.
    for representatives, max_nodes in reversed(contractions):
        parent_labels = labels.toDF("representative", "component")
        hot_representatives = HotKeys.find(
            representatives, "representative", size=max_nodes
        )
        labels = hot_representatives.join(
            representatives, parent_labels, "representative", "left"
        ).select("node", F.coalesce("component", "representative").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # Multiplying by an odd number permutes the 64-bit integers without collisions.
    multiplier = np.uint64(random.Random(seed).getrandbits(64) | 1)

    def propose_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_BATCHES_PER_CHUNK):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            hashes = endpoints.view(np.uint64) * multiplier
            _, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            edge_index = inverse.reshape(2, -1)
            parent = np.arange(len(first_indices))
            # Union-find: link each edge's larger root to its smaller root, then compress paths.
            while ((roots := parent[edge_index])[0] != roots[1]).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch({"node": nodes, "offer": nodes[parent]})

    candidates = edges.mapInArrow(propose_representatives, "node bigint, offer bigint")
    representative = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return candidates.groupBy("node").agg(representative.alias("representative"))
