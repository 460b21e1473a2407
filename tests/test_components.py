"""Tests for connected components, using a pure-Python union-find as the reference."""

import random
from collections import defaultdict

import pytest

from starloom.operators.components import connected_components
from starloom.sources.literals import create_literal_df

rng = random.Random(0)
GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (-(2**63), 2**63 - 1)],
    "long chain": [(n, n + 1) for n in range(3000)],
    "star beside a sparse graph": [(-1, -n) for n in range(2, 500)]
    + [(rng.randrange(900), rng.randrange(900)) for _ in range(500)],
}


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session that limits tasks to 100 edges per batch, forcing many iterations."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    return session


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_match_union_find(scattered, edges):
    expected_by_node = {}
    for src, dst in edges:
        if src != dst:
            smaller_set, larger_set = sorted(
                (expected_by_node.setdefault(n, {n}) for n in (src, dst)), key=len
            )
            larger_set |= smaller_set
            expected_by_node.update(dict.fromkeys(smaller_set, larger_set))

    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        create_literal_df(scattered, edges, {"x": "bigint", "y": "bigint"})
    )
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(expected_by_node)
    assert all(
        set(nodes) == expected_by_node[label]
        for label, nodes in nodes_by_component.items()
    )
