"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from starloom.llm.embeddings import (
    SearchConfig,
    fit_centroids,
    find_near_duplicate_vectors,
)
from tests.llm.support import (
    find_connected_components,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, directions: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=directions.shape)
    orthogonal = normalize_rows(
        noise - directions * (noise * directions).sum(axis=1, keepdims=True)
    )
    return cosine * directions + math.sqrt(1 - cosine**2) * orthogonal


def count_neighbors(matrix: np.ndarray) -> list[tuple[int, int]]:
    return list(
        enumerate(
            (
                (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95).sum(axis=1)
                - 1
            ).tolist()
        )
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    bases = normalize_rows(rng.normal(size=(4000, 64)))
    above = make_vectors_at_cosine(rng, bases[:2000], 0.950001)
    below = make_vectors_at_cosine(rng, bases[2000:], 0.949999)
    vectors = create_df(
        spark, enumerate(np.vstack([bases, above, below]).tolist()), VECTOR_SCHEMA
    )
    result = np.array(collect_sorted_rows(find_near_duplicate_vectors(vectors)))
    assert (result[4000:6000, 2] == np.arange(2000)).mean() >= 0.97
    assert result[:, 1].max() == 1
    assert result[6000:, 3].all()


@pytest.mark.parametrize("shape", ["tight", "loose", "flat"])
def test_finds_all_neighbors_in_large_cluster(spark, shape):
    rng = np.random.default_rng(3)
    center = normalize_rows(np.ones((1000, 64)))
    cluster = {
        "tight": make_vectors_at_cosine(rng, center, 0.995),
        "loose": make_vectors_at_cosine(rng, center, 0.97),
        "flat": center + rng.normal(size=(1000, 2)) @ rng.normal(size=(2, 64)) / 25,
    }[shape]
    matrix = np.vstack([cluster, rng.normal(size=(2000, 64))])
    result = find_near_duplicate_vectors(
        create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    )
    assert collect_sorted_rows(result, "vec_id", "n_links") == count_neighbors(matrix)


def test_infinite_leeway_gives_full_recall(spark):
    rng = np.random.default_rng(4)
    bases = normalize_rows(rng.normal(size=(1000, 64)))
    matrix = np.vstack([bases, make_vectors_at_cosine(rng, bases, 0.950001)])
    vectors = create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    result = find_near_duplicate_vectors(
        vectors, SearchConfig(probes=1, leeway=math.inf)
    )
    assert collect_sorted_rows(result, "vec_id", "n_links") == count_neighbors(matrix)


def test_skewed_cell_is_split_into_blocks_without_double_counting_pairs(cluster_like):
    rng = np.random.default_rng(2)
    dense_cluster = make_vectors_at_cosine(
        rng, normalize_rows(np.ones((2400, 8))), 0.96
    )
    matrix = np.vstack(
        [dense_cluster, np.tile(dense_cluster[0], (50, 1)), rng.normal(size=(300, 8))]
    )
    edges = zip(
        *np.nonzero(
            np.triu(normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95, 1)
        ),
        strict=True
    )
    expected = find_connected_components(range(len(matrix)), edges)

    # With three probes among five cells, any two vectors share a cell.
    config = SearchConfig(cells=5, probes=3, iterations=1, block_rows=1500)
    vectors = create_df(cluster_like, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors, config)) == [
        (i, degree, component_id, i == component_id)
        for i, (component_id, degree) in expected.items()
    ]


def test_invalid_vectors_match_nothing_and_scaled_copies_match_each_other(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    duplicates = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    rows_3d = [(30, [3.0, 4.0, 0.0]), (31, [0.0, 0.0, 1.0]), (32, [0.0, 0.0, 2.0])]
    vectors = with_conflicting_columns(
        create_df(
            spark, [*enumerate(invalid * 2), *duplicates, *rows_3d], VECTOR_SCHEMA
        )
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(vectors)) == [
        (None, 3, 20, False),
        *((i, 0, i, True) for i in range(14)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (30, 0, 30, True),
        (31, 1, 31, True),
        (32, 1, 31, False),
    ]


def test_centroid_is_mean_direction_of_cell(spark):
    vectors = create_df(spark, [(1, [10.0, 0.0]), (2, [0.0, 0.1])], VECTOR_SCHEMA)
    assert np.allclose(
        fit_centroids(vectors, SearchConfig(cells=1, iterations=1)), math.sqrt(0.5)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)).isEmpty()
