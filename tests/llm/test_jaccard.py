"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.jaccard import drop_near_duplicates, near_duplicates
from starloom.llm.joins import BROADCAST_ROWS_SETTING
from starloom.llm.token_groups import Group, Member, Similarity, form_groups
from tests.llm.support import (
    find_connected_components,
    apply_random_edits,
    create_df,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def shingles(text: str | None, length: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length, 0) + 1) if words else []
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_clusters(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    sets = [shingles(text, similarity.words) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    return [
        (i, len(sets[i]), *node_info)
        for i, node_info in find_connected_components(range(len(sets)), edges).items()
    ]


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate exact and near duplicates, edit chains, shared passages, repetitive texts and edge cases."""
    rng = random.Random(seed)
    passage, texts = random_words(rng, 60), []
    for _ in range(25):
        words = random_words(rng, rng.choice([2, 6, 15, 40, 120, 400]))
        texts += [
            apply_random_edits(rng, words, rng.randrange(len(words) // 25 + 2))
            for _ in range(5)
        ]
    chain = random_words(rng, 150)
    texts += [chain := apply_random_edits(rng, chain, 1) for _ in range(60)]
    texts += [passage + random_words(rng, rng.randrange(30)) for _ in range(40)]
    texts += [random_words(rng, rng.randrange(1, 90), vocabulary=2) for _ in range(40)]
    joined = [" ".join(words) for words in texts]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\r\n",
        "É a",
        "é a",
        "a b",
        "a b",
        "a\x00",
    ]
    return rng.sample(joined + edge_cases, len(joined) + len(edge_cases))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(1, 50)])
def test_near_duplicates_match_brute_force(spark, similarity):
    texts = make_near_duplicate_corpus(seed=similarity.words)
    docs = with_conflicting_columns(create_df(spark, enumerate(texts)))
    assert collect_sorted_rows(
        near_duplicates(docs, similarity)
    ) == brute_force_clusters(texts, similarity)


def test_shuffle_and_salted_joins_handle_skew_and_long_texts(cluster_like):
    rng = random.Random(5)
    hot_doc = random_words(rng, 70)
    long_doc = random_words(rng, 400_000, vocabulary=7)
    texts = make_near_duplicate_corpus(seed=5) + [
        " ".join(apply_random_edits(rng, hot_doc, 1)) for _ in range(1100)
    ]
    texts += ["the very same text again"] * 300 + [
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    cluster_like.conf.set(BROADCAST_ROWS_SETTING, "0")
    try:
        result = near_duplicates(create_df(cluster_like, enumerate(texts)))
    finally:
        cluster_like.conf.unset(BROADCAST_ROWS_SETTING)
    assert collect_sorted_rows(result) == brute_force_clusters(texts, Similarity(5, 80))


def test_deduplication_handles_ties_duplicate_rows_and_null_ids(spark):
    text = "a b c d e f g h i j"
    rows = [
        (1, text),
        (1, text),
        (2, text[:-2]),
        (3, text[4:]),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    deduplicated = drop_near_duplicates(docs, Similarity(words=1, percent=90))
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_df(spark, [])).isEmpty()


@given(
    st.lists(st.none() | st.text("aB \n\x0b\x1cé", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_token_sets_preserve_shingle_counts_and_overlap(texts, shingle_size):
    token_sets = list(Similarity(shingle_size).sets_of(pa.array(texts, pa.string())))
    expected = [shingles(text, shingle_size) for text in texts]
    assert [len(tokens) for tokens in token_sets] == [
        len(shingle_set) for shingle_set in expected
    ]
    assert len(np.intersect1d(token_sets[0], token_sets[-1])) == len(
        expected[0] & expected[-1]
    )


def test_group_size_is_capped_for_many_similar_sets():
    members = (
        Member(node, 1, np.append(np.arange(50), 100 + node)) for node in range(2000)
    )
    assert [len(group.holds) for group in form_groups(members)] == [512, 512, 512, 464]


def test_groups_non_adjacent_similar_sets():
    unique_tokens = (
        np.arange(3 if node % 2 else 300) + 1000 * node + 100 for node in range(200)
    )
    members = (
        Member(node, 1, np.append(np.arange(50), tokens))
        for node, tokens in enumerate(unique_tokens)
    )
    assert sorted(len(group.holds) for group in form_groups(members)) == [1] * 100 + [
        100
    ]


def test_group_probes_skip_most_common_tokens_and_duplicate_columns():
    group = Group.of([Member(0, 1, np.arange(100))])
    similarity = Similarity(percent=80)
    shared = np.arange(82)
    assert group.probes(shared, shared, similarity).tolist() == [0, 1, 2]
    assert group.probes(shared, shared // 2, similarity).tolist() == [0, 2]
    assert group.probes(shared[:79], shared[:79], similarity).tolist() == []
