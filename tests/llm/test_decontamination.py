"""Test benchmark matching against a dynamic programming reference. All items are synthetic."""

import random
import tracemalloc

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.decontamination import (
    PieceIndex,
    MatchTolerance,
    find_best_match_end,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.llm.support import (
    apply_random_edits,
    create_df,
    random_words,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which street, named Große Straße, crosses the old café's yard?"


def reference_edit_distance(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = previous[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, previous[row + 1] + 1, column[row] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(edit_percent=5, block_chars=300)]
)
def test_finds_exactly_the_items_within_edit_budget(spark, tolerance):
    rng = random.Random(2)
    items = [random_words(rng, rng.randrange(5, 45), vocabulary=12) for _ in range(10)]
    texts = [
        random_words(rng, rng.randrange(20), vocabulary=12)
        + apply_random_edits(rng, item, rng.randrange(len(item) // 3))
        + random_words(rng, rng.randrange(20), vocabulary=12)
        for item in items * 20
    ]
    expected = [
        (doc_id, item_id, distance, end)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for distance, end in [reference_edit_distance(item, text)]
        if distance <= tolerance.budget(len(item))
    ]
    docs = create_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    matches = with_benchmark_matches(docs, benchmark, tolerance)
    result = matches.selectExpr("doc_id", "inline(matches)")
    assert 0 < len(expected) < len(texts)
    assert (
        collect_sorted_rows(result, "doc_id", "item_id", "edits", "end_word")
        == expected
    )


def test_memory_is_bounded_when_all_items_share_a_prefix():
    rng = random.Random(3)
    instruction = "read the question below and then choose the best answer"
    items = [" ".join([instruction, *random_words(rng, 30)]) for _ in range(2000)]
    texts = [" ".join([instruction, *random_words(rng, 60)]) for _ in range(500)]
    index = PieceIndex(list(range(len(items))), items, MatchTolerance())
    tracemalloc.start()
    matches = index.match([*texts, f"so {items[7]}"])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches == [[]] * len(texts) + [[(7, 0, 1, 41)]]
    assert peak_bytes < 40 << 20


def test_tied_matches_resolve_to_first_occurrence():
    index = PieceIndex([1], ["la " * 40], MatchTolerance())
    assert index.match(["do re " + "la " * 20_000]) == [[(1, 0, 2, 42)]]


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(block_chars=30)]
)
def test_normalizes_text_and_handles_edge_case_rows(spark, tolerance):
    variant = "WHICH!! STREET — NAMED GROSSE STRASSE\nCROSSES THE OLD CAFÉ’S YARD"
    rows = [
        (1, f"so {variant}"),
        (2, None),
        (3, ""),
        (None, "yes"),
        (5, "问：北京是中国的首都吗"),
    ]
    rows += [
        (6, "x " * 1_500_000 + QUESTION),
        (7, QUESTION[:20]),
        (8, QUESTION[20:]),
        rows[0],
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "yes"),
        (None, "北京是中国的首都"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    matches = with_benchmark_matches(
        docs, with_conflicting_columns(benchmark), tolerance
    )
    assert collect_sorted_rows(matches.selectExpr("doc_id", "inline(matches)")) == [
        *[(1, 1, 0, 1, 12)] * 2,
        (5, None, 0, 1, 9),
        (6, 1, 0, 1_500_000, 1_500_011),
    ]
    clean_docs = drop_contaminated(docs, benchmark, tolerance)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id") == [
        (None,),
        (2,),
        (3,),
        (7,),
        (8,),
    ]


def test_single_block_avoids_shuffle_and_multiple_blocks_run_separately(cluster_like):
    docs = create_df(cluster_like, [*enumerate([QUESTION] * 50), (50, "clean")])
    benchmark = create_df(cluster_like, [(1, QUESTION)], ITEM_SCHEMA)
    assert "Exchange" not in get_physical_plan(drop_contaminated(docs, benchmark))
    clean_docs = drop_contaminated(docs, benchmark, MatchTolerance(block_chars=40))
    assert "Python" not in get_physical_plan(clean_docs)
    assert collect_sorted_rows(clean_docs) == [(50, "clean")]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            create_df(spark, [(1, QUESTION)]), create_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert drop_contaminated(
        create_df(spark, []), create_df(spark, [(1, QUESTION)], ITEM_SCHEMA)
    ).isEmpty()
