"""Tests for splitting a table into rows that may match a batch's keys and the remaining rows."""

import pytest

from starloom.operators.reach import BatchKeyRanges
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize(("broadcast_rows", "step"), [(10, 3), (0, 1)])
def test_split_on_dense_keys_is_exact_only_with_broadcast(
    spark, monkeypatch, broadcast_rows, step
):
    monkeypatch.setattr("starloom.operators.reach._SMALL_BATCH_ROWS", broadcast_rows)
    candidates_df, remaining_df = BatchKeyRanges.of(
        spark.range(0, 2000, 3), "id"
    ).split(spark.range(2000))
    assert collect_sorted_rows(candidates_df) == list(zip(range(0, 2000, step)))
    assert collect_sorted_rows(candidates_df.union(remaining_df)) == list(
        zip(range(2000))
    )
