"""Tests for multi-partition row numbering, ranking and running maxima against plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators import keys, ordering
from starloom.operators.skew import HOT_ROWS_SETTING
from starloom.queries.edits import inventory_changed_since, inventory_sorted_export
from starloom.sources.literals import create_literal_df
from tests.support.compare import collect_sorted_rows

EXTREMES = [-(2**63), -1, 0, 2**63 - 1]
VALUES = [*EXTREMES, *random.Random(0).choices(range(300), k=600), *[7] * 300]


@pytest.fixture(scope="module")
def split(spark):
    """Return a session with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set(HOT_ROWS_SETTING, "100")
    return session


def create_values_df(session, values):
    return create_literal_df(session, zip(values), {"value": "bigint"})


def test_sequential_keys_follow_sort_order_and_start_after_offset(split):
    keyed_df = keys.with_sequential_keys(
        create_values_df(split, VALUES), "key", ["value"], after=2**40
    )
    assert collect_sorted_rows(keyed_df, "key", "value") == list(
        enumerate(sorted(VALUES), start=2**40 + 1)
    )


def test_number_rows_handles_empty_input(split):
    assert ordering.number_rows(create_values_df(split, []), ["value"], "key").isEmpty()


def test_salted_sort_spreads_equal_values_across_partitions(split):
    constant_df = split.range(0, 24_000, numPartitions=24).select(
        (F.col("id") < 0).alias("value")
    )
    partition_ids_df = ordering.sort_with_salt(constant_df, ["value"]).select(
        F.spark_partition_id()
    )
    assert len(set(partition_ids_df.collect())) >= 8


def test_deterministic_keys_are_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        df = spark.range(0, 100_000, numPartitions=num_partitions)
        keyed_df = keys.with_deterministic_keys(df, "key", ["id"], after=50)
        return keyed_df.orderBy("id").toArrow()["key"].to_pylist()

    generated_keys = generate_keys(1)
    assert generated_keys == generate_keys(7)
    assert len(set(generated_keys)) == len(generated_keys)
    assert 50 < min(generated_keys) and max(generated_keys) < 1_000_000


@pytest.mark.parametrize("descending", [False, True])
def test_ties_share_rank_and_nulls_sort_as_largest(split, descending):
    values = [*VALUES, None, None]
    sorted_values = sorted(
        values, key=lambda v: (v is None, v or 0), reverse=descending
    )
    ranked_df = ordering.rank_rows(
        create_values_df(split, values), "value", "rank", descending
    )
    assert collect_sorted_rows(ranked_df, "rank", "value") == [
        (sorted_values.index(v) + 1, v) for v in sorted_values
    ]


@pytest.mark.parametrize("hot_keys", [[], [5], [0, 5, 6]])
def test_preceding_max_propagates_across_range_partitions(split, hot_keys):
    rng = random.Random(1)
    row_keys = [*rng.choices(range(40), k=400), *hot_keys * 400]
    rows = [
        (key, step, rng.choice([None, step + rng.randrange(-900, 900)]))
        for step, key in enumerate(row_keys)
    ]
    expected, max_by_key = [], {}
    for key, step, value in rows:
        expected.append((step, max_by_key.get(key)))
        if value is not None:
            max_by_key[key] = max(value, max_by_key.get(key, value))

    df = create_literal_df(
        split, rows, {"key": "bigint", "step": "int", "value": "int"}
    )
    result_df = ordering.with_preceding_max(df, "key", ["step"], "value", "before")
    assert collect_sorted_rows(result_df, "step", "before") == expected


def test_export_is_sorted_by_id_across_files(split, small_dir):
    files = sorted(inventory_sorted_export(split, small_dir).inputFiles())
    ids = [
        row.inventory_id for file in files for row in split.read.parquet(file).collect()
    ]
    assert len(files) > 1
    assert ids == sorted(ids)


def test_recent_changes_are_sorted_by_last_update_descending(split, small_dir):
    timestamps = [
        row.last_update for row in inventory_changed_since(split, small_dir).collect()
    ]
    assert timestamps and timestamps == sorted(timestamps, reverse=True)
