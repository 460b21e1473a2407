"""Tests for the SCD operators against reference models that apply one delta row at a time."""

from datetime import datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.times import BEGINNING_OF_TIME, END_OF_TIME
from starloom.operators import scd1, scd2
from starloom.operators.intervals import compute_interval_coverage
from starloom.operators.joins import IntervalBounds, join_point_in_time
from starloom.operators.scd import DimensionSpec, drop_unchanged
from starloom.schema.core import as_type1, as_type2
from starloom.schema.table import ID, TIME, Table
from starloom.sources.literals import create_literal_df
from tests.support.compare import collect_sorted_rows

NUM_LOADS = 4
TIMES = [datetime(2022, 3, day, 2, 30) for day in range(11, 16)]
MEMBERS = Table("members", {"pk": ID, "id": ID, "colour": "string"})
DELTA = {
    "id": ID,
    "load_no": "int",
    "colour": "string",
    "last_update": TIME,
    "deleted": TIME,
}
SPEC = DimensionSpec(
    natural_key="id",
    surrogate_key="pk",
    attributes=("colour",),
    look_up=lambda df: df.selectExpr("*", "NOT colour <=> '?' AS resolved"),
    tracked=("colour",),
)

changes = st.tuples(
    st.sampled_from(["red", "blue", None, "?"]),
    st.sampled_from(TIMES),
    st.sampled_from([None] * 8 + TIMES),
)
histories = st.lists(
    st.lists(st.one_of(changes, st.none()), min_size=NUM_LOADS, max_size=NUM_LOADS),
    min_size=80,
).map(
    lambda member_histories: [
        (key, load_no, *change)
        for key, history in enumerate(member_histories)
        for load_no, change in enumerate(history, start=1)
        if change
    ]
)
# Use a few examples with many dimension members each, since a Spark job costs far more than a row.
few_large_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)


def type2_model(deltas, skip_unchanged=False):
    versions = []
    for key, _, colour, updated_at, deleted_at in deltas:
        key_versions = [version for version in versions if version["id"] == key]
        active_version = next(
            (version for version in key_versions if version["active"]), None
        )
        is_unchanged = active_version and (
            active_version["colour"],
            active_version["to"],
        ) == (colour, END_OF_TIME)
        if skip_unchanged and is_unchanged and not deleted_at:
            continue
        if active_version:
            active_version.update(to=deleted_at or updated_at, active=False)
        if colour != "?" and not (key_versions and deleted_at):
            start = updated_at if key_versions else BEGINNING_OF_TIME
            end = deleted_at or END_OF_TIME
            new_version = {
                "id": key,
                "colour": colour,
                "no": len(key_versions) + 1,
                "from": start,
                "to": end,
            }
            versions.append(new_version | {"active": True})
    return {tuple(version.values()) for version in versions}


def type1_model(deltas):
    members = {}
    for key, load_no, colour, _, deleted_at in deltas:
        if deleted_at:
            members.pop(key, None)
        elif colour != "?":
            members[key] = (key, colour, members[key][2] if key in members else load_no)
    return set(members.values())


def merge_batches(spark, table, merge_fn, deltas, batches):
    """Merge each batch of loads in order and return the dimension rows after each batch."""
    snapshots, max_key = [[]], 0
    for load_numbers in batches:
        target_df = create_literal_df(spark, snapshots[-1], table.columns)
        delta_df = create_literal_df(
            spark, [row for row in deltas if row[1] in load_numbers], DELTA
        )
        rows = collect_sorted_rows(
            table.conform(merge_fn(target_df, delta_df, SPEC, max_key))
        )
        existing_keys, keys = {row[0] for row in snapshots[-1]}, [
            row[0] for row in rows
        ]
        assert len(set(keys)) == len(keys)
        assert all(key in existing_keys or key > max_key for key in keys)
        max_key = max([max_key, *keys])
        snapshots.append(rows)
    return snapshots[1:]


def drop_surrogate_keys(rows):
    return {row[1:] for row in rows}


@few_large_examples
@given(histories)
def test_scd2_versions_are_independent_of_batching(spark, deltas):
    for batches in ([[1], [2], [3], [4]], [[1], [2, 3, 4]], [[1, 2, 3, 4]]):
        snapshots = merge_batches(spark, as_type2(MEMBERS), scd2.merge, deltas, batches)
        assert drop_surrogate_keys(snapshots[-1]) == type2_model(deltas)
        version_identities = [{row[:5] for row in rows} for rows in snapshots]
        assert all(
            identities <= version_identities[-1] for identities in version_identities
        )


@few_large_examples
@given(histories)
def test_scd2_can_skip_unchanged_rows(spark, deltas):
    def merge_changed_rows(target_df, delta_df, spec, max_key):
        changed_df = drop_unchanged(scd2.get_open_versions(target_df), delta_df, spec)
        return scd2.merge(target_df, changed_df, spec, max_key)

    snapshots = merge_batches(
        spark, as_type2(MEMBERS), merge_changed_rows, deltas, [[1], [2], [3], [4]]
    )
    assert drop_surrogate_keys(snapshots[-1]) == type2_model(
        deltas, skip_unchanged=True
    )


@few_large_examples
@given(histories)
def test_scd1_merge_matches_replay(spark, deltas):
    table = as_type1(MEMBERS)
    snapshots = merge_batches(spark, table, scd1.merge, deltas, [[1], [2], [3], [4]])
    replayed_df = table.conform(
        scd1.replay_deltas(create_literal_df(spark, deltas, DELTA), SPEC)
    )
    assert (
        drop_surrogate_keys(snapshots[-1])
        == drop_surrogate_keys(collect_sorted_rows(replayed_df))
        == type1_model(deltas)
    )

    inserts = {
        (pk, key, inserted_load)
        for rows in snapshots
        for pk, key, _, inserted_load in rows
    }
    assert (
        len(inserts)
        == len({insert[0] for insert in inserts})
        == len({insert[1:] for insert in inserts})
    )


@few_large_examples
@given(histories)
def test_interval_coverage_matches_point_in_time_join_counts(spark, deltas):
    rows = type2_model(deltas)
    versions_df = create_literal_df(
        spark, rows, as_type2(MEMBERS).without("pk").columns
    )
    event_rows = [
        (key, event_time)
        for key in range(80)
        for event_time in [BEGINNING_OF_TIME, *TIMES]
    ]
    events_df = create_literal_df(spark, event_rows, {"id": ID, "at": TIME})
    coverage_df = join_point_in_time(
        events_df,
        compute_interval_coverage(versions_df, "id"),
        "id",
        "at",
        {"versions": "n"},
        bounds=IntervalBounds.HALF_OPEN,
    )
    joined_df = join_point_in_time(events_df, versions_df, "id", "at", {})
    matches = [
        (
            key,
            event_time,
            sum(row[0] == key and row[3] <= event_time <= row[4] for row in rows),
        )
        for key, event_time in event_rows
    ]
    expected = [match for match in matches if match[2]]
    assert (
        collect_sorted_rows(coverage_df)
        == collect_sorted_rows(joined_df.groupBy("id", "at").agg(F.count("*")))
        == expected
    )
