"""Tests for numbering a source table's snapshots and extracting their deltas."""

from datetime import datetime, timedelta

import pytest

from starloom.operators.states import TableSnapshots
from starloom.schema.table import TIME
from starloom.sources.literals import create_literal_df
from tests.support.compare import collect_sorted_rows

COLUMNS = {"day": "int", "last_update": TIME, "deleted": TIME, "snapshot_ts": TIME}


@pytest.mark.parametrize("days", [1, 33, 365])
def test_daily_deltas_use_previous_snapshot_time_as_watermark(spark, days):
    snapshot_times = {
        day: datetime(2022, 1, 1, 2, 30) + timedelta(day) for day in range(1, days + 1)
    }
    # On odd days the row was updated since the previous snapshot; on even days, before it.
    rows = [
        (day, ts - timedelta(2 - day % 2), None, ts)
        for day, ts in snapshot_times.items()
    ]
    snapshots = TableSnapshots.of(create_literal_df(spark, rows[::-1], COLUMNS))
    assert collect_sorted_rows(snapshots.rows(), "day", "load_no") == [
        (day, day) for day in snapshot_times
    ]
    assert collect_sorted_rows(snapshots.deltas(), "day") == [
        (day,) for day in snapshot_times if day % 2
    ]
