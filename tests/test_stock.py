"""Tests for the stock report over more months than fit in a single bitmask."""

import random
from datetime import date, datetime

from starloom.reports.stock import count_stock_by_rating
from starloom.sources.literals import create_literal_df
from tests.support.compare import collect_sorted_rows

VERSION_COLUMNS = {
    "inventory_id": "bigint",
    "film_id": "bigint",
    "rating": "string",
    "effective_date_from": "timestamp_ntz",
    "effective_date_to": "timestamp_ntz",
}


def test_counts_stock_for_all_192_calendar_months(spark):
    rng = random.Random(0)
    timestamps = [
        datetime(2005 + n // 24, n // 2 % 12 + 1, 1 + n % 2) for n in range(480)
    ]
    versions = [
        (n % 25, n % 7, "G", *sorted(rng.sample(timestamps, 2))) for n in range(60)
    ]
    expected = [
        (
            month_start.date(),
            "G",
            len({row[0] for row in valid_rows}),
            len({row[1] for row in valid_rows}),
        )
        for month_start in timestamps[48:432:2]
        if (valid_rows := [row for row in versions if row[3] <= month_start <= row[4]])
    ]
    report_df = count_stock_by_rating(
        create_literal_df(spark, versions, VERSION_COLUMNS), date(2007, 1, 1), 192
    )
    assert len(expected) == 192
    assert collect_sorted_rows(report_df) == expected
