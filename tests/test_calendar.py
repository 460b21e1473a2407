"""Tests for the date dimension, using Python's date arithmetic as the reference."""

import calendar
from datetime import date, datetime, timedelta, timezone

import pytest

from starloom.functions.dates import date_of_key
from starloom.functions.times import (
    END_OF_TIME,
    Period,
    instant,
    format_timestamp,
    split_into_periods,
)
from starloom.operators.calendar import Calendar
from starloom.plans.calendar import ensure_calendar, extend_calendar
from starloom.schema.core import DIM_DATE
from starloom.sources.literals import create_literal_df
from tests.support.compare import collect_sorted_rows


def month_end(year, month):
    return date(year, month, calendar.monthrange(year, month)[1])


def expected_english_row(day):
    week_year, week, weekday = day.isocalendar()
    quarter = (day.month + 2) // 3
    quarter_start = date(day.year, quarter * 3 - 2, 1)
    suffix = (
        "th"
        if 11 <= day.day <= 13
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    return {
        "date_dim_pk": int(f"{day:%Y%m%d}"),
        "date_actual": day,
        "epoch": calendar.timegm(day.timetuple()),
        "day_suffix": f"{day.day}{suffix}",
        "day_name": f"{day:%A}",
        "day_of_week": weekday,
        "day_of_month": day.day,
        "day_of_quarter": (day - quarter_start).days + 1,
        "day_of_year": day.timetuple().tm_yday,
        "week_of_month": (day.day - 1) // 7 + 1,
        "week_of_year": week,
        "week_of_year_iso": f"{week_year}-W{week:02}-{weekday}",
        "month_actual": day.month,
        "month_name": f"{day:%B}",
        "month_name_abbreviated": f"{day:%b}",
        "quarter_actual": quarter,
        "quarter_name": ["First", "Second", "Third", "Fourth"][quarter - 1],
        "year_actual": day.year,
        "first_day_of_week": date.fromisocalendar(week_year, week, 1),
        "last_day_of_week": date.fromisocalendar(week_year, week, 7),
        "first_day_of_month": day.replace(day=1),
        "last_day_of_month": month_end(day.year, day.month),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": month_end(day.year, quarter * 3),
        "first_day_of_year": date(day.year, 1, 1),
        "last_day_of_year": date(day.year, 12, 31),
        "mmyyyy": f"{day:%m%Y}",
        "mmddyyyy": f"{day:%m%d%Y}",
        "weekend_indr": weekday > 5,
    }


# Samoa skipped 30 December 2011 altogether.
@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_calendar_attributes_match_python_datetime(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    calendar_df = Calendar(locale="en").rows(session)
    assert dict(calendar_df.dtypes) == DIM_DATE.columns
    days = [date(2007, 1, 1) + timedelta(days=n) for n in range(5843)]
    assert calendar_df.orderBy("date_actual").toArrow().to_pylist() == [
        expected_english_row(day) for day in days
    ]
    assert calendar_df.filter(
        date_of_key("date_dim_pk") != calendar_df.date_actual
    ).isEmpty()


def test_default_locale_uses_russian_only_for_day_and_month_names(spark):
    calendar_df = Calendar(date(2022, 9, 1), date(2022, 9, 1)).rows(spark)
    columns = (
        "day_name",
        "month_name",
        "month_name_abbreviated",
        "day_suffix",
        "quarter_name",
    )
    assert collect_sorted_rows(calendar_df, *columns) == [
        ("Четверг", "Сентября", "Sep", "1st", "Third")
    ]


def test_reversed_date_range_is_empty(spark):
    assert Calendar(date(2022, 9, 5), date(2022, 9, 1)).rows(spark).isEmpty()


def test_rejects_unknown_locale(spark):
    with pytest.raises(ValueError, match="unknown locale"):
        Calendar(locale="xx").rows(spark)


def test_extend_calendar_fills_both_ends_and_is_idempotent(spark, warehouse):
    draft = warehouse.draft()
    ensure_calendar(draft, Calendar(date(2020, 2, 28), date(2020, 2, 29), "en"))
    required_dates = [(date(2020, 2, 26),), (date(2020, 3, 2),), (None,)]
    dates_df = create_literal_df(spark, required_dates, {"date_actual": "date"})
    added_keys = collect_sorted_rows(extend_calendar(draft, dates_df), "date_dim_pk")
    assert added_keys == [(20200226,), (20200227,), (20200301,), (20200302,)]
    assert extend_calendar(draft, dates_df).isEmpty()
    expected_df = DIM_DATE.conform(
        Calendar(date(2020, 2, 26), date(2020, 3, 2), "en").rows(spark)
    )
    assert collect_sorted_rows(draft.read(DIM_DATE)) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "time",
    [datetime(2022, 3, 13, 2, 30), datetime(1900, 1, 1, 0, 0, 0, 50), END_OF_TIME],
)
def test_timestamps_preserve_wall_clock_time_and_microseconds(spark, time):
    row = (
        spark.range(1)
        .select(instant(time).alias("at"))
        .select("at", format_timestamp("at"))
        .first()
    )
    assert tuple(row) == (time, time.isoformat(" ", "microseconds"))


def test_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        instant(datetime(2022, 1, 1, tzinfo=timezone(timedelta(hours=3))))


def test_periods_are_sorted_contiguous_and_open_ended():
    first_cutoff = datetime(2022, 1, 1)
    second_cutoff = datetime(2022, 8, 1)
    expected = [
        Period(None, first_cutoff),
        Period(first_cutoff, second_cutoff),
        Period(second_cutoff, None),
    ]
    assert split_into_periods(second_cutoff, first_cutoff) == expected
