"""Maintenance of the stored calendar's date range. Facts dated outside it are dropped."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import InvalidLoad
from starloom.functions.dates import DEFAULT_LOCALE
from starloom.operators.calendar import Calendar, with_calendar_attributes
from starloom.plans.constraints import refuse, find_unique_violations
from starloom.schema.core import DIM_DATE
from starloom.schema.source import PAYMENT, RENTAL
from starloom.sources.base import Source
from starloom.sources.warehouse import Draft, Release, Warehouse

_LOCALE_MARKER = f"{DIM_DATE.name}.locale"


def ensure_calendar(draft: Draft, calendar: Calendar) -> None:
    """Write the calendar if the warehouse does not already have one."""
    if not draft.has(DIM_DATE):
        draft.replace(DIM_DATE, calendar.rows(draft.spark))
        draft.marks[_LOCALE_MARKER] = calendar.locale


def add_days(warehouse: Warehouse, start_date: date, num_days: int) -> Release:
    """Append ``num_days`` consecutive dates to the calendar. The next load adds their facts.

    If any date already exists, rejects the whole range with a ``ConstraintViolation`` listing them.
    """
    draft = warehouse.draft()
    if not draft.has(DIM_DATE):
        raise InvalidLoad(f"{warehouse.root} has no calendar yet")
    locale = draft.marks.get(_LOCALE_MARKER, DEFAULT_LOCALE)
    new_dates = Calendar(start_date, start_date + timedelta(num_days - 1), locale).rows(
        draft.spark
    )
    refuse(
        [
            find_unique_violations(
                draft.read(DIM_DATE).union(DIM_DATE.conform(new_dates)), DIM_DATE
            )
        ]
    )
    draft.append(DIM_DATE, new_dates)
    return draft.publish()


def get_transaction_dates(source: Source) -> DataFrame:
    """Return every rental, return and payment date as ``date_actual`` (null if not yet returned)."""
    rental_timestamps = source.read(RENTAL).select(
        F.explode(F.array("rental_date", "return_date"))
    )
    timestamps = source.read(PAYMENT).select("payment_date").union(rental_timestamps)
    return timestamps.selectExpr("CAST(payment_date AS date) AS date_actual")


def build_covering_calendar(dates: DataFrame, locale: str = DEFAULT_LOCALE) -> Calendar:
    """Build the shortest calendar covering every ``date_actual``; empty if there are no dates."""
    start_date, end_date = dates.agg(F.min("date_actual"), F.max("date_actual")).first()
    return Calendar(start_date or date.max, end_date or date.min, locale)


def extend_calendar(draft: Draft, dates: DataFrame) -> DataFrame:
    """Extend the stored calendar to cover ``dates`` without gaps, and return the appended rows."""
    existing_dates = draft.read(DIM_DATE).select("date_actual")
    target_calendar = build_covering_calendar(
        existing_dates.union(dates), draft.marks.get(_LOCALE_MARKER, DEFAULT_LOCALE)
    )
    missing_dates = target_calendar.days(draft.spark).join(
        existing_dates, "date_actual", "left_anti"
    )
    appended = draft.append(
        DIM_DATE, with_calendar_attributes(missing_dates, target_calendar.locale)
    )
    refuse([find_unique_violations(draft.read(DIM_DATE), DIM_DATE)])
    return appended
