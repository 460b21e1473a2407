"""The fact tables: payments and rentals with foreign keys to the dimensions.

All lookups are inner joins, so an event with no matching rental, dimension row or calendar date
produces no fact. ``audits.facts`` accounts for those events.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.money import sum_money
from starloom.operators.calendar import Calendar
from starloom.operators.joins import (
    IntervalBounds,
    join_current,
    join_date_key,
    join_point_in_time,
)
from starloom.operators.reach import BatchKeyRanges
from starloom.operators.skew import HotKeys
from starloom.plans.lookups import with_film, with_workplace
from starloom.plans.trade import Transactions
from starloom.schema import core
from starloom.schema.source import INVENTORY, STAFF
from starloom.schema.table import Table
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.warehouse import Draft, Release

# Placeholders for a payment's unresolved film or city, and for its unresolved date.
UNKNOWN_MEMBER = "Unknown"
UNKNOWN_DATE_KEY = -1

# Warehouse metadata key for the interval bounds used to join facts to dimension versions.
BOUNDS_MARKER = "bounds"


@dataclass(frozen=True)
class StarSchema:
    """The date, inventory and staff dimensions, and the logic for joining events to them.

    With ``bounds``, inventory and staff are Type 2 and each event joins to the versions valid at
    its event time. Otherwise, each natural key has a single row that all its events join to.
    """

    calendar: DataFrame
    copies: DataFrame
    employees: DataFrame
    bounds: IntervalBounds | None

    @classmethod
    def of(cls, release: Release) -> StarSchema:
        """Read the stored dimensions, using the warehouse's interval bounds if they are Type 2."""
        bounds = get_stored_bounds(release)
        calendar_df, inventory_df, staff_df = map(
            release.read, (core.DIM_DATE, core.DIM_INVENTORY, core.DIM_STAFF)
        )
        return cls(
            calendar_df,
            inventory_df,
            staff_df,
            bounds if core.is_type2(inventory_df) else None,
        )

    def narrowed(self, payments_df: DataFrame, rentals_df: DataFrame) -> StarSchema:
        """Filter the dimensions to a batch's keys, to avoid a full shuffle for a few rows."""
        staff_ids_df = payments_df.select("staff_id").union(
            rentals_df.select("staff_id")
        )
        jobs = [
            partial(BatchKeyRanges.of, rentals_df, "inventory_id"),
            partial(BatchKeyRanges.of, staff_ids_df, "staff_id"),
        ]
        inventory_ranges, staff_ranges = run_together(rentals_df.sparkSession, jobs)
        return StarSchema(
            self.calendar,
            inventory_ranges.narrow(self.copies),
            staff_ranges.narrow(self.employees),
            self.bounds,
        )

    def by_rental(self, trade: Transactions) -> StarSchema:
        """Return a star schema with inventory keys and validity intervals keyed by rental."""
        interval_columns = (
            [] if self.bounds is None else ["effective_date_from", "effective_date_to"]
        )
        versions_df = self.copies.select(
            "inventory_id", "inventory_pk", *interval_columns
        )
        rentals_df = trade.rentals.select("rental_id", "inventory_id")
        inventory_df = trade.hot.join(rentals_df, versions_df, "inventory_id").drop(
            "inventory_id"
        )
        return replace(self, copies=inventory_df)

    @property
    def is_by_rental(self) -> bool:
        """Whether the inventory join key is ``rental_id`` instead of ``inventory_id``."""
        return "rental_id" in self.copies.columns

    def with_copy_key(
        self, events_df: DataFrame, time_column: str, hot_keys: HotKeys
    ) -> DataFrame:
        """Add ``inventory_fk`` to each event by joining to the inventory dimension."""
        join_key = "rental_id" if self.is_by_rental else "inventory_id"
        return self._join(
            events_df,
            self.copies,
            join_key,
            time_column,
            {"inventory_pk": "inventory_fk"},
            hot_keys,
        )

    def with_employee_key(
        self, events_df: DataFrame, time_column: str, hot_keys: HotKeys
    ) -> DataFrame:
        """Add ``staff_fk`` to each event by joining to the staff dimension on ``staff_id``."""
        return self._join(
            events_df,
            self.employees,
            "staff_id",
            time_column,
            {"staff_pk": "staff_fk"},
            hot_keys,
        )

    def resolve(self, facts_df: DataFrame) -> DataFrame:
        """Resolve stored facts' foreign keys to natural keys, film IDs and any version numbers."""
        inventory_columns = ["inventory_pk AS inventory_fk", "inventory_id", "film_id"]
        staff_columns = ["staff_pk AS staff_fk", "staff_id"]
        if self.bounds is not None:
            inventory_columns.append("version_no AS inventory_version")
            staff_columns.append("version_no AS staff_version")
        hot_keys = HotKeys.find(facts_df, "inventory_fk", "staff_fk")
        joined_df = hot_keys.join(
            facts_df, self.copies.selectExpr(*inventory_columns), "inventory_fk"
        )
        return hot_keys.join(
            joined_df, self.employees.selectExpr(*staff_columns), "staff_fk"
        )

    def _join(
        self,
        events_df: DataFrame,
        dim_df: DataFrame,
        join_key: str,
        time_column: str,
        column_aliases: dict[str, str],
        hot_keys: HotKeys,
    ) -> DataFrame:
        if self.bounds is None:
            return join_current(
                events_df, dim_df, join_key, column_aliases, hot=hot_keys
            )
        return join_point_in_time(
            events_df,
            dim_df,
            join_key,
            time_column,
            column_aliases,
            bounds=self.bounds,
            hot=hot_keys,
        )


def get_stored_bounds(release: Release) -> IntervalBounds:
    """Return the interval bounds that the warehouse was built with."""
    return IntervalBounds(release.marks.get(BOUNDS_MARKER, IntervalBounds.CLOSED))


def payment_facts(trade: Transactions, star: StarSchema) -> DataFrame:
    """Build payment facts with date, staff and inventory keys as of the payment time.

    The staff member comes from the payment itself, and the inventory item from its rental.
    """
    facts_df = join_date_key(
        trade.payments, star.calendar, "payment_date", "payment_date_fk"
    )
    facts_df = star.with_employee_key(facts_df, "payment_date", trade.hot)
    if not star.is_by_rental:
        facts_df = trade.with_rented_copy(facts_df)
    facts_df = star.with_copy_key(facts_df, "payment_date", trade.hot)
    return _drop_surrogate_key(core.FACT_PAYMENT, facts_df)


def rental_facts(trade: Transactions, star: StarSchema) -> DataFrame:
    """Build rental facts with payment totals, and with dimension keys as of the rental's start.

    Payments are aggregated before the join, so a rental with many payments does not cause skew.
    """
    payment_totals_df = trade.payments.groupBy("rental_id").agg(
        F.count("*").alias("cnt"), sum_money("amount").alias("amount")
    )
    facts_df = join_date_key(
        trade.rentals, star.calendar, "rental_date", "rental_date_fk"
    )
    facts_df = join_date_key(
        facts_df, star.calendar, "return_date", "return_date_fk", required=False
    )
    facts_df = star.with_employee_key(facts_df, "rental_date", trade.hot)
    facts_df = star.with_copy_key(facts_df, "rental_date", trade.hot)
    facts_df = facts_df.join(payment_totals_df, "rental_id", "left").fillna({"cnt": 1})
    return _drop_surrogate_key(core.FACT_RENTAL, facts_df)


def fact_rows(table: Table, trade: Transactions, star: StarSchema) -> DataFrame:
    """Build the rows of the given fact table, without surrogate keys."""
    return (payment_facts if table == core.FACT_PAYMENT else rental_facts)(trade, star)


def clear_facts(draft: Draft) -> None:
    """Truncate both fact tables, preserving their schemas."""
    for table in core.FACTS:
        draft.reset(table)


def build_complete_payment_facts(source: Source, calendar: Calendar) -> DataFrame:
    """Build one fact per payment row, so that a failed lookup never drops revenue.

    Film and city come from the current source, including soft-deleted rows. Unmatched values
    default to the unknown member, and ``resolved`` indicates whether every lookup succeeded.
    """
    cities_df = with_workplace(source, source.read(STAFF)).selectExpr(
        "staff_id", "city_name", "resolved AS has_city"
    )
    films_df = with_film(source, source.read(INVENTORY)).selectExpr(
        "inventory_id", "title AS film_title", "resolved AS has_film"
    )
    trade = Transactions.read(source)
    facts_df = trade.with_rented_copy(trade.payments, "left")
    facts_df = trade.hot.join(facts_df, cities_df, "staff_id", "left")
    facts_df = trade.hot.join(facts_df, films_df, "inventory_id", "left")

    in_calendar = calendar.contains("payment_date")
    date_fk = F.when(in_calendar, date_key("payment_date")).otherwise(UNKNOWN_DATE_KEY)
    facts_df = facts_df.fillna(UNKNOWN_MEMBER, ["film_title", "city_name"]).withColumns(
        {
            "payment_date_fk": date_fk,
            "resolved": F.expr("(has_film AND has_city) IS TRUE") & in_calendar,
        }
    )
    return core.FACT_PAYMENT_COMPLETE.conform(facts_df)


def _drop_surrogate_key(table: Table, facts_df: DataFrame) -> DataFrame:
    return table.without(table.key).conform(facts_df)
