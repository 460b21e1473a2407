"""Inventory level and utilization reports."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import instant, interval_to_seconds
from starloom.operators.calendar import Calendar
from starloom.operators.ordering import with_preceding_max
from starloom.operators.unions import union_all

# Months are split into blocks of this size, each encoded as a bitmask in a signed 64-bit integer.
_MONTHS_PER_BITMASK = 62


def find_unrented_inventory(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """The ids of the copies that appear in no rental."""
    rented_ids = rentals.select("inventory_id").distinct()
    return inventory.select("inventory_id").join(
        rented_ids, "inventory_id", "left_anti"
    )


def count_stock_by_rating(
    dim_inventory: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Count distinct copies and films per rating at each month start, from SCD Type 2 versions.

    The months each version covers are encoded as a bitmask instead of exploded into rows, so the
    shuffle is no larger for five years than for one month.
    """
    if months < 1:
        raise ValueError("a report covers at least one month")
    first_month = first_month.replace(day=1)
    month_offset = first_month.year * 12 + first_month.month - 1

    def build_month_mask_expr(ts_expr: str) -> str:
        """Build SQL for the bitmask of the block's months starting at or before ``ts_expr``."""
        month_count = f"year({ts_expr}) * 12 + month({ts_expr}) - {month_offset}"
        num_bits = f"greatest(least(least({month_count}, {months}) - block, {_MONTHS_PER_BITMASK}), 0)"
        return f"(shiftleft(1L, {num_bits}) - 1)"

    prior_months_mask = build_month_mask_expr(
        "effective_date_from - INTERVAL 1 MICROSECOND"
    )
    blocks = dim_inventory.selectExpr(
        "*", f"explode(sequence(0, {months - 1}, {_MONTHS_PER_BITMASK})) AS block"
    )
    member_masks = blocks.selectExpr(
        "rating",
        "block",
        f"{build_month_mask_expr('effective_date_to')} & ~{prior_months_mask} AS covered",
        "stack(2, true, inventory_id, false, film_id) AS (is_copy, id)",
    )
    # Merge the bitmasks of each copy and film, then count those that share the same bitmask.
    counts_by_mask = (
        member_masks.groupBy("rating", "block", "is_copy", "id")
        .agg(F.bit_or("covered").alias("covered"))
        .groupBy("rating", "block", "covered")
        .agg(
            F.count_if("is_copy").alias("copies"),
            F.expr("count_if(NOT is_copy) AS films"),
        )
    )
    return (
        counts_by_mask.selectExpr(
            "*", f"explode(sequence(block, block + {_MONTHS_PER_BITMASK - 1})) month_no"
        )
        .filter("bit_get(covered, month_no - block) = 1")
        .groupBy(
            F.expr(f"add_months(DATE '{first_month}', month_no) AS month_start"),
            "rating",
        )
        .agg(F.sum("copies").alias("copy_count"), F.sum("films").alias("film_count"))
    )


def count_daily_open_rentals(rentals: DataFrame, calendar: Calendar) -> DataFrame:
    """Count new rentals, returns, open rentals and rented-out copies for each calendar day.

    Each rental emits a positive and a negative delta instead of one row per day it is open. The
    deltas are summed per day, then accumulated as a running total over the calendar, which is small.
    """
    start_expr = f"DATE '{calendar.first_day}'"
    end_exclusive_expr = f"date_add(DATE '{calendar.last_day}', 1)"
    # ``least`` ignores nulls, so an unreturned rental stays open until the end of the calendar.
    intervals = rentals.selectExpr(
        "inventory_id",
        "date(rental_date) AS rented",
        "date(return_date) AS returned",
        f"greatest(date(rental_date), {start_expr}) AS out_from",
        f"least(date(return_date), {end_exclusive_expr}) AS out_until",
    )
    # Pre-aggregate rentals with the same dates, since they produce identical deltas.
    interval_counts = intervals.groupBy(
        "rented", "returned", "out_from", "out_until"
    ).count()
    rental_deltas = interval_counts.withColumn(
        "out", F.expr("if(out_from < out_until, count, 0)")
    ).selectExpr(
        """stack(4, 'rented_count', rented, count, 'returned_count', returned, count,
                 'rentals_out', out_from, out, 'rentals_out', out_until, -out)
           AS (figure, date_actual, step)"""
    )
    copy_deltas = _trim_overlapping_intervals(
        intervals.filter("out_from < out_until")
    ).selectExpr(
        "'copies_out' AS figure",
        "stack(2, out_from, 1L, out_until, -1L) AS (date_actual, step)",
    )
    cumulative_metrics = ["rentals_out", "copies_out"]
    metrics = ["rented_count", "returned_count", *cumulative_metrics]
    daily_deltas = (
        union_all([rental_deltas, copy_deltas])
        .groupBy("date_actual")
        .agg(
            *(
                F.expr(f"sum(if(figure = '{name}', step, 0)) AS {name}")
                for name in metrics
            )
        )
    )
    days = (
        calendar.days(rentals.sparkSession)
        .join(daily_deltas, "date_actual", "left")
        .fillna(0)
    )
    date_window = Window.orderBy("date_actual")
    return days.withColumns(
        {name: F.sum(name).over(date_window) for name in cumulative_metrics}
    )


def _trim_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Trim date intervals so that those of the same inventory item do not overlap.

    Only the longest interval per item and start date enters the window, so no window partition
    has more rows than the calendar has days, even for a hot key.
    """
    item_window = Window.partitionBy("inventory_id").orderBy("out_from")
    prev_max_end = F.max("out_until").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("inventory_id", "out_from")
        .agg(F.max("out_until").alias("out_until"))
        .withColumn("out_from", F.greatest("out_from", prev_max_end))
        .filter("out_from < out_until")
    )


def compute_utilization(
    films: DataFrame,
    inventory: DataFrame,
    rentals: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Compute the fraction of ``[start, end)`` that each film's non-deleted copies were rented.

    Overlapping rentals of the same copy count once, and an open rental runs until ``end``.
    """
    intervals = rentals.select(
        "inventory_id",
        "rental_id",
        F.greatest("rental_date", instant(start)).alias("out_from"),
        F.least("return_date", instant(end)).alias("out_until"),
    ).filter("out_from < out_until")
    intervals = with_preceding_max(
        intervals,
        "inventory_id",
        ["out_from", "rental_id"],
        "out_until",
        "covered_until",
    )
    rented_time = (
        intervals.withColumn("out_from", F.greatest("out_from", "covered_until"))
        .filter("out_from < out_until")
        .groupBy("inventory_id")
        .agg(
            interval_to_seconds(F.expr("sum(out_until - out_from)")).alias(
                "seconds_out"
            )
        )
    )
    film_usage = (
        inventory.filter("deleted IS NULL")
        .join(rented_time, "inventory_id", "left")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.count_if(F.isnull("seconds_out")).alias("idle_copies"),
            F.expr("double(coalesce(sum(seconds_out), 0)) / 86400 AS days_out"),
        )
    )
    available_days = F.col("copy_count") * ((end - start) / timedelta(days=1))
    matched_usage = film_usage.join(films, "film_id", "left_semi")
    return matched_usage.withColumn("utilization", F.col("days_out") / available_days)
