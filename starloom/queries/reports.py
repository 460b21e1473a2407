"""Reports on sales, stock and activity."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.dimensions import INVENTORY_DIMENSION
from starloom.plans.lookups import rentals_with_film
from starloom.plans.marts import aggregate_sales_by_date
from starloom.plans.replay import versions_of
from starloom.queries.common import (
    CALENDAR,
    HISTORY,
    RUN_TIME,
    UPSERT,
    backfill,
    read_table,
    read_tables,
)
from starloom.reports import activity, sales, stock
from starloom.schema.source import FILM, INVENTORY, PAYMENT, RENTAL
from starloom.sources.parquet import ParquetSource


def sales_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up upsert-mode revenue by ISO week, month, quarter, year and overall."""
    loaded = backfill(spark, source_dir, UPSERT)
    return sales.rollup_sales_by_period(loaded.payment_facts, loaded.star.calendar)


def sales_by_city_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate quarterly revenue by the city where the employee worked at payment time."""
    loaded = backfill(spark, source_dir, HISTORY)
    return sales.aggregate_sales_by_city_quarter(
        loaded.payment_facts, loaded.star.employees
    )


def top_films_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's top ten titles by revenue."""
    loaded = backfill(spark, source_dir, HISTORY)
    return sales.rank_top_films(loaded.payment_facts, loaded.star.copies, places=10)


def daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily sales with rolling 7-day, month-to-date and prior-year amounts."""
    loaded = backfill(spark, source_dir, HISTORY)
    return sales.compute_daily_trend(
        aggregate_sales_by_date(loaded.payment_facts, loaded.star.calendar)
    )


def never_rented_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The copies that appear in no rental."""
    return stock.find_unrented_inventory(
        *read_tables(spark, source_dir, INVENTORY, RENTAL)
    )


def stock_as_of_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count stock by film rating at the start of each month of 2021 and 2022."""
    versions = versions_of(ParquetSource(spark, source_dir), INVENTORY_DIMENSION)
    return stock.count_stock_by_rating(
        versions, first_month=date(2021, 1, 1), months=24
    )


def copies_out_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rentals started, returned and still open on each calendar day."""
    return stock.count_daily_open_rentals(
        read_table(spark, source_dir, RENTAL), CALENDAR
    )


def film_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of 2022 that each film's non-deleted inventory items spent rented out."""
    films, inventory, rentals = read_tables(spark, source_dir, FILM, INVENTORY, RENTAL)
    return stock.compute_utilization(
        films, inventory, rentals, datetime(2022, 1, 1), datetime(2023, 1, 1)
    )


def late_returns_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late returns and overdue rentals per store."""
    return activity.count_late_returns(
        rentals_with_film(ParquetSource(spark, source_dir)), RUN_TIME
    )


def staff_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the rentals and payments processed per employee and month."""
    return activity.aggregate_monthly_staff_activity(
        *read_tables(spark, source_dir, RENTAL, PAYMENT)
    )


def approx_customers_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct paying customers per day, month, year and overall."""
    return activity.estimate_paying_customers(read_table(spark, source_dir, PAYMENT))


def approx_rental_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of actual rental length for each allowed rental duration."""
    return activity.estimate_rental_length_percentiles(
        rentals_with_film(ParquetSource(spark, source_dir))
    )
