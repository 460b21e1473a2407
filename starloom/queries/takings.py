"""Aggregations of takings: raw revenue, summed over all source payments without filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import format_day_title
from starloom.functions.money import sum_money
from starloom.operators.calendar import with_calendar_attributes
from starloom.plans.calendar import build_covering_calendar
from starloom.plans.takings import aggregate_daily_takings
from starloom.queries.common import read_table, read_tables
from starloom.reports.sales import aggregate_takings_by
from starloom.schema.source import PAYMENT, RENTAL


def takings_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by employee."""
    payments = read_table(spark, source_dir, PAYMENT)
    return payments.groupBy("staff_id").agg(sum_money("amount").alias("amount"))


def takings_by_rental_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rentals and sum payments by rental and return date; the amount is null if nothing was paid."""
    rentals, payments = read_tables(spark, source_dir, RENTAL, PAYMENT)
    payment_totals = payments.groupBy("rental_id").agg(
        sum_money("amount").alias("amount")
    )
    return (
        rentals.join(payment_totals, "rental_id", "left")
        .groupBy(
            F.expr("date(rental_date) AS day_out"),
            F.expr("date(return_date) AS day_back"),
        )
        .agg(F.count("*").alias("rental_count"), sum_money("amount").alias("amount"))
    )


def takings_by_day_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by day, using the daily mart's date labels so the two can be compared."""
    daily_totals = with_calendar_attributes(
        aggregate_daily_takings(read_table(spark, source_dir, PAYMENT))
    )
    labelled_totals = daily_totals.withColumn("date_title", format_day_title())
    return labelled_totals.selectExpr(
        "date_title", "date_dim_pk AS date_sort", "amount"
    )


def takings_by_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by day, with the date hierarchy levels for drill-down."""
    levels = (
        "year_actual",
        "quarter_actual",
        "month_actual",
        "day_of_month",
        "day_of_year",
    )
    return _query_takings_by(spark, source_dir, *levels)


def takings_by_iso_week_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by ISO week and weekday, for year-over-year comparison."""
    return _query_takings_by(
        spark, source_dir, "week_of_year_iso", "week_of_year", "day_of_week"
    )


def takings_by_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by day, keyed by Unix epoch seconds for time-series tools."""
    return _query_takings_by(spark, source_dir, "epoch")


def takings_by_date_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by day, with the calendar's fixed-width day and month codes."""
    code_columns = ("date_dim_pk", "mmddyyyy", "mmyyyy", "month_name_abbreviated")
    return _query_takings_by(spark, source_dir, *code_columns)


def takings_by_day_of_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by day of month, across all months."""
    return _query_takings_by(spark, source_dir, "day_of_month", "day_suffix")


def takings_by_week_of_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by week of month (days 1-7, 8-14 and so on), across all months."""
    return _query_takings_by(spark, source_dir, "week_of_month")


def takings_by_month_and_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by localized month and weekday name to show seasonal and weekly patterns."""
    return _query_takings_by(spark, source_dir, "month_name", "day_name")


def takings_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by week, Monday to Sunday."""
    return _query_takings_by(spark, source_dir, "first_day_of_week", "last_day_of_week")


def takings_by_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by month, keyed by the quarter and month start dates."""
    return _query_takings_by(
        spark, source_dir, "first_day_of_quarter", "first_day_of_month"
    )


def takings_by_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by month, keyed by the quarter and month end dates."""
    return _query_takings_by(
        spark, source_dir, "last_day_of_quarter", "last_day_of_month"
    )


def takings_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum payments by calendar year."""
    return _query_takings_by(spark, source_dir, "first_day_of_year", "last_day_of_year")


def days_without_takings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dates with no payments between the first and last payment dates."""
    payment_dates = aggregate_daily_takings(
        read_table(spark, source_dir, PAYMENT)
    ).select("date_actual")
    return (
        build_covering_calendar(payment_dates)
        .days(spark)
        .join(payment_dates, "date_actual", "left_anti")
    )


def _query_takings_by(
    spark: SparkSession, source_dir: str, *attributes: str
) -> DataFrame:
    return aggregate_takings_by(read_table(spark, source_dir, PAYMENT), *attributes)
