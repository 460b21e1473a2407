"""Revenue reports. Each pre-aggregates the facts by foreign key before joining dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_of_key, explode_periods, truncate_to_month
from starloom.functions.money import sum_money, coalesce_zero
from starloom.operators.calendar import with_calendar_attributes
from starloom.plans.marts import sales_by_film
from starloom.plans.takings import aggregate_daily_takings
from starloom.schema.table import MONEY

# Offset to the same weekday one year earlier.
_YEAR_AGO_DAYS = 52 * 7


def rollup_sales_by_period(payment_facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up total and weekend revenue by ISO week, month, quarter, year and overall."""
    daily_sales = payment_facts.groupBy(
        F.col("payment_date_fk").alias("date_dim_pk")
    ).agg(F.count("*").alias("fact_count"), sum_money("amount").alias("amount"))
    periods = explode_periods("date_actual", "week", "month", "quarter", "year", "all")
    return (
        daily_sales.join(calendar, "date_dim_pk")
        .select(periods, "fact_count", "amount", "weekend_indr")
        .groupBy("grain", "period_label")
        .agg(
            F.sum("fact_count").alias("fact_count"),
            sum_money("amount").alias("amount"),
            sum_money(F.expr("if(weekend_indr, amount, 0)")).alias("weekend_amount"),
        )
    )


def aggregate_sales_by_city_quarter(
    payment_facts: DataFrame, staff_dim: DataFrame
) -> DataFrame:
    """Aggregate quarterly revenue by the city of the staff dimension row that each fact references."""
    payment_date = date_of_key("payment_date_fk")
    quarter_columns = [
        F.year(payment_date).alias("year_actual"),
        F.quarter(payment_date).alias("quarter_actual"),
    ]
    staff_sales = payment_facts.groupBy(
        F.col("staff_fk").alias("staff_pk"), *quarter_columns
    ).agg(F.count("*").alias("fact_count"), sum_money("amount").alias("amount"))
    return (
        staff_sales.join(staff_dim, "staff_pk")
        .groupBy("city_name", "year_actual", "quarter_actual")
        .agg(
            F.sum("fact_count").alias("fact_count"),
            sum_money("amount").alias("amount"),
            F.count_distinct("staff_id").alias("staff_count"),
        )
    )


def rank_top_films(
    payment_facts: DataFrame, inventory_dim: DataFrame, places: int = 10
) -> DataFrame:
    """Return each month's top ``places`` titles by revenue. Ties share a rank and are all kept.

    Spark applies the rank limit within each task before the shuffle, so no single task receives
    all of a month's titles.
    """
    facts_with_month = payment_facts.withColumn(
        "month_start", truncate_to_month(date_of_key("payment_date_fk"))
    )
    revenue_rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(F.desc("amount"))
    )
    ranked = sales_by_film(facts_with_month, inventory_dim, "month_start").withColumn(
        "place", revenue_rank
    )
    return ranked.filter(F.col("place") <= places)


def compute_daily_trend(daily_mart: DataFrame) -> DataFrame:
    """Fill date gaps in the daily mart and add rolling 7-day, month-to-date and prior-year amounts.

    The mart has at most one row per calendar day, so an unpartitioned window is safe.
    """
    date_window = Window.orderBy("date_actual")
    daily_sales = daily_mart.select(
        date_of_key("date_sort").alias("date_actual"), "amount"
    )
    days_to_next = F.datediff(F.lead("date_actual").over(date_window), "date_actual")
    gap_filled = (
        daily_sales.withColumn("days_to_next", F.coalesce(days_to_next, F.lit(1)))
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS days_later")
        .select(
            F.date_add("date_actual", "days_later").alias("date_actual"),
            coalesce_zero(F.expr("if(days_later = 0, amount, NULL)")).alias("amount"),
        )
    )
    month_window = Window.partitionBy(F.trunc("date_actual", "month")).orderBy(
        "date_actual"
    )
    return gap_filled.withColumns(
        {
            "week_amount": F.sum("amount")
            .over(date_window.rowsBetween(-6, 0))
            .cast(MONEY),
            "month_to_date": F.sum("amount").over(month_window).cast(MONEY),
            "year_ago_amount": F.lag("amount", _YEAR_AGO_DAYS).over(date_window),
        }
    )


def aggregate_takings_by(payments: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate all payments by the given date attributes, including dates outside the calendar range."""
    return (
        with_calendar_attributes(aggregate_daily_takings(payments))
        .groupBy(*attributes)
        .agg(
            F.sum("payment_count").alias("payment_count"),
            sum_money("amount").alias("amount"),
        )
    )
