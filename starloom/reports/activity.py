"""Reports on store, employee and customer activity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import explode_periods, truncate_to_month
from starloom.functions.money import sum_money, coalesce_zero
from starloom.functions.times import add_days_to_timestamp, instant, interval_to_seconds

# 2^13 HyperLogLog registers give a standard error of about 1%.
_DISTINCT_SKETCH_BITS = 13
# The maximum relative rank error of percentile_approx is 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def count_late_returns(rentals: DataFrame, as_of: datetime) -> DataFrame:
    """Count each store's late returns and its open rentals that are overdue at ``as_of``.

    ``rentals`` must include the inventory item's store and film columns, as returned by
    ``rentals_with_film``.
    """
    due_at = add_days_to_timestamp("rental_date", "rental_duration")
    is_overdue = F.isnull("return_date") & (due_at < instant(as_of))
    store_totals = rentals.groupBy("store_id").agg(
        F.count("*").alias("rental_count"),
        F.count("return_date").alias("returned_count"),
        F.count_if(F.col("return_date") > due_at).alias("late_count"),
        F.count_if(is_overdue).alias("overdue_count"),
        coalesce_zero(sum_money(F.when(is_overdue, F.col("replacement_cost")))).alias(
            "overdue_value"
        ),
    )
    return store_totals.withColumn(
        "late_share", F.try_divide("late_count", "returned_count")
    )


def aggregate_monthly_staff_activity(
    rentals: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate rentals, payments and distinct customers per employee and month.

    Grouping by customer first spreads a high-volume employee's rows across all tasks, avoiding skew.
    """
    rental_events = rentals.selectExpr("staff_id", "customer_id", "rental_date AS time")
    payment_events = payments.selectExpr(
        "staff_id", "customer_id", "payment_date AS time", "amount"
    )
    return (
        rental_events.unionByName(payment_events, allowMissingColumns=True)
        .groupBy("staff_id", truncate_to_month(F.col("time")).alias("month_start"))
        .agg(
            F.count_if(F.isnull("amount")).alias("rental_count"),
            F.count("amount").alias("payment_count"),
            coalesce_zero(sum_money("amount")).alias("amount"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def estimate_paying_customers(payments: DataFrame) -> DataFrame:
    """Estimate the number of distinct paying customers per day, month, year and overall.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable: payments are scanned
    once to build daily sketches, which are then merged for the coarser grains.
    """
    daily_sketches = payments.groupBy(
        F.col("payment_date").cast("date").alias("date_actual")
    ).agg(
        F.count("*").alias("payment_count"),
        F.hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("customers"),
    )
    periods = explode_periods("date_actual", "day", "month", "year", "all")
    return (
        daily_sketches.select(periods, "payment_count", "customers")
        .groupBy("grain", "period_label")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
    )


def estimate_rental_length_percentiles(
    rentals: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of actual rental length in seconds, per ``rental_duration``."""
    length_seconds = F.floor(
        interval_to_seconds(F.expr("return_date - rental_date"))
    ).cast("long")
    quantiles = [percentile / 100 for percentile in percentiles]
    duration_stats = (
        rentals.filter("return_date >= rental_date")
        .groupBy("rental_duration")
        .agg(
            F.count("*").alias("rental_count"),
            F.percentile_approx(length_seconds, quantiles, _QUANTILE_ACCURACY).alias(
                "lengths"
            ),
        )
    )
    percentile_exprs = (
        f"lengths[{i}] AS p{percentile}_seconds"
        for i, percentile in enumerate(percentiles)
    )
    return duration_stats.selectExpr(
        "rental_duration", "rental_count", *percentile_exprs
    )
