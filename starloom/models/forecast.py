"""Daily revenue forecast per store, using weekday levels and a linear trend shared by all weekdays.

The model is the least-squares fit of ``revenue = level[weekday] + slope * day`` over every training
day, including days without payments. All stores share those days, so the fit has a closed form that
needs only eight sums of a store's payments: one per weekday, and one weighted by the day index.
"""

from datetime import timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.calendar import Calendar
from starloom.schema.table import MONEY

_DAYS_PER_WEEK = 7


def forecast_store_revenue(
    payments: DataFrame,
    staff: DataFrame,
    training: Calendar,
    horizon: int = _DAYS_PER_WEEK,
) -> DataFrame:
    """Return ``forecast`` and ``actual_amount`` per store for the ``horizon`` days after training.

    Payments are attributed to the employee's store. Stores with no training payments are excluded.
    """
    n_train = (training.last_day - training.first_day).days + 1
    if n_train <= _DAYS_PER_WEEK:
        raise ValueError("a trend cannot be told from weekday levels in a week or less")
    forecast_days = range(n_train, n_train + horizon)

    # Days are indexed from 0, and a day's weekday is its index modulo 7. Integer cents sum
    # exactly, and much faster than decimals.
    terms = {"weighted": f"if(day_no < {n_train}, double(cents) * day_no, 0)"}
    terms |= {
        f"weekday_{weekday}": f"if(day_no < {n_train} AND day_no % {_DAYS_PER_WEEK} = {weekday}, cents, 0)"
        for weekday in range(_DAYS_PER_WEEK)
    }
    terms |= {f"actual_{day}": f"if(day_no = {day}, cents, 0)" for day in forecast_days}
    terms["trained_on"] = f"int(day_no < {n_train})"

    all_days = Calendar(training.first_day, training.last_day + timedelta(days=horizon))
    day_no = f"datediff(date(payment_date), DATE '{training.first_day}') AS day_no"
    store_totals = (
        payments.filter(all_days.contains("payment_date"))
        .selectExpr("staff_id", day_no, "bigint(amount * 100) AS cents")
        .groupBy("staff_id")
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
        .join(staff.select("staff_id", "store_id"), "staff_id")
        .groupBy("store_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in terms))
        .filter("trained_on > 0")
    )

    # With days mean-centred within each weekday, the slope is sum(day * revenue) / sum(day * day),
    # and each weekday's line passes through its mean revenue at its mean day.
    days_by_weekday = [
        range(weekday, n_train, _DAYS_PER_WEEK) for weekday in range(_DAYS_PER_WEEK)
    ]
    mean_days = [fmean(days) for days in days_by_weekday]
    sum_squares = sum(
        (day - mean_days[day % _DAYS_PER_WEEK]) ** 2 for day in range(n_train)
    )
    correction = sum(
        F.col(f"weekday_{weekday}") * mean for weekday, mean in enumerate(mean_days)
    )
    fitted = store_totals.withColumn(
        "slope", (F.col("weighted") - correction) / sum_squares
    )

    def build_row_sql(day: int) -> str:
        weekday = day % _DAYS_PER_WEEK
        mean_cents = f"double(weekday_{weekday}) / {len(days_by_weekday[weekday])}"
        return (
            f"DATE '{training.first_day + timedelta(days=day)}', "
            f"({mean_cents} + slope * {day - mean_days[weekday]}D) / 100, "
            f"CAST(actual_{day} * 0.01 AS {MONEY})"
        )

    rows_sql = ", ".join(map(build_row_sql, forecast_days))
    return fitted.selectExpr(
        "store_id",
        f"stack({horizon}, {rows_sql}) AS (date_actual, forecast, actual_amount)",
    )
