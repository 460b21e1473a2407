"""The calendar dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_LOCALE, build_date_attributes

_DAYS_PER_TASK = 100_000


@dataclass(frozen=True)
class Calendar:
    """A contiguous, inclusive date range. Defaults to the range used for a new warehouse."""

    first_day: date = date(2007, 1, 1)
    last_day: date = date(2022, 12, 30)
    locale: str = DEFAULT_LOCALE

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one ``date_actual`` row per day, or no rows if the range ends before it starts."""
        num_days = max((self.last_day - self.first_day).days + 1, 0)
        date_expr = f"date_add(DATE '{self.first_day}', int(id)) AS date_actual"
        return spark.range(
            num_days, numPartitions=num_days // _DAYS_PER_TASK + 1
        ).selectExpr(date_expr)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the dimension rows with all calendar attributes."""
        return with_calendar_attributes(self.days(spark), self.locale)

    def contains(self, column: str) -> Column:
        """Check whether a date or timestamp falls on a day within the range."""
        return F.expr(
            f"CAST(`{column}` AS date) BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
        )


def with_calendar_attributes(df: DataFrame, locale: str = DEFAULT_LOCALE) -> DataFrame:
    """Add all calendar attributes, derived from the ``date_actual`` column."""
    return df.withColumns(build_date_attributes("date_actual", locale))
