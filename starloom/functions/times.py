"""Helpers for timestamps without a time zone.

The source and warehouse store wall-clock times (``timestamp_ntz``). Some Spark functions, including
``lit(datetime)``, ``date_format`` and ``timestampdiff``, convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels for unbounded validity intervals. The first is also a table's initial watermark.
BEGINNING_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 1, 1)


def instant(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that supports predicate pushdown."""
    if value.tzinfo is not None:
        raise ValueError(
            f"expected a wall-clock time without a zone, got {value.isoformat()}"
        )
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def format_timestamp(column: str) -> Column:
    """Format a timestamp with six fractional digits for clients that cannot represent year 9999."""
    text = F.col(column).cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )


def changed_since(watermark: Column) -> Column:
    """Return whether a row was updated or soft-deleted at or after the watermark."""
    return (F.col("last_update") >= watermark) | (F.col("deleted") >= watermark)


def interval_to_seconds(interval: Column) -> Column:
    """Convert a day-time interval to exact decimal seconds."""
    return interval.cast("decimal(18,6)")


def add_days_to_timestamp(time_col: str, days_col: str) -> Column:
    """Add the number of 24-hour days in ``days_col`` to a timestamp."""
    return F.col(time_col) + F.make_dt_interval(F.col(days_col).cast("int"))


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[start, end)``. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def contains(self, column: str) -> Column:
        """Return whether the timestamp is within the period, or false if it is null."""
        condition = F.col(column).isNotNull()
        if self.start is not None:
            condition &= F.col(column) >= instant(self.start)
        if self.end is not None:
            condition &= F.col(column) < instant(self.end)
        return condition


def split_into_periods(*cutoffs: datetime) -> list[Period]:
    """Return contiguous periods split at the cutoffs, with the first and last unbounded."""
    return [
        Period(start, end) for start, end in pairwise([None, *sorted(cutoffs), None])
    ]
