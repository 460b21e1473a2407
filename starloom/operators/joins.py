"""Joins from events to dimensions.

These joins do not force a broadcast. Spark broadcasts a dimension if it is small enough or the
caller has added a hint, and shuffles it otherwise.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import NO_HOT_KEYS, HotKeys

_VALIDITY_COLUMNS = ("effective_date_from", "effective_date_to")


class IntervalBounds(Enum):
    """Controls which versions match an event that falls exactly on a version boundary."""

    # Matches both the old and the new version, so the event is counted twice.
    CLOSED = "closed"
    # Matches only the new version.
    HALF_OPEN = "half_open"

    def reaches(self, end: Column, timestamp: Column) -> Column:
        """Check whether ``timestamp`` is within the interval's upper bound ``end``."""
        return timestamp <= end if self is IntervalBounds.CLOSED else timestamp < end


def version_covers(
    timestamp: Column, bounds: IntervalBounds = IntervalBounds.CLOSED
) -> Column:
    """Check whether an SCD Type 2 version was valid at ``timestamp``, ignoring ``is_active``."""
    start, end = map(F.col, _VALIDITY_COLUMNS)
    return (timestamp >= start) & bounds.reaches(end, timestamp)


def join_point_in_time(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    column_mapping: dict[str, str],
    *,
    bounds: IntervalBounds = IntervalBounds.CLOSED,
    how: str = "inner",
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join each event to every version of its ``key`` that was valid at the event time ``at``.

    This is not an as-of join: an event in a gap between versions has no match, and one matching
    several versions is duplicated. ``column_mapping`` maps version columns to their output names.
    """
    lookup = versions.selectExpr(
        f"`{key}`", *_VALIDITY_COLUMNS, *_alias_exprs(column_mapping)
    )
    return hot.join(events, lookup, key, how, version_covers(F.col(at), bounds)).drop(
        *_VALIDITY_COLUMNS
    )


def join_current(
    events: DataFrame,
    dimension: DataFrame,
    key: str,
    column_mapping: dict[str, str],
    *,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join events to a dimension that keeps no history and has one row per ``key``."""
    return hot.join(
        events, dimension.selectExpr(f"`{key}`", *_alias_exprs(column_mapping)), key
    )


def join_date_key(
    events: DataFrame,
    calendar: DataFrame,
    at: str,
    output_col: str,
    required: bool = True,
) -> DataFrame:
    """Add the calendar key for the date of ``at``. Call once per role-playing date dimension.

    An event whose date is not in the calendar is dropped if ``required``, or else gets a null key.
    """
    date_keys = calendar.selectExpr(
        "date_actual AS _day", f"date_dim_pk AS `{output_col}`"
    )
    join_condition = F.expr(f"CAST(`{at}` AS date) = _day")
    return events.join(date_keys, join_condition, "inner" if required else "left").drop(
        "_day"
    )


def _alias_exprs(column_mapping: dict[str, str]) -> list[str]:
    return [f"`{old}` AS `{new}`" for old, new in column_mapping.items()]
