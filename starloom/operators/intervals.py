"""Analyze the validity intervals of SCD Type 2 versions.

Each window partition holds one member's versions, so it has at most one row per load.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.findings import explode_true_conditions
from starloom.functions.times import END_OF_TIME, instant


def compute_interval_coverage(versions: DataFrame, key: str) -> DataFrame:
    """Split each member's timeline into intervals and count the ``versions`` covering each.

    Input intervals are closed. Output intervals are half-open and never overlap, so joining an
    event to them gives its number of matching versions without duplicating the event.
    """
    boundaries = versions.filter("effective_date_from <= effective_date_to").selectExpr(
        key,
        "stack(2, effective_date_from, 1, effective_date_to + INTERVAL 1 MICROSECOND, -1) "
        "AS (time, step)",
    )
    time_window = Window.partitionBy(key).orderBy("time")
    intervals = boundaries.select(
        key,
        F.col("time").alias("effective_date_from"),
        F.lead("time").over(time_window).alias("effective_date_to"),
        F.sum("step").over(time_window).alias("versions"),
    )
    return intervals.filter("versions > 0 AND effective_date_from < effective_date_to")


def find_interval_violations(versions: DataFrame, key: str) -> DataFrame:
    """Return one row per version and ``finding``. Valid versions produce no rows.

    An 'empty' version ends at its start, and an 'inverted' one ends before it. A 'gap' means the
    version starts after the previous one ends. An 'overlap' shares more than an instant with any
    earlier version. An 'active_but_ended' version is flagged as current but is end-dated.
    """
    start = F.col("effective_date_from")
    end = F.col("effective_date_to")
    interval = F.struct(start.alias("start"), end.alias("end"))
    version_window = Window.partitionBy(key).orderBy("version_no")
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    with_history = versions.withColumns(
        {
            "_previous_end": F.lag(end).over(version_window),
            "_earlier": F.collect_list(interval).over(preceding_window),
        }
    )
    checks = {
        "empty": start == end,
        "inverted": start > end,
        "gap": start > F.col("_previous_end"),
        "overlap": F.exists(
            "_earlier",
            lambda other: F.greatest(start, other.start) < F.least(end, other.end),
        ),
        "active_but_ended": F.col("is_active") & (end != instant(END_OF_TIME)),
    }
    return with_history.select(
        key, "version_no", explode_true_conditions(checks).alias("finding")
    )
