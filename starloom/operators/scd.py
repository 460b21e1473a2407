"""Shared logic for Type 1 and Type 2 slowly changing dimensions (SCD).

Both take a *delta*: changed source rows with the natural key, ``last_update``, ``deleted`` (null
for an active row) and the ``load_no`` that extracted them. A key occurs at most once per load, so
its row count is bounded by the number of loads, regardless of skew elsewhere in the data.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import instant


@dataclass(frozen=True)
class DimensionSpec:
    """Defines a dimension's keys, attributes and attribute lookup.

    Attributes:
        look_up: Returns each delta row once, with all ``attributes`` and a boolean ``resolved``
            that is false if a required lookup row is missing.
        tracked: The attributes used for change detection when rows are compared.
    """

    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...]
    look_up: Callable[[DataFrame], DataFrame]
    tracked: tuple[str, ...]


def drop_unchanged(
    current_members: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Drop non-deleted source rows whose tracked attributes match the current dimension row."""
    key = spec.natural_key
    current_values = current_members.select(
        F.col(key).alias("_key"), F.struct(*spec.tracked).alias("_tracked")
    )
    is_unchanged = F.expr(f"`{key}` = _key AND deleted IS NULL")
    is_unchanged &= F.struct(*spec.tracked) == F.col("_tracked")
    return (
        spec.look_up(source)
        .join(current_values, is_unchanged, "left_anti")
        .select(source.columns)
    )


def build_reconciliation_delta(
    current_members: DataFrame,
    snapshot: DataFrame,
    spec: DimensionSpec,
    reconciled_at: datetime,
) -> DataFrame:
    """Build the delta that reconciles the current members with a full source snapshot.

    This catches changes a watermark misses: backdated edits, untimestamped restores and hard
    deletes. Their actual times are unknown, so all are timestamped with ``reconciled_at``.
    """
    key = spec.natural_key
    active_rows = snapshot.filter("deleted IS NULL")
    deletes = (
        current_members.select(key)
        .join(active_rows, key, "left_anti")
        .withColumn("deleted", instant(reconciled_at))
    )
    changes = drop_unchanged(current_members, active_rows, spec).unionByName(
        deletes, allowMissingColumns=True
    )
    return changes.withColumn("last_update", instant(reconciled_at))
