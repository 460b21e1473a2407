"""Change detection across successive full snapshots of a source table.

Keys are unique within a snapshot, so each window partition holds at most one row per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.times import BEGINNING_OF_TIME, changed_since, instant

# Maximum number of timestamps to search linearly.
_MAX_INLINE_TIMESTAMPS = 32


@dataclass(frozen=True)
class TableSnapshots:
    """Retained snapshots in chronological order, optionally followed by the current table.

    Each snapshot represents one load, numbered from 1, whose watermark is the timestamp of the
    previous snapshot.
    """

    snapshots: DataFrame
    times: tuple[datetime, ...]
    current: DataFrame | None = None
    first_watermark: datetime = BEGINNING_OF_TIME

    @classmethod
    def of(
        cls,
        snapshots: DataFrame,
        current: DataFrame | None = None,
        first_watermark: datetime = BEGINNING_OF_TIME,
    ) -> TableSnapshots:
        """Create an instance, collecting one timestamp per snapshot to the driver."""
        timestamps = sorted(
            row[0] for row in snapshots.select("snapshot_ts").distinct().collect()
        )
        return cls(snapshots, tuple(timestamps), current, first_watermark)

    @property
    def count(self) -> int:
        """The number of snapshots, including ``current`` if set. Also the last load number."""
        return len(self.times) + (self.current is not None)

    def snapshot(self, timestamp: datetime) -> DataFrame:
        """Return the snapshot taken at ``timestamp``, one of ``times``."""
        return self.snapshots.filter(F.col("snapshot_ts") == instant(timestamp)).drop(
            "snapshot_ts"
        )

    def rows(self) -> DataFrame:
        """Return all rows, with their ``load_no`` and whether that load ``extracted`` them."""
        return self._numbered().withColumn(
            "extracted", self._is_extracted().eqNullSafe(True)
        )

    def deltas(self) -> DataFrame:
        """Return the rows extracted by each load, with its ``load_no``."""
        return self._numbered().filter(self._is_extracted())

    def _numbered(self) -> DataFrame:
        df = self.snapshots.withColumn("load_no", _snapshot_number(self.times)).drop(
            "snapshot_ts"
        )
        if self.current is None:
            return df
        return df.unionByName(self.current.withColumn("load_no", F.lit(self.count)))

    def _is_extracted(self) -> Column:
        watermarks = _timestamp_array([self.first_watermark, *self.times])
        return changed_since(F.element_at(watermarks, F.col("load_no")))


def find_missed_changes(table_snapshots: TableSnapshots, key: str) -> DataFrame:
    """Find the changes between consecutive snapshots that watermark-based extraction misses.

    Returns ``key``, the later snapshot's ``load_no`` and a ``kind``: 'vanished' for a hard delete,
    or 'appeared' for an insert and 'changed' for an update without a qualifying change timestamp.
    """
    row_struct = F.struct(
        *(name for name in table_snapshots.snapshots.columns if name != "snapshot_ts")
    )
    key_window = Window.partitionBy(key).orderBy("load_no")
    compared = table_snapshots.rows().withColumns(
        {
            "_was_there": F.lag("load_no")
            .over(key_window)
            .eqNullSafe(F.expr("load_no - 1")),
            "_stays": F.lead("load_no")
            .over(key_window)
            .eqNullSafe(F.expr("load_no + 1")),
            "_differs": F.lag(row_struct).over(key_window) != row_struct,
        }
    )
    upsert_kind = (
        "CASE WHEN extracted OR load_no = 1 THEN NULL "
        "WHEN NOT _was_there THEN 'appeared' WHEN _differs THEN 'changed' END"
    )
    delete_kind = f"CASE WHEN NOT _stays AND load_no < {table_snapshots.count} THEN 'vanished' END"
    changes_expr = f"stack(2, load_no, {upsert_kind}, load_no + 1, {delete_kind}) AS (load_no, kind)"
    return compared.selectExpr(key, changes_expr).filter("kind IS NOT NULL")


def build_history_from_snapshots(
    table_snapshots: TableSnapshots,
    key: str,
    attributes: Sequence[str],
    current_time: datetime,
) -> DataFrame:
    """Build version history by comparing full snapshots, without relying on change timestamps.

    A version is a maximal run of consecutive snapshots in which the key is live with the same
    ``attributes``. It is valid from its first snapshot until the one after its last, or has a null
    ``valid_to`` if there is none. ``current_time`` is the timestamp of the current table.
    """
    key_window = Window.partitionBy(key).orderBy("load_no")
    expected_previous = F.struct(F.expr("load_no - 1 AS load_no"), *attributes)
    is_same_version = (
        F.lag(F.struct("load_no", *attributes))
        .over(key_window)
        .eqNullSafe(expected_previous)
    )
    timestamps = _timestamp_array(
        [*table_snapshots.times, current_time][: table_snapshots.count]
    )
    return (
        table_snapshots.rows()
        .filter("deleted IS NULL")
        .withColumn("_starts", ~is_same_version)
        .withColumn("version_no", F.count_if("_starts").over(key_window).cast("int"))
        .groupBy(key, "version_no", *attributes)
        .agg(
            F.element_at(timestamps, F.min("load_no")).alias("valid_from"),
            F.try_element_at(timestamps, F.max("load_no") + 1).alias("valid_to"),
        )
    )


def _snapshot_number(timestamps: Sequence[datetime]) -> Column:
    """Return the 1-based index of ``snapshot_ts`` in sorted ``timestamps``, using binary search."""
    snapshot_ts = F.col("snapshot_ts")
    mid = len(timestamps) // 2
    if len(timestamps) <= _MAX_INLINE_TIMESTAMPS:
        return F.array_position(_timestamp_array(timestamps), snapshot_ts).cast("int")
    left_index = _snapshot_number(timestamps[:mid])
    right_index = _snapshot_number(timestamps[mid:]) + mid
    return F.when(snapshot_ts < instant(timestamps[mid]), left_index).otherwise(
        right_index
    )


def _timestamp_array(timestamps: Sequence[datetime]) -> Column:
    return F.array(*map(instant, timestamps)).cast("array<timestamp_ntz>")
