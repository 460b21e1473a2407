"""Prune scans of a large table to the key ranges that a batch can match."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.bitmaps import BitmapKeySet, block_index_expr
from starloom.schema.table import build_id_range_expr

# Maximum number of bitmap rows at which a batch's keys are broadcast.
_SMALL_BATCH_ROWS = 1_000_000
# Maximum number of key intervals pushed down to a scan. The closest ones are merged to fit.
_MAX_INTERVALS = 32


@dataclass(frozen=True)
class BatchKeyRanges:
    """A batch's integer ``keys``, their count, and their minimum and maximum per ID range.

    ``blocks`` is an upper bound on the number of rows in their bitmap encoding.
    """

    keys: DataFrame
    size: int
    spans: dict[int, tuple[int, int]]
    blocks: int

    @classmethod
    def of(cls, batch: DataFrame, key: str) -> BatchKeyRanges:
        """Compute the batch's key statistics, collecting one row per ID range to the driver."""
        keys = batch.select(key).filter(F.isnotnull(key))
        max_blocks = F.expr(
            f"least(count(*), max({block_index_expr(key)}) - min({block_index_expr(key)}) + 1)"
        )
        by_range = keys.groupBy(F.expr(build_id_range_expr(key)))
        range_stats = by_range.agg(
            F.min(key), F.max(key), F.count("*"), max_blocks
        ).collect()
        spans = {row[0]: row[1:3] for row in range_stats}
        return cls(
            keys,
            sum(row[3] for row in range_stats),
            spans,
            sum(row[4] for row in range_stats),
        )

    @property
    def ranges(self) -> list[int]:
        """The partitions to read from a table partitioned by ID range."""
        return sorted(self.spans)

    @property
    def is_exact(self) -> bool:
        """Whether ``narrow`` returns only matching rows, with no false positives."""
        return self.blocks <= _SMALL_BATCH_ROWS

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter out most rows that cannot match the batch, regardless of table layout.

        Range predicates are pushed down to the scan and skip most files if IDs increase over time.
        Small batches also filter on exact keys with a broadcast bitmap to avoid a table shuffle.
        """
        [key] = self.keys.columns
        predicates = (
            f"`{key}` BETWEEN {low}L AND {high}L" for low, high in self._intervals()
        )
        pruned = table.filter(" OR ".join(predicates) or "false")
        return (
            BitmapKeySet.of(self.keys, key).join(pruned, "left_semi")
            if self.is_exact
            else pruned
        )

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the table into candidate matches and all other rows, without shuffling it."""
        if not self.is_exact:
            return table, table.limit(0)
        [key] = self.keys.columns
        return self.narrow(table), BitmapKeySet.of(self.keys, key).join(
            table, "left_anti"
        )

    def _intervals(self) -> list[tuple[int, int]]:
        if not self.spans:
            return []
        lows, highs = zip(*sorted(self.spans.values()), strict=True)
        running_max = list(accumulate(highs, max))
        indices_by_gap_desc = sorted(
            range(1, len(lows)), key=lambda i: running_max[i - 1] - lows[i]
        )
        split_points = [
            0,
            *sorted(indices_by_gap_desc[: _MAX_INTERVALS - 1]),
            len(lows),
        ]
        return [
            (lows[start], running_max[end - 1]) for start, end in pairwise(split_points)
        ]
