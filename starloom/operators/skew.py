"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) also splits skewed joins, and the smaller joins rely on it. However,
it measures compressed bytes, so it misses skew from identical rows, and it supports only some plan
shapes. Joins that shuffle every payment or rental therefore detect their hot keys first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key and default for the minimum row count of a hot key.
HOT_ROWS_SETTING = "spark.starloom.hotKeyRows"
DEFAULT_HOT_ROWS = 250_000

# Expected number of sampled rows for a key at the hot threshold. Determines the sample fraction.
_SAMPLES_PER_HOT_KEY = 100
# Salt buckets per shuffle partition, shared among all hot keys of a column.
_SALT_BUCKETS_PER_PARTITION = 4

# Row count per key value. Null can be a hot value like any other.
RowCounts = Counter[int | None]


@dataclass(frozen=True)
class HotKeys:
    """Hot values and their estimated row counts for a set of integer columns.

    These only affect how work is distributed, never the result of a join.
    """

    rows: Mapping[str, RowCounts] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *columns: str, size: float = math.inf) -> HotKeys:
        """Estimate the hot values from a small sample, in one scan of only the given columns.

        Finds every hot value with more than one salt bucket's share of the rows, since a column
        cannot have more such values than there are buckets. Skips the scan if the row count
        ``size`` is below the hot key threshold.
        """
        hot_threshold = int(
            df.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        if size < hot_threshold:
            return cls()
        fraction = min(_SAMPLES_PER_HOT_KEY / hot_threshold, 1.0)
        top_values = (
            df.select(*columns)
            .sample(fraction, seed=0)
            .unpivot([], list(columns), "name", "value")
            .groupBy("name", "value")
            .agg(F.ceil(F.count("*") / fraction).alias("estimate"))
            .filter(F.col("estimate") >= hot_threshold)
            .orderBy(F.desc("estimate"))
            .limit(len(columns) * _total_salt_buckets(df))
        )
        row_counts = {name: Counter() for name in columns}
        for name, value, estimate in top_values.collect():
            row_counts[name][value] = estimate
        return cls(row_counts)

    def __getitem__(self, column: str) -> RowCounts:
        return self.rows.get(column, Counter())

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(
            {name: self[name] | other[name] for name in {*self.rows, *other.rows}}
        )

    def passed_on(self, lookup: DataFrame, key: str, column: str) -> HotKeys:
        """Propagate hot keys to ``column`` through a left join to a ``lookup`` with unique keys."""
        row_counts = Counter()
        if hot_counts := self[key]:
            value_by_key = dict(
                lookup.filter(_is_hot_key_expr(key, hot_counts))
                .select(key, column)
                .collect()
            )
            for hot_key, count in hot_counts.items():
                row_counts[value_by_key.get(hot_key)] += count
        return HotKeys({column: row_counts})

    def join(
        self,
        events: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join on ``key`` and an optional ``condition``.

        Events with a hot key are split into salt buckets and the matching lookup rows replicated
        to each bucket; other keys are not salted. The salt is derived from the input partition ID,
        so it spreads even identical rows and is stable across task retries.
        """
        lookup = lookup.withColumnRenamed(key, "_key")
        join_condition = F.expr(f"`{key}` = _key")
        if hot_counts := self[key]:
            total_buckets = _total_salt_buckets(events)
            salt_expr = f"spark_partition_id() % {_salt_count_expr(key, hot_counts, total_buckets)}"
            events = events.withColumn("_piece", F.expr(salt_expr))
            all_salts_expr = f"explode(sequence(0, {_salt_count_expr('_key', hot_counts, total_buckets)} - 1))"
            lookup = lookup.withColumn("_for_piece", F.expr(all_salts_expr))
            join_condition &= F.expr("_piece = _for_piece")
        if condition is not None:
            join_condition &= condition
        return events.join(lookup, join_condition, how).drop(
            "_key", "_piece", "_for_piece"
        )


NO_HOT_KEYS = HotKeys()


def salted_join(
    events: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``events``, which should be cheap to scan, and run one salted join."""
    return HotKeys.find(events, key).join(events, lookup, key, how)


def _total_salt_buckets(df: DataFrame) -> int:
    return (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALT_BUCKETS_PER_PARTITION
    )


def _is_hot_key_expr(column: str, hot_counts: RowCounts) -> str:
    values = ", ".join("NULL" if value is None else f"{value}L" for value in hot_counts)
    return f"`{column}` IN ({values})"


def _salt_count_expr(column: str, hot_counts: RowCounts, total_buckets: int) -> str:
    """Build a SQL expression for the number of salt buckets for a row's key (at least one)."""
    rows_per_bucket = hot_counts.total() / total_buckets
    bucket_counts = {
        value: math.ceil(row_count / rows_per_bucket)
        for value, row_count in hot_counts.most_common()
    }
    null_buckets = bucket_counts.pop(None, 1)
    map_entries = ", ".join(
        f"{value}L, {count}" for value, count in bucket_counts.items()
    )
    return (
        f"CASE WHEN `{column}` IS NULL THEN {null_buckets} WHEN {_is_hot_key_expr(column, hot_counts)} "
        f"THEN CAST(map({map_entries}) AS map<bigint, int>)[`{column}`] ELSE 1 END"
    )
