"""The inventory and staff dimensions, and the strategies for updating a stored dimension."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import scd1, scd2
from starloom.operators.keys import with_deterministic_keys
from starloom.operators.reach import BatchKeyRanges
from starloom.operators.scd import (
    DimensionSpec,
    drop_unchanged,
    build_reconciliation_delta,
)
from starloom.operators.states import TableSnapshots
from starloom.plans.constraints import refuse, find_unique_violations
from starloom.plans.lookups import with_film, with_workplace
from starloom.plans.staging import stage_changes
from starloom.schema import core, staging
from starloom.schema import source as source_tables
from starloom.schema.table import Table
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.literals import create_empty_df
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import Draft, Release, Warehouse

# A Type 1 merge adds a file to each key range. Ranges are compacted at this average file count.
_FILES_PER_RANGE = 8


@dataclass(frozen=True)
class Dimension:
    """A dimension together with the source tables that feed it; see also ``DimensionSpec``."""

    table: Table
    origin: Table
    snapshots: Table
    look_up: Callable[[Source, DataFrame], DataFrame]
    tracked: tuple[str, ...]

    @property
    def name(self) -> str:
        """The source table name, also used as the dimension name in reports."""
        return self.origin.name

    @property
    def natural_key(self) -> str:
        """The source table's key column."""
        return self.origin.key

    @property
    def staged(self) -> Table:
        """The staging table that feeds the dimension."""
        return staging.TABLES_BY_SOURCE_NAME[self.name]

    @property
    def attributes(self) -> tuple[str, ...]:
        """The dimension's columns, excluding the natural and surrogate keys."""
        keys = (self.natural_key, self.table.key)
        return tuple(name for name in self.table.columns if name not in keys)

    def spec(self, lookups: Source) -> DimensionSpec:
        """Build the spec for the merge operators, resolving attributes from ``lookups``."""
        keys = (self.natural_key, self.table.key)
        lookup_fn = partial(self.look_up, lookups)
        return DimensionSpec(*keys, self.attributes, lookup_fn, self.tracked)

    def states(self, source: Source) -> TableSnapshots:
        """Return the source table's retained snapshots, followed by its current state."""
        return TableSnapshots.of(source.read(self.snapshots), source.read(self.origin))

    def no_versions(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the dimension's Type 2 schema."""
        return create_empty_df(spark, core.as_type2(self.table).columns)


INVENTORY_DIMENSION = Dimension(
    table=core.DIM_INVENTORY,
    origin=source_tables.INVENTORY,
    snapshots=source_tables.INVENTORY_SNAPSHOT,
    look_up=with_film,
    tracked=("film_id",),
)

STAFF_DIMENSION = Dimension(
    table=core.DIM_STAFF,
    origin=source_tables.STAFF,
    snapshots=source_tables.STAFF_SNAPSHOT,
    look_up=with_workplace,
    tracked=("first_name", "last_name", "address", "district", "city_name"),
)

DIMENSIONS = (INVENTORY_DIMENSION, STAFF_DIMENSION)

# Updates a stored dimension from its staging table, given the lookup tables.
MergeStrategy = Callable[[Draft, Dimension, Source], None]


def merge_type1(draft: Draft, dimension: Dimension, lookups: Source) -> None:
    """Apply the staged delta as SCD Type 1 deletes and upserts, keeping no history.

    Only the key ranges affected by the delta are read and rewritten. If there are several, rows
    whose keys are not in the delta are copied without a shuffle.
    """
    _merge_staged(draft, dimension, partial(_merge_members, draft, dimension, lookups))


def merge_type2(
    draft: Draft, dimension: Dimension, lookups: Source, skip_unchanged: bool = False
) -> None:
    """Apply the staged delta as SCD Type 2, closing old versions and opening new ones.

    Every extracted row opens a version, even an unchanged one, unless ``skip_unchanged`` is set.
    """
    merge = partial(merge_versions, draft, dimension, lookups)

    def merge_changed(delta: DataFrame, ranges: list[int]) -> None:
        current_df = scd2.get_open_versions(
            _read_stored_versions(draft, dimension, ranges)[0]
        )
        with materialized(
            drop_unchanged(current_df, delta, dimension.spec(lookups))
        ) as changed_df:
            merge(changed_df, ranges)

    _merge_staged(draft, dimension, merge_changed if skip_unchanged else merge)


def merge_versions(
    draft: Draft,
    dimension: Dimension,
    lookups: Source,
    deltas: DataFrame,
    ranges: list[int] | None = None,
) -> None:
    """Merge the deltas of any number of loads into the stored Type 2 dimension in one write.

    Only active versions in the deltas' key ``ranges`` are rewritten. Newly closed versions are
    appended, so the files of previously closed versions are left untouched.
    """
    table = core.as_type2(dimension.table)
    spec = dimension.spec(lookups)
    if ranges is None:
        ranges = (
            BatchKeyRanges.of(deltas, spec.natural_key).ranges
            if draft.folders(table)
            else []
        )
    active_df, closed_df = _read_stored_versions(draft, dimension, ranges)
    merged_df = scd2.merge(active_df, deltas, spec, draft.highest_key(table), closed_df)
    draft.replace_partitions(table, merged_df, [2 * range_id for range_id in ranges])


def rebuild(draft: Draft, dimension: Dimension, source: Source) -> None:
    """Overwrite the dimension with all source rows whose lookup succeeds, even if soft-deleted."""
    table = dimension.table
    resolved_df = dimension.look_up(source, source.read(dimension.origin)).filter(
        "resolved"
    )
    draft.replace(
        table, with_deterministic_keys(resolved_df, table.key, [dimension.natural_key])
    )


def reconcile(
    draft: Draft,
    dimension: Dimension,
    lookups: Source,
    source_df: DataFrame,
    run_time: datetime,
) -> None:
    """Repair a stored Type 1 or Type 2 dimension by comparing it with the full source table."""
    stored_df = draft.read(dimension.table)
    is_type2 = core.is_type2(stored_df)
    current_df = scd2.get_open_versions(stored_df) if is_type2 else stored_df
    merge = merge_versions if is_type2 else _merge_members
    load_no_col = F.lit(increment_load_count(draft, dimension, more=0))
    with materialized(
        build_reconciliation_delta(
            current_df, source_df, dimension.spec(lookups), run_time
        )
    ) as delta:
        refuse([find_unique_violations(delta, dimension.origin)])
        ranges = BatchKeyRanges.of(delta, dimension.natural_key).ranges
        merge(
            draft, dimension, lookups, delta.withColumn("load_no", load_no_col), ranges
        )


def refresh_dimension(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    dimension: Dimension,
    merge: MergeStrategy,
) -> None:
    """Load a single dimension: extract its delta, merge it, and publish with the watermark."""
    with warehouse.publishing() as draft:
        stage_changes(draft, source, [dimension.staged], run_time)
        merge(draft, dimension, source)


def find_key_violations(release: Release, dimension: Dimension) -> DataFrame:
    """Find duplicate surrogate keys, and natural keys with more than one current row."""
    dim_df = release.read(dimension.table)
    current_df = dim_df.filter("is_active") if core.is_type2(dim_df) else dim_df
    return find_unique_violations(dim_df, dimension.table).unionByName(
        find_unique_violations(current_df, dimension.table, dimension.natural_key)
    )


def increment_load_count(draft: Draft, dimension: Dimension, more: int = 1) -> int:
    """Increment the dimension's load count by ``more`` and return the new total."""
    count_key = f"{dimension.table.name}.loads"
    draft.marks[count_key] = draft.marks.get(count_key, 0) + more
    return draft.marks[count_key]


def _read_stored_versions(
    draft: Draft, dimension: Dimension, ranges: list[int]
) -> list[DataFrame]:
    """Return the active versions and the closed versions in the given key ranges."""
    table = core.as_type2(dimension.table)
    draft.arrange(table)
    return [
        draft.read(table, [2 * range_id + closed for range_id in ranges])
        for closed in (0, 1)
    ]


def _merge_members(
    draft: Draft,
    dimension: Dimension,
    lookups: Source,
    delta: DataFrame,
    ranges: list[int],
) -> None:
    table = core.as_type1(dimension.table)
    spec = dimension.spec(lookups)
    draft.arrange(table)
    stored_df = draft.read(table, ranges)
    merge = partial(
        scd1.merge, delta=delta, spec=spec, highest_key=draft.highest_key(table)
    )
    if len(ranges) < 2 or not 0 < len(stored_df.inputFiles()) < _FILES_PER_RANGE * len(
        ranges
    ):
        draft.replace_partitions(table, merge(stored_df), ranges)
        return
    matched_df, unmatched_df = BatchKeyRanges.of(delta, spec.natural_key).split(
        stored_df
    )
    merged_df = merge(matched_df).withColumn("_range", F.expr(table.partition_by))
    output_df = (
        merged_df.hint("rebalance", "_range").drop("_range").unionByName(unmatched_df)
    )
    draft.replace_partitions(table, output_df, ranges, rebalance=False)


def _merge_staged(
    draft: Draft, dimension: Dimension, merge: Callable[[DataFrame, list[int]], None]
) -> None:
    """Merge the staged delta while concurrently checking it for duplicate keys."""
    staging_table = dimension.staged
    load_no = increment_load_count(draft, dimension)
    delta = draft.read(staging_table)
    ranges = draft.key_ranges(staging_table)
    if ranges or not draft.has(dimension.table):
        jobs = [
            lambda: refuse([find_unique_violations(delta, staging_table)]),
            lambda: merge(delta.withColumn("load_no", F.lit(load_no)), ranges),
        ]
        run_together(draft.spark, jobs)
