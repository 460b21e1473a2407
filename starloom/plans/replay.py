"""Replay and backfill from a source's retained snapshots.

A *replay* runs regular loads sequentially, as they would have run at each snapshot time. A
*backfill* builds the same dimensions in one pass, regardless of the number of snapshots.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starloom.errors import InvalidLoad
from starloom.operators import scd1, scd2
from starloom.operators.states import TableSnapshots
from starloom.plans import dimensions
from starloom.plans.calendar import ensure_calendar
from starloom.plans.dimensions import DIMENSIONS, Dimension, MergeStrategy
from starloom.plans.load import LoadOptions, LoadMode, run_load
from starloom.plans.staging import log_load
from starloom.schema import core, staging
from starloom.session import run_together
from starloom.sources.base import PatchedSource, Source
from starloom.sources.warehouse import Release, Warehouse


def replay_loads(source: Source, warehouse: Warehouse, options: LoadOptions) -> None:
    """Run one full load per snapshot time, skipping dimensions with no snapshot at that time."""
    for ts, snapshot_source, skipped in iter_snapshot_loads(
        source, warehouse, options.mode
    ):
        run_load(snapshot_source, warehouse, ts, options, skipped)


def iter_snapshot_loads(
    source: Source, warehouse: Warehouse, mode: LoadMode
) -> Iterator[tuple[datetime, Source, list[Dimension]]]:
    """Yield each snapshot time, the source patched with its snapshots, and dimensions to skip."""
    snapshots_by_name = _get_snapshots_by_dimension(source, warehouse, mode)
    for ts in sorted(
        {ts for snapshots in snapshots_by_name.values() for ts in snapshots.times}
    ):
        snapshot_dfs = {
            name: snapshots.snapshot(ts)
            for name, snapshots in snapshots_by_name.items()
            if ts in snapshots.times
        }
        skipped = [
            dim for dim in mode.incremental_dimensions if dim.name not in snapshot_dfs
        ]
        yield ts, PatchedSource(source, snapshot_dfs), skipped


def replay_dimension(
    source: Source, warehouse: Warehouse, dimension: Dimension, merge: MergeStrategy
) -> None:
    """Refresh a single dimension once per snapshot."""
    snapshots = dimension.states(source)
    for ts in snapshots.times:
        snapshot_source = PatchedSource(
            source, {dimension.name: snapshots.snapshot(ts)}
        )
        dimensions.refresh_dimension(snapshot_source, warehouse, ts, dimension, merge)


def backfill_dimensions(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime | None,
    options: LoadOptions,
) -> Release:
    """Fill an empty warehouse's dimensions from all snapshots and the source as of ``run_time``.

    If ``run_time`` is ``None``, the backfill stops after the last snapshot. Watermarks are logged
    in both cases, so regular loads can resume from them.
    """
    draft = warehouse.draft()
    if any(draft.has(dimension.table) for dimension in DIMENSIONS):
        raise InvalidLoad(f"{warehouse.root} already has dimensions")
    if options.skip_unchanged:
        raise InvalidLoad(
            "a backfill cannot skip unchanged rows; only single loads can"
        )
    options.claim(draft)
    snapshots_by_name = _get_snapshots_by_dimension(source, warehouse, options.mode)
    if run_time is None:
        snapshots_by_name = {
            name: replace(snapshots, current=None)
            for name, snapshots in snapshots_by_name.items()
        }

    def backfill(dimension: Dimension) -> None:
        if dimension.name not in snapshots_by_name:
            dimensions.rebuild(draft, dimension, source)
            return
        deltas = snapshots_by_name[dimension.name].deltas()
        dimensions.increment_load_count(
            draft, dimension, snapshots_by_name[dimension.name].count
        )
        if options.mode is LoadMode.HISTORY:
            dimensions.merge_versions(draft, dimension, source, deltas)
        else:
            dim_df = scd1.replay_deltas(deltas, dimension.spec(source))
            draft.replace(core.as_type1(dimension.table), dim_df)

    watermarks = {
        staging.TABLES_BY_SOURCE_NAME[name].name: run_time or snapshots.times[-1]
        for name, snapshots in snapshots_by_name.items()
        if snapshots.count
    }
    jobs = [partial(backfill, dimension) for dimension in DIMENSIONS]
    jobs.append(partial(ensure_calendar, draft, options.calendar))
    jobs.append(partial(log_load, draft, watermarks))
    run_together(warehouse.spark, jobs)
    return draft.publish()


def versions_of(source: Source, dimension: Dimension) -> DataFrame:
    """Return the Type 2 versions that a backfill would store, without surrogate keys."""
    deltas = dimension.states(source).deltas()
    empty_df = dimension.no_versions(deltas.sparkSession)
    return scd2.build_new_versions(empty_df, deltas, dimension.spec(source))


def build_scd1_rows(source: Source, dimension: Dimension) -> DataFrame:
    """Return the Type 1 rows that a backfill would store."""
    return scd1.replay_deltas(dimension.states(source).deltas(), dimension.spec(source))


def _get_snapshots_by_dimension(
    source: Source, warehouse: Warehouse, mode: LoadMode
) -> dict[str, TableSnapshots]:
    incremental_dims = mode.incremental_dimensions
    results = run_together(
        warehouse.spark, [partial(dim.states, source) for dim in incremental_dims]
    )
    return {
        dim.name: snapshots
        for dim, snapshots in zip(incremental_dims, results, strict=True)
    }
