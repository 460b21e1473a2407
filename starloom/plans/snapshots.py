"""Merge source snapshots that arrive across multiple batches.

A snapshot's delta is extracted using the previous snapshot's time as the watermark, and its rows
are independent. Any subset can therefore be merged on arrival, provided no row is merged twice.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import StateOutOfOrder
from starloom.functions.times import BEGINNING_OF_TIME, instant
from starloom.operators.reach import BatchKeyRanges
from starloom.operators.states import TableSnapshots
from starloom.plans.dimensions import Dimension, increment_load_count, merge_versions
from starloom.schema.staging import LOAD_LOG, get_merged_rows_table
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.literals import create_literal_df
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import Draft


def merge_arrived_states(
    draft: Draft, lookups: Source, batches: Sequence[tuple[Dimension, DataFrame]]
) -> None:
    """Merge incoming snapshot rows into each Type 2 dimension, and log each new snapshot.

    A batch may complete the latest snapshot and include any number of later ones, the last of which
    may be partial. Redelivered rows are deduplicated, and snapshots covered by loads before the
    first call are skipped. Raises ``StateOutOfOrder`` if a change arrives after a later snapshot.
    """
    merge_jobs = [
        partial(_merge_snapshots, draft, dimension, lookups, rows)
        for dimension, rows in batches
    ]
    if log_entries := [
        entry for entries in run_together(draft.spark, merge_jobs) for entry in entries
    ]:
        draft.append(
            LOAD_LOG,
            create_literal_df(draft.spark, log_entries, LOAD_LOG.columns).coalesce(1),
        )


def _merge_snapshots(
    draft: Draft, dimension: Dimension, lookups: Source, rows: DataFrame
) -> list[tuple[str, datetime]]:
    table_name = dimension.staged.name
    key = dimension.natural_key
    merged_rows_table = get_merged_rows_table(dimension.staged)
    log_df = draft.read(LOAD_LOG).filter(F.col("table_name") == table_name)
    logged_times = sorted({row.update_dt for row in log_df.collect()})
    if initial_load_count := draft.marks.setdefault(
        f"{merged_rows_table.name}.after_load", len(logged_times)
    ):
        rows = rows.filter(
            F.col("snapshot_ts") > instant(logged_times[initial_load_count - 1])
        )
    if not (batch_times := TableSnapshots.of(rows).times):
        return []
    new_times = sorted(set(batch_times) - set(logged_times))
    if new_times and logged_times and new_times[0] < logged_times[-1]:
        raise StateOutOfOrder(
            f"the {dimension.name} state of {new_times[0]} came after a later one"
        )

    all_times = [*logged_times, *new_times]
    load_offset = all_times.index(batch_times[0])
    snapshots = TableSnapshots(
        rows,
        tuple(all_times[load_offset:]),
        None,
        [BEGINNING_OF_TIME, *all_times][load_offset],
    )
    deltas = snapshots.deltas().withColumn("load_no", F.col("load_no") + load_offset)
    key_ranges = BatchKeyRanges.of(deltas, key)
    processed_df = key_ranges.narrow(
        draft.read(merged_rows_table, key_ranges.ranges).filter(
            F.col("load_no") > load_offset
        )
    )
    with materialized(
        deltas.distinct().join(processed_df, [key, "load_no"], "left_anti")
    ) as unprocessed_df:
        late_df = unprocessed_df.filter(F.col("load_no") < len(logged_times))
        if load_offset + 1 < len(logged_times) and not late_df.isEmpty():
            raise StateOutOfOrder(
                f"changes to {dimension.name} came after a later state"
            )
        writes = [
            partial(
                merge_versions,
                draft,
                dimension,
                lookups,
                unprocessed_df,
                key_ranges.ranges,
            ),
            partial(draft.append, merged_rows_table, unprocessed_df),
        ]
        run_together(draft.spark, writes)
    increment_load_count(draft, dimension, len(new_times))
    return [(table_name, ts) for ts in new_times]
