"""Streaming jobs for source snapshots and inventory edits."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.reach import BatchKeyRanges
from starloom.plans.dimensions import Dimension
from starloom.plans.snapshots import merge_arrived_states
from starloom.plans.source_edits import INVENTORY_EDITOR
from starloom.schema.source import EDITED_INVENTORY
from starloom.schema.staging import NET_EDITS
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import publish_batches

_EDITED_INVENTORY_BY_ID = EDITED_INVENTORY.by_range_of("inventory_id")


def merge_snapshots(
    snapshots: DataFrame,
    lookups: Source,
    warehouse: Warehouse,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Merge a time-ordered stream of source snapshots into an SCD Type 2 dimension.

    The result does not depend on micro-batch boundaries; see ``merge_arrived_states``.
    """

    def merge_batch(draft: Draft, batch_df: DataFrame) -> None:
        merge_arrived_states(draft, lookups, [(dimension, batch_df)])

    return publish_batches(
        snapshots, warehouse, f"merge_{dimension.name}_snapshots", merge_batch, every
    )


def apply_edits(
    edits: DataFrame,
    inventory: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a stream of updates, soft deletes and restores to a working copy of ``inventory``.

    A separate table tracks the latest edit to each column, so late or duplicate edits give the
    same result as in-order delivery. Each batch reads and rewrites only the id range partitions
    that it affects.
    """
    if not warehouse.latest().has(_EDITED_INVENTORY_BY_ID):
        with warehouse.publishing() as initial_draft:
            initial_draft.replace(_EDITED_INVENTORY_BY_ID, inventory)

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        with materialized(INVENTORY_EDITOR.net_changes(batch_df)) as changes_df:
            ranges = BatchKeyRanges.of(changes_df, "inventory_id").ranges
            draft.arrange(NET_EDITS)
            draft.arrange(_EDITED_INVENTORY_BY_ID)
            net_edits_df = INVENTORY_EDITOR.combine(
                draft.read(NET_EDITS, ranges), changes_df
            )
            edited_df = INVENTORY_EDITOR.apply_net_changes(
                draft.read(_EDITED_INVENTORY_BY_ID, ranges), net_edits_df
            )
            writes = [
                lambda: draft.replace_partitions(NET_EDITS, net_edits_df, ranges),
                lambda: draft.replace_partitions(
                    _EDITED_INVENTORY_BY_ID, edited_df, ranges
                ),
            ]
            run_together(draft.spark, writes)

    return publish_batches(edits, warehouse, "apply_edits", upsert_batch, every)
