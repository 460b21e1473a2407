"""Queries that edit and export the source inventory table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import instant
from starloom.operators.edits import DELETE, INSERT, RESTORE, UPDATE
from starloom.operators.ordering import rank_rows, with_file_positions
from starloom.plans.source_edits import INVENTORY_EDITOR, edit_inventory
from starloom.queries.common import (
    RECENT_CHANGES_SINCE,
    create_scratch_warehouse,
    publish,
    read_table,
    read_tables,
)
from starloom.schema.source import (
    EDITED_INVENTORY,
    EXPORTED_INVENTORY,
    INVENTORY,
    INVENTORY_EDIT,
)


def apply_inventory_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory after the submitted inserts, updates, soft deletes and restores."""
    return _run_inventory_edits(spark, source_dir, only_kind=None)


def insert_with_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory after inserts, which get the next available IDs and the edit timestamp."""
    return _run_inventory_edits(spark, source_dir, INSERT)


def update_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory after the submitted film or store updates."""
    return _run_inventory_edits(spark, source_dir, UPDATE)


def soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory after soft deletes, which mark rows as deleted without removing them."""
    return _run_inventory_edits(spark, source_dir, DELETE)


def restore_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory after restores, which are timestamped so the next load picks them up."""
    return _run_inventory_edits(spark, source_dir, RESTORE)


def rejected_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the submitted edits that cannot be applied, with the rejection reason for each."""
    return INVENTORY_EDITOR.rejected(
        *read_tables(spark, source_dir, INVENTORY, INVENTORY_EDIT)
    )


def inventory_changed_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return recently changed inventory, latest first. Timestamp ties share a ``position``."""
    inventory_df = read_table(spark, source_dir, INVENTORY)
    changed_df = inventory_df.filter(
        F.col("last_update") >= instant(RECENT_CHANGES_SINCE)
    )
    ranked_df = rank_rows(changed_df, "last_update", "position", descending=True)
    return ranked_df.orderBy("position", "inventory_id")


def inventory_sorted_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the inventory sorted by ID and return each row with its ``position`` in the files."""
    sorted_df = read_table(spark, source_dir, INVENTORY).orderBy("inventory_id")
    exported_df = publish(
        create_scratch_warehouse(spark), EXPORTED_INVENTORY, sorted_df
    )
    return with_file_positions(exported_df, "position")


def _run_inventory_edits(
    spark: SparkSession, source_dir: str, only_kind: str | None
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    inventory_df, edits_df = read_tables(spark, source_dir, INVENTORY, INVENTORY_EDIT)
    with warehouse.publishing() as draft:
        edit_inventory(draft, inventory_df, edits_df, only_kind)
    return warehouse.read(EDITED_INVENTORY)
