"""Tests for bulk edits to the inventory table."""

from datetime import datetime

import pytest

from starloom.plans.source_edits import INVENTORY_EDITOR, edit_inventory
from starloom.schema.audit import REJECTED_EDITS
from starloom.schema.source import EDITED_INVENTORY, INVENTORY, INVENTORY_EDIT
from starloom.sources.literals import create_literal_df
from starloom.sources.parquet import ParquetSource
from tests.support.compare import collect_sorted_rows

OLD, MON, TUE, WED = datetime(2022, 1, 1), *(
    datetime(2023, 1, day) for day in (2, 3, 4)
)


@pytest.fixture
def edit(spark, warehouse):
    def apply_edits(inventory_rows, edits, only_kind=None):
        draft = warehouse.draft()
        inventory_df = create_literal_df(spark, inventory_rows, INVENTORY.columns)
        edits_df = create_literal_df(spark, edits, INVENTORY_EDIT.columns)
        edit_inventory(draft, inventory_df, edits_df, only_kind)
        rejected = collect_sorted_rows(draft.read(REJECTED_EDITS), "edit_id", "reason")
        return collect_sorted_rows(draft.read(EDITED_INVENTORY)), rejected

    return apply_edits


def test_applies_latest_edit_per_column_by_timestamp_then_id(edit):
    edits = [
        (1, WED, "update", 1, None, 30),
        (9, MON, "update", 1, 11, 10),
        (3, TUE, "update", 1, 13, None),
        (2, TUE, "update", 1, 12, 20),
        (4, MON, "delete", 2, None, None),
        (5, MON, "restore", 2, 99, None),
        (6, MON, "restore", 3, None, None),
        (7, TUE, "delete", 3, None, None),
    ]
    inventory_rows, rejected = edit(
        [(n, 1, 1, OLD, None) for n in (1, 2, 3, 4)], edits + edits[:3]
    )
    assert inventory_rows == [
        (1, 13, 30, WED, None),
        (2, 1, 1, MON, None),
        (3, 1, 1, MON, TUE),
        (4, 1, 1, OLD, None),
    ]
    assert rejected == []


def test_inserts_into_empty_table_start_at_id_one_and_are_not_editable_in_same_batch(
    edit,
):
    duplicate_insert = (1, TUE, "insert", 77, 5, 5)
    edits = [
        duplicate_insert,
        duplicate_insert,
        (2, MON, "insert", None, 6, 6),
        (3, WED, "delete", 1, None, None),
    ]
    assert edit([], edits) == (
        [(1, 6, 6, MON, None), (2, 5, 5, TUE, None)],
        [(3, "unknown_key")],
    )


def test_rejects_invalid_edits_without_changing_inventory(edit):
    inventory_rows = [(1, 1, 1, OLD, None)]
    edits = [
        (1, MON, "UPDATE", 1, 2, 2),
        (2, MON, "insert", None, 2, None),
        (3, MON, "update", 1, None, None),
        (4, MON, "delete", None, None, None),
    ]
    expected_rejections = [
        (1, "unknown_kind"),
        (2, "missing_value"),
        (3, "missing_value"),
        (4, "missing_key"),
    ]
    assert edit(inventory_rows, edits * 2) == (inventory_rows, expected_rejections)


def test_rejects_unknown_edit_kind_filter(edit):
    with pytest.raises(ValueError, match="unknown kind"):
        edit([], [], only_kind="transfer")


def test_applying_changes_is_idempotent(spark, awkward_dir):
    source = ParquetSource(spark, awkward_dir)
    inventory_df = source.read(INVENTORY)
    edits_df = source.read(INVENTORY_EDIT)
    updated_df = INVENTORY_EDITOR.change(inventory_df, edits_df)
    assert (
        collect_sorted_rows(INVENTORY_EDITOR.change(updated_df, edits_df))
        == collect_sorted_rows(updated_df)
        != collect_sorted_rows(inventory_df)
    )
