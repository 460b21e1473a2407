"""Bulk edits to the source inventory table. Results go to a working copy, not to the source."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.operators.edits import INSERT, KINDS, TableEditor, is_edit_kind
from starloom.schema.audit import REJECTED_EDITS
from starloom.schema.source import EDITED_INVENTORY
from starloom.session import run_together
from starloom.sources.warehouse import Draft

INVENTORY_EDITOR = TableEditor(key="inventory_id", attributes=("film_id", "store_id"))


def edit_inventory(
    draft: Draft,
    inventory_df: DataFrame,
    edits_df: DataFrame,
    edit_kind: str | None = None,
) -> None:
    """Write the edited inventory, and write rejected edits to an audit table.

    If ``edit_kind`` is set, edits of any other kind are neither applied nor reported.
    """
    if edit_kind is not None:
        if edit_kind not in KINDS:
            raise ValueError(f"unknown kind of edit {edit_kind!r}; choose from {KINDS}")
        edits_df = edits_df.filter(is_edit_kind(edit_kind))
    apply_edits = (
        INVENTORY_EDITOR.apply
        if edit_kind in (None, INSERT)
        else INVENTORY_EDITOR.change
    )
    writes = [
        lambda: draft.replace(EDITED_INVENTORY, apply_edits(inventory_df, edits_df)),
        partial(
            draft.replace,
            REJECTED_EDITS,
            INVENTORY_EDITOR.rejected(inventory_df, edits_df),
        ),
    ]
    run_together(draft.spark, writes)
