"""Audit tables for records that a job rejected, dropped or corrected."""

from starloom.schema import core, source
from starloom.schema.table import ID, Table

# ``key_value`` is the duplicate or orphaned key; it is null for not-null violations.
VIOLATIONS = Table(
    "audit.violations",
    {
        "rule": "string",
        "table_name": "string",
        "column_name": "string",
        "key_value": ID,
        "row_count": "bigint",
    },
    nullable=("key_value",),
)

REJECTED_EDITS = source.INVENTORY_EDIT.named("audit.rejected_edits").with_columns(
    reason="string"
)

DROPPED_FACTS = Table(
    "audit.dropped_facts",
    {"fact": "string", "source_id": ID, "reason": "string", "source_rows": "bigint"},
)


def fact_changes_table(fact_table: Table) -> Table:
    """Define the audit table of facts the latest correction added or removed, with row counts."""
    columns = {
        **fact_table.without(fact_table.key).columns,
        "rows_before": "bigint",
        "rows_after": "bigint",
    }
    return Table(
        f"{fact_table.name.replace('core.', 'audit.')}_changes",
        columns,
        fact_table.nullable,
    )


PAYMENT_FACT_CHANGES = fact_changes_table(core.FACT_PAYMENT)
