"""Apply a batch of row edits to a table with ``last_update`` and ``deleted`` timestamps.

Each edit has an ``edit_id``, an ``edited_at`` timestamp, an ``edit_kind``, the target row's key,
and new values, where null means "not provided". Edits are ordered by timestamp, then ID.

Edits do not depend on a row's current values, so each column is last-write-wins. A key's edits
therefore aggregate to a single row. Partial aggregation combines any number of them before the
shuffle, and the result is unaffected by duplicate or out-of-order edits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import with_sequential_keys

INSERT, UPDATE, DELETE, RESTORE = KINDS = ("insert", "update", "delete", "restore")


def is_edit_kind(*kinds: str) -> Column:
    """Check whether ``edit_kind`` exactly matches one of ``kinds``."""
    return F.col("edit_kind").isin(*kinds)


@dataclass(frozen=True)
class TableEditor:
    """Edits the ``attributes`` of rows identified by an integer ``key``."""

    key: str
    attributes: tuple[str, ...]

    def apply(self, table: DataFrame, edits: DataFrame) -> DataFrame:
        """Apply edits of all kinds to the table. A batch cannot edit the rows that it inserts."""
        return self.change(table, edits).unionByName(self.new_rows(table, edits))

    def change(self, table: DataFrame, edits: DataFrame) -> DataFrame:
        """Apply the batch's updates, soft deletes and restores to the table.

        Updates and restores set ``last_update`` so that the next load extracts the row. A soft
        delete sets only ``deleted``, which extraction also checks.
        """
        return self.apply_net_changes(table, self.net_changes(edits))

    def new_rows(self, table: DataFrame, edits: DataFrame) -> DataFrame:
        """Build one active row per valid insert, with sequential keys above the table's maximum."""
        max_key = table.agg(F.max(self.key)).first()[0] or 0
        inserts = edits.filter(is_edit_kind(INSERT) & self._flaw().isNull())
        inserts = inserts.select("edited_at", "edit_id", *self.attributes).distinct()
        return with_sequential_keys(
            inserts, self.key, ["edited_at", "edit_id"], max_key
        ).selectExpr(
            self.key,
            *self.attributes,
            "edited_at AS last_update",
            "CAST(NULL AS timestamp_ntz) AS deleted",
        )

    def net_changes(self, edits: DataFrame) -> DataFrame:
        """Return one row per edited key, with each column's latest edit as ``new_<column>``."""
        assignments = {
            name: (is_edit_kind(UPDATE) & F.isnotnull(name), F.col(name))
            for name in self.attributes
        }
        edited_at = F.col("edited_at")
        assignments["last_update"] = (is_edit_kind(UPDATE, RESTORE), edited_at)
        assignments["deleted"] = (
            is_edit_kind(DELETE, RESTORE),
            F.when(is_edit_kind(DELETE), edited_at),
        )
        latest_exprs = (
            F.max(
                F.when(
                    condition, F.struct("edited_at", "edit_id", value.alias("value"))
                )
            ).alias(f"new_{name}")
            for name, (condition, value) in assignments.items()
        )
        changes = edits.filter(~is_edit_kind(INSERT) & self._flaw().isNull())
        return changes.groupBy(self.key).agg(*latest_exprs)

    def combine(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge the net changes of two batches, which may be passed in either order."""
        latest_exprs = (
            F.max(name).alias(name) for name in left.columns if name != self.key
        )
        return left.unionByName(right).groupBy(self.key).agg(*latest_exprs)

    def apply_net_changes(self, table: DataFrame, net_changes: DataFrame) -> DataFrame:
        """Update the table's rows with the output of ``net_changes``."""
        updated = table.join(net_changes, self.key, "left").withColumns(
            {
                name: F.expr(f"if(new_{name} IS NULL, {name}, new_{name}.value)")
                for name in (*self.attributes, "last_update", "deleted")
            }
        )
        return updated.select(table.columns)

    def rejected(self, table: DataFrame, edits: DataFrame) -> DataFrame:
        """Return the distinct edits that cannot be applied, each with a rejection ``reason``."""
        existing_keys = table.select(self.key, F.lit(True).alias("_known"))
        unknown_key = F.when(~is_edit_kind(INSERT) & F.isnull("_known"), "unknown_key")
        validated = edits.join(existing_keys, self.key, "left").select(
            *edits.columns, F.coalesce(self._flaw(), unknown_key).alias("reason")
        )
        return validated.filter("reason IS NOT NULL").distinct()

    def _flaw(self) -> Column:
        """Return an edit's validation error, or null if valid. Does not check the target table."""
        non_null_count = sum(F.isnotnull(name).cast("int") for name in self.attributes)
        return (
            F.when(~is_edit_kind(*KINDS).eqNullSafe(True), "unknown_kind")
            .when(
                is_edit_kind(INSERT),
                F.when(non_null_count < len(self.attributes), "missing_value"),
            )
            .when(F.isnull(self.key), "missing_key")
            .when(is_edit_kind(UPDATE) & (non_null_count == 0), "missing_value")
        )
