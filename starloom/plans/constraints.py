"""The key constraints that a draft must meet before it is published."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import ConstraintViolation
from starloom.operators.bitmaps import BitmapKeySet
from starloom.operators.checks import repeated_keys
from starloom.operators.unions import union_all
from starloom.schema.table import Table
from starloom.sources.warehouse import Release

# Bitmaps for this many consecutive keys take about a million rows, small enough to broadcast.
_MAX_BROADCAST_KEYS = 1 << 28


def find_unique_violations(
    df: DataFrame, table: Table, column: str | None = None
) -> DataFrame:
    """Find duplicate values of ``column`` in ``df``. Defaults to the key column of ``table``."""
    column = column or table.key
    return _label_violations(repeated_keys(df, column), "unique", table, F.lit(column))


def find_foreign_key_violations(
    release: Release, table: Table, df: DataFrame | None = None
) -> DataFrame:
    """Find foreign key values with no parent row, in ``df`` if given or else in the whole table.

    All keys are aggregated in one pass before the join, so a hot key is joined only once.
    Where possible, a bitmap filters out known keys first, so they are never shuffled.
    """
    fk_columns = list(table.foreign_keys)
    stack_args = ", ".join(
        f"{index}, bigint(`{name}`)" for index, name in enumerate(fk_columns)
    )
    child_keys = (
        (release.read(table) if df is None else df)
        .selectExpr(f"stack({len(fk_columns)}, {stack_args}) AS (column_no, key_value)")
        .filter("key_value IS NOT NULL")
    )
    parent_keys = union_all(
        release.read(parent).selectExpr(
            f"{index} column_no", f"bigint({parent.key}) key_value"
        )
        for index, parent in enumerate(table.foreign_keys.values())
    )
    max_keys = [release.highest_key(parent) for parent in table.foreign_keys.values()]
    if sum(max_keys) <= _MAX_BROADCAST_KEYS:
        stride = max(max_keys) + 1
        bit_position = F.expr(
            f"if(key_value BETWEEN 0 AND {stride - 1}, key_value, NULL)"
        )
        bit_position += F.col("column_no").cast("long") * stride
        parent_bitmap = BitmapKeySet.of(
            parent_keys.withColumn("place", bit_position), "place"
        )
        child_keys = parent_bitmap.join(
            child_keys.withColumn("place", bit_position), "left_anti"
        )
    key_counts = child_keys.groupBy("column_no", "key_value").agg(
        F.count("*").alias("row_count")
    )
    orphan_keys = key_counts.join(parent_keys, ["column_no", "key_value"], "left_anti")
    return _label_violations(
        orphan_keys, "foreign_key", table, F.lit(fk_columns)[F.col("column_no")]
    )


def refuse(check_results: Iterable[DataFrame]) -> None:
    """Raise ``ConstraintViolation`` if any check finds a violation. All checks run as one query."""
    violations = union_all(check_results)
    violation_counts = (
        violations.groupBy("table_name", "column_name", "rule").count().collect()
    )
    if violation_counts:
        summary = "; ".join(
            f"{count} value(s) of {table}.{column} break the {rule} constraint"
            for table, column, rule, count in sorted(violation_counts)
        )
        raise ConstraintViolation(summary, violations)


def _label_violations(
    violations: DataFrame, rule: str, table: Table, column: Column
) -> DataFrame:
    return violations.withColumn("column_name", column).selectExpr(
        f"'{rule}' AS rule",
        f"'{table.name}' table_name",
        "column_name",
        "key_value",
        "row_count",
    )
