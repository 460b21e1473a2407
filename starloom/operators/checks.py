"""Data quality checks. Parquet does not enforce constraints, so these checks report violations."""

from collections import defaultdict
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.findings import explode_true_conditions
from starloom.operators.unions import union_all


def find_null_violations(
    df: DataFrame, key: str, required: Mapping[str, Column | bool]
) -> DataFrame:
    """Return the ``row_id`` and ``column_name`` of each null in a required column.

    ``required`` maps each column to the condition under which it must not be null.
    """
    null_checks = {
        name: F.isnull(name) & is_required for name, is_required in required.items()
    }
    return df.select(
        F.col(key).alias("row_id"),
        explode_true_conditions(null_checks).alias("column_name"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate ``key_value`` with its ``row_count``."""
    return _count_by(df, F.col(key)).filter("row_count > 1")


def find_orphan_keys(
    df: DataFrame, foreign_key: Column, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``key_value`` missing from the parent table, with its ``row_count``.

    Rows are aggregated before the join, so a hot key contributes only one row to it.
    """
    parent_keys = parent.selectExpr(f"bigint(`{parent_key}`) AS key_value")
    return _count_by(df.filter(foreign_key.isNotNull()), foreign_key).join(
        parent_keys, "key_value", "left_anti"
    )


def fits_length(column: str, max_length: int) -> Column:
    """Check that a string has at most ``max_length`` Unicode code points, including whitespace."""
    return F.length(column) <= max_length


def fits_bits(column: str, bit_width: int) -> Column:
    """Check that a value fits in a signed integer of the given bit width."""
    return F.col(column).between(-(2 ** (bit_width - 1)), 2 ** (bit_width - 1) - 1)


def fits_magnitude(column: str, limit: Decimal) -> Column:
    """Check that a number's absolute value is at most ``limit``."""
    return F.abs(column) <= F.lit(limit)


def count_limit_violations(
    df: DataFrame, constraints: Mapping[str, Column]
) -> DataFrame:
    """Count the ``checked`` values and ``violations`` for each ``column_name``."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("checked"),
            F.count_if(~is_valid).alias("violations"),
        )
        for name, is_valid in constraints.items()
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def profile(df: DataFrame) -> DataFrame:
    """Compute exact ``row_count``, ``null_count`` and ``distinct_count`` per ``column_name``."""
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    metrics = ("row_count", "null_count", "distinct_count")
    # Start from zero counts so that every column is reported even if the table is empty.
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS column_no", *(f"0L AS {metric}" for metric in metrics)
    )
    partial_counts = [
        _compute_partial_counts(df, names, dtype)
        for dtype, names in columns_by_type.items()
    ]
    sum_exprs = (F.sum(metric).alias(metric) for metric in metrics)
    totals = (
        union_all([zero_counts, *partial_counts]).groupBy("column_no").agg(*sum_exprs)
    )
    return totals.select(
        F.lit(df.columns)[F.col("column_no")].alias("column_name"), *metrics
    )


def _compute_partial_counts(df: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    """Compute partial counts that sum to the profile metrics for columns of one data type.

    IDs tend to be dense, so bigints are grouped into bitmaps of 64 consecutive values.
    """
    group_expr = "value"
    distinct_expr = "least(count(value), 1)"
    if dtype == "bigint":
        group_expr = "shiftright(value, 6)"
        distinct_expr = "bit_count(bit_or(shiftleft(1L, value & 63)))"
    stack_args = ", ".join(f"{df.columns.index(name)}, `{name}`" for name in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_no, value)"
    )
    partial_counts = unpivoted.groupBy(
        "column_no", F.expr(group_expr).alias("_group")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.expr(distinct_expr).alias("distinct_count"),
    )
    return partial_counts.drop("_group")


def _count_by(df: DataFrame, key_expr: Column) -> DataFrame:
    return df.groupBy(key_expr.cast("long").alias("key_value")).agg(
        F.expr("count(*) AS row_count")
    )
