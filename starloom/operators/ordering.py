"""Order-dependent operators that avoid sending a whole table or key to a single task.

A window function processes each window partition in one task. These operators instead
range-partition the rows, process the partitions in parallel, and carry one summary row from each
partition into later ones. Range boundaries are sampled and vary between runs, so the partitions
are materialized once and all later steps read those files.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.skew import HotKeys
from starloom.sources.literals import create_literal_df
from starloom.sources.scratch import materialize


def sort_with_salt(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, salting the sort key to spread skewed values across tasks.

    Ties are broken by the source partition ID, which, unlike a random salt, is stable across
    task retries.
    """
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*order_by, "_origin").drop("_origin")


def with_file_positions(
    parquet_df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Number the rows of one Parquet directory from ``after + 1``, in file name order."""
    with_offsets = _with_file_offsets(parquet_df, weight=F.lit(1))
    return with_offsets.select(
        *parquet_df.columns, F.expr(f"_earlier + _row + {after + 1}L").alias(output_col)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Number all rows from ``after + 1`` without gaps, like ``row_number`` over the whole table."""
    return with_file_positions(
        materialize(sort_with_salt(df, order_by)), output_col, after
    )


def rank_rows(
    df: DataFrame, column: str, output_col: str, descending: bool = False
) -> DataFrame:
    """Add a 1-based rank with gaps after ties, like ``rank`` over the whole table.

    Nulls sort as the largest value: last in ascending order and first in descending order.
    """
    sort_order = (
        F.desc_nulls_first("_value") if descending else F.asc_nulls_last("_value")
    )
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("_rows"))
    counts = _with_file_offsets(
        materialize(counts.orderBy(sort_order)), weight=F.col("_rows")
    )
    running_count = F.sum("_rows").over(Window.partitionBy("_file").orderBy(sort_order))
    ranks = counts.select(
        "_value", (F.expr("_earlier - _rows + 1") + running_count).alias(output_col)
    )
    # Join on a hash so that values of any type, including nulls, can be salted.
    hashed = df.withColumn("_hash", F.xxhash64(column))
    ranks = ranks.withColumn("_hash", F.xxhash64("_value"))
    join_condition = F.col(column).eqNullSafe(F.col("_value"))
    ranked = HotKeys.find(hashed, "_hash").join(
        hashed, ranks, "_hash", condition=join_condition
    )
    return ranked.drop("_value", "_hash")


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over each key's preceding rows, or null for its first row.

    ``key`` must not be null, and ``order_by`` must be unique within each key. Handles any amount
    of key skew, and falls back to a plain window function when there are no hot keys.
    """
    if not HotKeys.find(df, key)[key]:
        preceding_window = _preceding_rows_frame(
            Window.partitionBy(key).orderBy(*order_by)
        )
        return df.withColumn(output_col, F.max(value_col).over(preceding_window))

    partitioned = df.repartitionByRange(key, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)

    # Only a partition's first and last keys can span other partitions. That leaves at most two
    # summary rows per partition, few enough to broadcast.
    key_value = F.struct(key, value_col)
    boundaries = partitioned.groupBy("_range").agg(
        F.array(F.min(key_value), F.max(key_value)).alias("_ends")
    )
    boundaries = boundaries.select("_range", F.inline("_ends")).groupBy("_range", key)
    cross_partition_window = _preceding_rows_frame(
        Window.partitionBy(key).orderBy("_range")
    )
    carryover = boundaries.agg(F.max(value_col).alias(value_col)).select(
        "_range", key, F.max(value_col).over(cross_partition_window).alias("_carried")
    )

    local_window = _preceding_rows_frame(
        Window.partitionBy("_range", key).orderBy(*order_by)
    )
    preceding_max = F.greatest("_carried", F.max(value_col).over(local_window))
    joined = partitioned.join(F.broadcast(carryover), ["_range", key], "left")
    return joined.select(*df.columns, preceding_max.alias(output_col))


def _with_file_offsets(parquet_df: DataFrame, weight: Column) -> DataFrame:
    """Add ``_file``, ``_row`` (index in the file) and ``_earlier`` (prior files' total weight)."""
    with_metadata = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    file_weights = dict(with_metadata.groupBy("_file").agg(F.sum(weight)).collect())
    # Sort by name length first so that part-100000 comes after part-99999.
    files = sorted(file_weights, key=lambda file: (len(file), file))
    offsets = zip(
        files, accumulate(map(file_weights.get, files), initial=0), strict=False
    )
    schema = {"_file": "string", "_earlier": "bigint"}
    return with_metadata.join(
        create_literal_df(parquet_df.sparkSession, offsets, schema), "_file"
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
