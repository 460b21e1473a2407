"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches are merged in two levels, so that no task receives one from every input partition.
_FIRST_LEVEL_GROUPS = 512


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the values that occur in at least ``share`` of the rows, in one scan of all ``columns``.

    Returns every such value, and none with a frequency below ``share / 2``. The error in
    ``row_estimate`` is less than ``share / 4`` of ``table_rows``. All columns must have the same
    data type.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = df.groupBy(F.spark_partition_id() % _FIRST_LEVEL_GROUPS).agg(
        F.count("*").alias("table_rows"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}")
            for name in columns
        ),
    )
    top_k_exprs = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k}) AS {name}"
        )
        for name in columns
    )
    # Group by a constant so that an empty table, which has no sketch to combine, yields no row.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("table_rows").alias("table_rows"), *top_k_exprs
    )
    candidates = merged.unpivot(
        "table_rows", list(columns), "column_name", "top"
    ).selectExpr(
        "column_name", "inline(top) AS (key_value, row_estimate)", "table_rows"
    )
    return candidates.filter(
        F.col("row_estimate") >= 0.75 * share * F.col("table_rows")
    )
