"""Deterministic surrogate key generation. Each function assigns keys greater than ``after``.

If keys only need to be unique, as in fact tables, ``Table.generates_key`` is cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ordering import number_rows

# Use more buckets than a large cluster has cores so that no bucket becomes a bottleneck.
_NUM_KEY_BUCKETS = 65_536


def with_deterministic_keys(
    df: DataFrame, output_col: str, unique_cols: Sequence[str], after: int = 0
) -> DataFrame:
    """Add non-consecutive surrogate keys for a dimension. Requires one shuffle.

    Rows are hashed into buckets by ``unique_cols``, which together must identify a row. Keys are
    interleaved: bucket ``b`` gets ``b + 1``, ``b + 1 + num_buckets`` and so on, so no bucket
    depends on another's row count.
    """
    bucket = F.pmod(F.xxhash64(*unique_cols), F.lit(_NUM_KEY_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_cols))
        .cast("long")
        - 1
    )
    return df.withColumn(
        output_col, row_index * _NUM_KEY_BUCKETS + bucket + (after + 1)
    )


def with_sequential_keys(
    df: DataFrame, output_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive keys in the given order, like a SQL sequence. Requires a sort and a write."""
    return number_rows(df, order_by, output_col, after)
