"""Helpers for creating small DataFrames from in-memory values."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune joins and unions that use it."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).where("false")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    schema = create_empty_df(spark, columns).schema
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
