"""Incremental extraction by high-water mark.

A table's watermark is the time of its last load, by the warehouse's clock. A change is extracted
only if its source timestamp is at or after the watermark, so backdated changes and hard deletes
are missed; ``operators.states`` detects those.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import BEGINNING_OF_TIME, instant
from starloom.sources.literals import create_literal_df


def read_watermarks(
    load_log: DataFrame, table_names: Sequence[str]
) -> dict[str, datetime]:
    """Return each table's latest logged load time, or ``BEGINNING_OF_TIME`` if it has none.

    The values are collected to the driver so that extraction filters can use them as literals,
    which allows predicate pushdown to the source.
    """
    entries = load_log.filter(F.col("table_name").isin(*table_names))
    watermarks = dict(entries.groupBy("table_name").agg(F.max("update_dt")).collect())
    return {name: watermarks.get(name, BEGINNING_OF_TIME) for name in table_names}


def summarize_load_log(load_log: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Return one row per given table, with its ``watermark`` and ``log_rows`` count."""
    tables_df = create_literal_df(
        load_log.sparkSession, zip(table_names), {"table_name": "string"}
    )
    entries = tables_df.join(load_log, "table_name", "left")
    return entries.groupBy("table_name").agg(
        F.coalesce(F.max("update_dt"), instant(BEGINNING_OF_TIME)).alias("watermark"),
        F.count("update_dt").alias("log_rows"),
    )


def build_log_entries(
    spark: SparkSession, load_times: Mapping[str, datetime]
) -> DataFrame:
    """Build a single-partition DataFrame with one load log entry per given table."""
    if any(load_time.tzinfo is not None for load_time in load_times.values()):
        raise ValueError(
            "load times are wall-clock times without a zone, like the source's stamps"
        )
    schema = {"table_name": "string", "update_dt": "timestamp_ntz"}
    return create_literal_df(spark, load_times.items(), schema).coalesce(1)
