"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import COMPACT_PARQUET, Folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below the folder named by ``spark.checkpoint.dir``.

    The paths of one application share a parent, which can be discarded once it has ended.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/starloom-{app_id}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, freezes any values that depend on partitioning, and gives Spark
    accurate size statistics for join planning.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "rows"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch directory on exit, for long-running jobs."""
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    materialized_df = _write_and_read(df, scratch_path)
    try:
        yield materialized_df
    finally:
        Folder(spark, scratch_path).remove()


@contextmanager
def bucketed(df: DataFrame, key: str, num_buckets: int) -> Iterator[DataFrame]:
    """Like ``materialized``, but bucketed so joins and aggregations on ``key`` avoid a shuffle.

    Spark keeps bucketing metadata only in its catalog, so the table is registered until exit.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    table_name = f"starloom_{uuid4().hex}"
    # Qualify the path, since the catalog would resolve a relative one under its own directory.
    writer = df.write.format("parquet").option(
        "path", Folder(spark, scratch_path).full_path()
    )
    try:
        writer.options(**COMPACT_PARQUET).bucketBy(num_buckets, key).sortBy(
            key
        ).saveAsTable(table_name)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        Folder(spark, scratch_path).remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()
