"""Batch and streaming readers for Parquet source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.schema.table import Table, to_ddl
from starloom.sources.base import Source


@dataclass(frozen=True)
class ParquetSource(Source):
    """A source that reads each table from a ``<table>.parquet`` file or directory in ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema to avoid opening files for schema inference."""
        reader = self.spark.read.schema(to_ddl(table.columns))
        return reader.parquet(f"{self.folder}/{table.name}.parquet")

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's existing and newly arriving files, oldest first."""
        reader = self.spark.readStream.schema(to_ddl(table.columns))
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only through a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")
