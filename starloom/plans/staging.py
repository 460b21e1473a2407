"""Extract data from a source system into the staging tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.reach import BatchKeyRanges
from starloom.operators.watermarks import build_log_entries, read_watermarks
from starloom.schema import source as source_tables
from starloom.schema import staging
from starloom.schema.table import Table
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.warehouse import Draft, Release

# Minimum average rows per output file required to write without repartitioning.
_MIN_ROWS_PER_FILE = 32_768
# Checksums are compared per block of 2^4 consecutive keys before being compared per key.
_RUN_BITS = 4


@dataclass(frozen=True)
class StagedSource(Source):
    """A source backed by the staging tables, so downstream steps never reread the source system."""

    release: Release

    def read(self, table: Table) -> DataFrame:
        """Read the staged rows for the given source table."""
        return self.release.read(staging.TABLES_BY_SOURCE_NAME[table.name])


def stage_whole(draft: Draft, source: Source, tables: Sequence[Table]) -> None:
    """Overwrite each staging table with a full extract of its source, cast to the staging schema."""

    def extract_full(table: Table) -> None:
        draft.replace(table, source.read(_get_source_table(table)))

    run_together(draft.spark, [partial(extract_full, table) for table in tables])


def stage_changes(
    draft: Draft, source: Source, tables: Sequence[Table], run_time: datetime
) -> None:
    """Overwrite each staging table with the rows changed since its watermark, and log this load.

    The load is logged even if nothing changed. The log is part of the draft, so the watermarks
    advance only if everything else in the draft is published too.
    """
    table_names = [table.name for table in tables]
    if not table_names:
        return
    watermarks = read_watermarks(draft.read(staging.LOAD_LOG), table_names)

    def extract_changes(table: Table) -> None:
        draft.replace(
            table, source.read_changes(_get_source_table(table), watermarks[table.name])
        )

    jobs = [partial(extract_changes, table) for table in tables]
    jobs.append(partial(log_load, draft, dict.fromkeys(table_names, run_time)))
    run_together(draft.spark, jobs)


def restage(draft: Draft, source: Source, table: Table, key: str) -> DataFrame:
    """Sync a table range-partitioned on ``key`` with its source and return the changed keys.

    Intended for sources without a reliable change timestamp. Per-partition checksums require a scan
    of both sides but almost no shuffle, and only changed partitions are overwritten. Within those,
    only the small key blocks whose checksums differ are compared key by key.
    """
    draft.arrange(table)
    source_df = table.conform(source.read(_get_source_table(table)))
    partition_expr = F.expr(table.partition_by)
    if not draft.folders(table):
        return draft.replace(
            table, source_df, _would_write_small_files(source_df, partition_expr)
        ).select(key)
    changed_partitions = [
        row[0]
        for row in _find_changed_groups(
            source_df, draft.read(table), partition_expr
        ).collect()
    ]
    if not changed_partitions:
        return source_df.select(key).limit(0)
    before_df = draft.read(table, changed_partitions)
    incoming_df = source_df.filter(partition_expr.isin(changed_partitions))
    after_df = draft.replace_partitions(
        table,
        incoming_df,
        changed_partitions,
        _would_write_small_files(incoming_df, partition_expr),
    )
    block_id = F.shiftright(key, _RUN_BITS)
    changed_blocks = BatchKeyRanges.of(
        _find_changed_groups(after_df, before_df, block_id).toDF("_run"), "_run"
    )
    candidate_dfs = (
        changed_blocks.narrow(df.withColumn("_run", block_id)).drop("_run")
        for df in (after_df, before_df)
    )
    return _find_changed_groups(*candidate_dfs, F.col(key)).toDF(key)


def log_load(draft: Draft, load_times: Mapping[str, datetime]) -> None:
    """Advance the watermarks of the given staging tables in a single append to the load log."""
    draft.append(staging.LOAD_LOG, build_log_entries(draft.spark, load_times))


def import_load_log(draft: Draft, source: Source) -> None:
    """Import an existing warehouse's load log so that extraction resumes from its watermarks."""
    draft.replace(staging.LOAD_LOG, source.read(source_tables.LOAD_LOG))


def _would_write_small_files(df: DataFrame, partition_expr: Column) -> bool:
    """Return whether a partitioned write without repartitioning would produce small files."""
    task_partitions_df = df.select(F.spark_partition_id(), partition_expr).toDF(
        "task", "part"
    )
    [avg_rows_per_file] = (
        task_partitions_df.groupBy("task", "part").count().agg(F.avg("count")).first()
    )
    return (avg_rows_per_file or 0) < _MIN_ROWS_PER_FILE


def _find_changed_groups(
    left_df: DataFrame, right_df: DataFrame, group_expr: Column
) -> DataFrame:
    """Return the groups whose checksums differ between the DataFrames, counting duplicate rows."""
    checksum = F.xxhash64(*left_df.columns).cast("decimal(19,0)")
    signed_checksums_df = left_df.select(group_expr, checksum).union(
        right_df.select(group_expr, -checksum)
    )
    net_checksums_df = (
        signed_checksums_df.toDF("group", "checksum")
        .groupBy("group")
        .agg(F.sum("checksum").alias("net"))
    )
    return net_checksums_df.filter("net != 0").select("group")


def _get_source_table(staging_table: Table) -> Table:
    """Return the source table for a staging table, restricted to the staged columns."""
    source_table = next(
        t
        for t in source_tables.LOADED_TABLES
        if staging.TABLES_BY_SOURCE_NAME[t.name].name == staging_table.name
    )
    return source_table.without(
        *(source_table.columns.keys() - staging_table.columns.keys())
    )
