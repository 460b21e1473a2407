"""A set of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A *release* is a small JSON manifest that lists the folders of
each table, and creating that manifest is the only step that changes what readers see::

    <root>/tables/core.dim_staff/0000000007-<random>/part-*.parquet
    <root>/releases/0000000007.json

A job that fails before publishing leaves only unreferenced folders. Nothing is ever overwritten or
deleted, so a plan can safely read from the same table that it replaces.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from threading import Thread
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.errors import ConstraintViolation, PublishConflict
from starloom.operators.ordering import with_file_positions
from starloom.schema.audit import VIOLATIONS
from starloom.schema.table import Table, to_ddl, build_id_range_expr
from starloom.sources.files import COMPACT_PARQUET, Folder
from starloom.sources.literals import create_empty_df, create_literal_df
from starloom.sources.scratch import materialized

_PARTITION_COLUMN = "part"
# Compaction threshold: the number of folders in one partition at the same compaction level.
_CROWD = 8
_COMPACTED_SUFFIX = "-gathered"
# Timeout for the listener event that delivers a completed write's observed metrics.
_PATIENCE_SECONDS = 30


@dataclass
class StoredTable:
    """A table's entry in a release manifest. Folders are relative to the warehouse root."""

    columns: dict[str, str]
    folders: list[str]
    highest_key: int = 0
    partition_by: str | None = None
    key_ranges: list[int] = field(default_factory=list)


@dataclass
class Release:
    """A consistent snapshot of all tables. Release 0 is the empty warehouse.

    ``marks`` holds small metadata values that are committed atomically with the tables, such as
    the id of the last batch that a job applied.
    """

    spark: SparkSession
    root: str
    number: int
    tables: dict[str, StoredTable]
    marks: dict[str, int | str]
    _scans: dict[tuple, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self.tables

    def is_partitioned(self, table: Table) -> bool:
        """Return whether all of the table's rows were written with its declared partitioning."""
        stored = self._entry(table)
        return not stored.folders or (table.partition_by or "") == stored.partition_by

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders. If the folders are unchanged, so are the rows."""
        return list(self._entry(table).folders)

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read all stored columns of the table or the given partitions; empty if it is missing."""
        stored = self._entry(table)
        if partitions is None:
            return self._scan(stored.columns, stored.folders)
        return self._scan(stored.columns, self._folders_of(table, partitions))

    def read_beyond(self, other: Release, table: Table) -> DataFrame:
        """Read the folders absent from ``other``, a superset of the rows absent from it."""
        stored = self._entry(table)
        other_folders = set(other.folders(table))
        return self._scan(
            stored.columns, [f for f in stored.folders if f not in other_folders]
        )

    def stored_tables(self) -> list[Table]:
        """Return every existing table with its stored schema, sorted by name."""
        return [
            Table(name, stored.columns) for name, stored in sorted(self.tables.items())
        ]

    def create_views(self) -> None:
        """Register each table as a Spark SQL temporary view, such as ``core_dim_staff``."""
        for table in self.stored_tables():
            self.read(table).createOrReplaceTempView(table.name.replace(".", "_"))

    def highest_key(self, table: Table) -> int:
        """Return the highest key ever written to the table, including deleted rows; at least 0."""
        return self._entry(table).highest_key

    def key_ranges(self, table: Table) -> list[int]:
        """Return the id ranges of the keys in the latest write, if the table tracks them."""
        return self._entry(table).key_ranges

    def as_of_now(self) -> Release:
        """Return a snapshot that is unaffected by later writes."""
        tables = deepcopy(self.tables)
        marks = dict(self.marks)
        return Release(self.spark, self.root, self.number, tables, marks, self._scans)

    def _entry(self, table: Table) -> StoredTable:
        return self.tables.get(table.name) or StoredTable(dict(table.columns), [])

    def _folders_of(self, table: Table, partitions: Collection[int]) -> list[str]:
        if not self.is_partitioned(table):
            raise ValueError(f"{table.name} was not written in partitions")
        partition_names = {f"{_PARTITION_COLUMN}={value}" for value in partitions}
        return [
            f
            for f in self._entry(table).folders
            if f.rpartition("/")[2] in partition_names
        ]

    def _scan(self, columns: dict[str, str], folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, columns)
        # Written folders are immutable, so cache the scan to list their files only once.
        schema = to_ddl(columns)
        paths = tuple(f"{self.root}/{folder}" for folder in folders)
        if (schema, paths) not in self._scans:
            self._scans[schema, paths] = self.spark.read.schema(schema).parquet(*paths)
        return self._scans[schema, paths]


class Draft(Release):
    """An uncommitted release. Its writes are visible only to itself until it is published.

    Each write casts the rows to the declared types, raises ``ConstraintViolation`` if a required
    column contains nulls, and returns the written rows read back from storage. Different tables
    may be written from different threads.

    Rows are shuffled to reduce the number of files per partition. Pass ``rebalance=False`` when it
    is acceptable for each task to write a file to every partition that it holds rows for.
    """

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the table with ``df``, creating the table if needed."""
        return self._write(table, df, kept=[], rebalance=rebalance)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating the table if needed.

        Surrogate keys continue from the highest key without gaps, so appends never exhaust them.
        """
        kept = self.folders(table)
        if not (kept and table.generates_key and table.key not in df.columns):
            return self._add(table, df, kept)
        with materialized(df) as materialized_df:
            keyed_df = with_file_positions(
                materialized_df, table.key, self.highest_key(table)
            )
            return self._add(table, keyed_df, kept)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int],
        rebalance: bool = True,
    ) -> DataFrame:
        """Drop the given partitions and append ``df``, whose rows may belong to any partition."""
        folders = self._entry(table).folders
        dropped = set(self._folders_of(table, partitions))
        return self._add(table, df, [f for f in folders if f not in dropped], rebalance)

    def arrange(self, table: Table) -> None:
        """Rewrite the table with its declared partitioning if the stored layout differs."""
        if not self.is_partitioned(table):
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Rewrite the whole table to compact its files, without changing its rows."""
        self._require_declared_columns(table)
        self.replace(table, _rebalance_if_unpartitioned(table, self.read(table)))

    def reset(self, table: Table) -> None:
        """Create or replace the table as an empty table with its declared schema."""
        self.tables[table.name] = StoredTable(
            dict(table.columns), [], self.highest_key(table)
        )

    def add_column(self, table: Table, name: str, data_type: str) -> Table:
        """Add a nullable column without rewriting data, and return the updated table definition."""
        stored = self._entry(table)
        if name in stored.columns:
            raise ValueError(f"{table.name} already has a column {name}")
        stored.columns[name] = data_type
        self.tables[table.name] = stored
        return table.with_nullable_column(name, data_type)

    def publish(self) -> Release:
        """Commit all writes atomically, making them visible to readers."""
        tables = {name: asdict(stored) for name, stored in sorted(self.tables.items())}
        manifest = json.dumps(
            {"tables": tables, "marks": self.marks}, indent=1
        ).encode()
        try:
            _releases(self.spark, self.root).create(
                _get_release_filename(self.number), manifest
            )
        except FileExistsError:
            raise PublishConflict(
                f"release {self.number} of {self.root} exists"
            ) from None
        return self.as_of_now()

    def _add(
        self, table: Table, df: DataFrame, kept: list[str], rebalance: bool = True
    ) -> DataFrame:
        """Write with tiered compaction, keeping folder count and rewrites per row logarithmic."""
        written_df = self._write(table, df, kept, rebalance=rebalance)
        while to_compact := _select_folders_to_compact(self.folders(table)):
            compacted_df = _rebalance_if_unpartitioned(
                table, self._scan(dict(table.columns), sorted(to_compact))
            )
            other_folders = [
                folder for folder in self.folders(table) if folder not in to_compact
            ]
            self._write(
                table,
                compacted_df,
                other_folders,
                min(to_compact).count(_COMPACTED_SUFFIX) + 1,
            )
        return written_df

    def _write(
        self,
        table: Table,
        df: DataFrame,
        kept: list[str],
        level: int = 0,
        rebalance: bool = True,
    ) -> DataFrame:
        stored = self._entry(table)
        columns = dict(table.columns)
        if kept:
            self._require_declared_columns(table)

        # Keys restart from 1 only if the write retains no existing key.
        key_offset = stored.highest_key if kept or table.key in df.columns else 0
        df = _prepare_for_write(table, df, key_offset, rebalance)

        # Observe metrics during the write so that validation needs no second pass.
        metric_exprs = [
            f"count_if(`{name}` IS NULL) AS `{name}`" for name in table.required
        ]
        metric_exprs.append(f"max({table.key or 0}) AS _highest_key")
        if table.notes_ranges:
            metric_exprs.append(
                f"to_json(collect_set({build_id_range_expr(table.key)})) AS _ranges"
            )
        observation = Observation()
        new_folders = self._save(
            table, df.observe(observation, *map(F.expr, metric_exprs)), level
        )
        written_df = self._scan(columns, new_folders)
        metrics = (
            _await_metrics(observation)
            or written_df.selectExpr(*metric_exprs).first().asDict()
        )

        self._refuse_nulls(table, {name: metrics[name] for name in table.required})
        highest_key = max(stored.highest_key, metrics["_highest_key"] or 0)
        partition_by = (
            table.partition_by if not kept or self.is_partitioned(table) else None
        )
        ranges = sorted(json.loads(metrics.get("_ranges", "[]")))
        self.tables[table.name] = StoredTable(
            columns, kept + new_folders, highest_key, partition_by, ranges
        )
        return written_df

    def _save(self, table: Table, df: DataFrame, level: int) -> list[str]:
        folder = _new_data_path(table, self.number) + _COMPACTED_SUFFIX * level
        path = f"{self.root}/{folder}"
        writer = df.write.options(**COMPACT_PARQUET)
        if table.partition_by is None:
            writer.parquet(path)
            return [folder]
        writer.partitionBy(_PARTITION_COLUMN).parquet(path)
        return [f"{folder}/{name}" for name in Folder(self.spark, path).names()]

    def _require_declared_columns(self, table: Table) -> None:
        if (stored_columns := self._entry(table).columns) != table.columns:
            raise ValueError(
                f"{table.name} is stored with other columns: {to_ddl(stored_columns)}"
            )

    def _refuse_nulls(self, table: Table, null_counts: dict[str, int]) -> None:
        missing = {name: count for name, count in null_counts.items() if count}
        if missing:
            violations = [
                ("not_null", table.name, name, None, n) for name, n in missing.items()
            ]
            raise ConstraintViolation(
                f"{table.name} lacks required values in {', '.join(missing)}",
                create_literal_df(self.spark, violations, VIOLATIONS.columns),
            )


class Warehouse:
    """The tables under one root folder. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._releases = _releases(spark, self.root)
        release_files = self._releases.names()
        self._latest_seen = (
            int(release_files[-1].removesuffix(".json")) if release_files else 0
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as last published. Use ``latest`` to read several tables consistently."""
        return self.latest().read(table)

    def latest(self) -> Release:
        """Return the most recently published release."""
        number = self._latest_seen
        while self._releases.has(_get_release_filename(number + 1)):
            number += 1
        self._latest_seen = number
        return self.release(number)

    def release(self, number: int) -> Release:
        """Return the warehouse snapshot as of the given release (time travel)."""
        if number == 0:
            return Release(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self._releases.read_text(_get_release_filename(number)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Release(self.spark, self.root, number, tables, manifest["marks"])

    def draft(self) -> Draft:
        """Start a draft of the next release, based on the latest one."""
        base = self.latest()
        return Draft(self.spark, self.root, base.number + 1, base.tables, base.marks)

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block exits without an error."""
        draft = self.draft()
        yield draft
        draft.publish()

    def unused_folders(self, retention_count: int) -> list[str]:
        """List paths not needed by the last ``retention_count`` releases or an in-progress draft.

        Nothing is deleted. Cleanup is left to the storage owner.
        """
        if retention_count < 1:
            raise ValueError("at least the latest release must be kept")
        latest = self.latest().number
        retained = map(
            self.release, range(max(latest - retention_count, 0) + 1, latest + 1)
        )
        used = {
            f
            for release in retained
            for stored in release.tables.values()
            for f in stored.folders
        }
        used_parents = {folder.rpartition("/")[0] for folder in used}
        unused = []
        for table_folder in self._below("tables"):
            for write_folder in self._below(table_folder):
                if _parse_release_number(write_folder) <= latest:
                    candidates = (
                        self._below(write_folder)
                        if write_folder in used_parents
                        else [write_folder]
                    )
                    unused += [
                        f"{self.root}/{folder}"
                        for folder in candidates
                        if folder not in used
                    ]
        return unused

    def _below(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.root}/{folder}").names()
        ]


def _prepare_for_write(
    table: Table, df: DataFrame, key_offset: int, rebalance: bool
) -> DataFrame:
    """Cast ``df`` to the table schema, partition it for writing, and add any surrogate keys."""
    if table.generates_key and table.key not in df.columns:
        df = df.withColumn(table.key, F.lit(None))
    df = table.conform(df)
    if table.partition_by is not None:
        df = df.withColumn(_PARTITION_COLUMN, F.expr(table.partition_by))
        if rebalance:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", _PARTITION_COLUMN)
    if table.generates_key:
        # These keys need no shuffle but depend on row order, so no shuffle may follow them. A
        # retried task then replaces all its files together with its entire key range.
        key_expr = (
            f"coalesce({table.key}, monotonically_increasing_id() + {key_offset + 1}L)"
        )
        df = df.withColumn(table.key, F.expr(key_expr))
    return df


def _await_metrics(observation: Observation) -> dict:
    """Return a write's metrics, or an empty dict on timeout (a full event queue can drop them)."""
    metrics: dict = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(_PATIENCE_SECONDS)
    return dict(metrics)


def _select_folders_to_compact(folders: list[str]) -> set[str]:
    """Return the lowest-level folders among (level, partition) groups that reach the threshold."""
    groups = defaultdict(list)
    for folder in folders:
        groups[
            folder.count(_COMPACTED_SUFFIX),
            folder.partition(f"/{_PARTITION_COLUMN}=")[2],
        ].append(folder)
    candidates = [
        (level, group) for (level, _), group in groups.items() if len(group) >= _CROWD
    ]
    min_level = min((level for level, _ in candidates), default=0)
    return {
        folder for level, group in candidates if level == min_level for folder in group
    }


def _rebalance_if_unpartitioned(table: Table, df: DataFrame) -> DataFrame:
    return df if table.partition_by else df.hint("rebalance")


def _releases(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, f"{root}/releases")


def _get_release_filename(number: int) -> str:
    return f"{number:010d}.json"


def _new_data_path(table: Table, release_number: int) -> str:
    return f"tables/{table.name}/{release_number:010d}-{uuid4().hex[:12]}"


def _parse_release_number(folder: str) -> int:
    return int(folder.split("/")[2].partition("-")[0])
