"""Shared constants and helpers for the built-in queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.times import format_timestamp
from starloom.operators.calendar import Calendar
from starloom.operators.joins import IntervalBounds
from starloom.operators.unions import union_with_label
from starloom.plans import facts
from starloom.plans.load import LoadOptions, LoadMode, compute_control_totals
from starloom.plans.replay import backfill_dimensions
from starloom.plans.trade import Transactions
from starloom.schema.table import Table
from starloom.session import run_together
from starloom.sources.parquet import ParquetSource
from starloom.sources.scratch import new_scratch_path
from starloom.sources.warehouse import Release, Warehouse

# Extraction time of the source tables, and therefore the run time of the latest load.
RUN_TIME = datetime(2023, 1, 3)

# Cutoffs that split the rental and payment history for queries that load in batches.
BATCH_CUTOFFS = (datetime(2022, 1, 1), datetime(2022, 8, 1))

# Changes on or after this date count as recent.
RECENT_CHANGES_SINCE = datetime(2022, 8, 6)

CALENDAR = Calendar()
HISTORY = LoadOptions(LoadMode.HISTORY)
HALF_OPEN_HISTORY = LoadOptions(LoadMode.HISTORY, IntervalBounds.HALF_OPEN)
UPSERT = LoadOptions(LoadMode.UPSERT)


def read_tables(
    spark: SparkSession, source_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read the source tables and return them in the order given."""
    return [read_table(spark, source_dir, table) for table in tables]


def read_table(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read a single source table."""
    return ParquetSource(spark, source_dir).read(table)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def publish(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df``, publish it and read it back."""
    with warehouse.publishing() as draft:
        draft.replace(table, df)
    return warehouse.read(table)


def format_versions(versions_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given SCD Type 2 columns, the effective dates as strings, and ``is_active``."""
    effective_dates = [
        format_timestamp(name).alias(name)
        for name in ("effective_date_from", "effective_date_to")
    ]
    return versions_df.select(*columns, *effective_dates, "is_active")


def totals_by_release(
    label_column: str, releases: Mapping[str | int, Release], tables: Sequence[Table]
) -> DataFrame:
    """Union the tables' control totals across releases, naming each release in ``label_column``."""
    totals = {
        name: compute_control_totals(release, tables)
        for name, release in releases.items()
    }
    return union_with_label(label_column, totals)


@dataclass(frozen=True)
class Backfill:
    """A source and a warehouse whose dimensions have been backfilled from it."""

    source: ParquetSource
    warehouse: Warehouse
    star: facts.StarSchema
    trade: Transactions

    @property
    def payment_facts(self) -> DataFrame:
        """Payment facts built against the backfilled dimensions; not written to the warehouse."""
        return facts.payment_facts(self.trade, self.star)

    @property
    def rental_facts(self) -> DataFrame:
        """Rental facts built against the backfilled dimensions; not written to the warehouse."""
        return facts.rental_facts(self.trade, self.star)


def backfill(
    spark: SparkSession,
    source_dir: str,
    options: LoadOptions,
    run_time: datetime | None = RUN_TIME,
) -> Backfill:
    """Backfill a new warehouse's dimensions, using only the snapshots if ``run_time`` is None."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    jobs = [
        partial(backfill_dimensions, source, warehouse, run_time, options),
        partial(Transactions.read, source),
    ]
    release, transactions = run_together(spark, jobs)
    return Backfill(source, warehouse, facts.StarSchema.of(release), transactions)
