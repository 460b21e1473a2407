"""Queries that run the streaming jobs until all available files are processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.audits.totals import compute_itemized_totals
from starloom.plans.dimensions import INVENTORY_DIMENSION, DIMENSIONS
from starloom.queries.common import (
    CALENDAR,
    HISTORY,
    backfill,
    create_scratch_warehouse,
    format_versions,
)
from starloom.queries.facts import PAYMENT_COLUMNS, VERSION_COLUMNS
from starloom.schema import core, report, staging
from starloom.schema.source import (
    EDITED_INVENTORY,
    INVENTORY,
    INVENTORY_EDIT,
    PAYMENT,
    RENTAL,
)
from starloom.schema.table import Table
from starloom.session import at_most_partitions
from starloom.sources.parquet import ParquetSource
from starloom.streaming import inventory, load, payments

# Process a large backlog in micro-batches of about 1 TB, so completed batches survive a restart.
_FILES_PER_BATCH = 8000


def stream_dim_inventory_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge a stream of snapshots into the SCD2 inventory dimension and return its versions."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    snapshot_stream = _read_source_stream(source, INVENTORY_DIMENSION.snapshots)
    inventory.merge_snapshots(
        snapshot_stream, source, warehouse, INVENTORY_DIMENSION
    ).awaitTermination()
    versions = warehouse.read(core.as_type2(INVENTORY_DIMENSION.table))
    return format_versions(versions, "inventory_id", "version_no", "film_id", "title")


def stream_inventory_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply a stream of updates, soft deletes and restores, and return the full inventory."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    edit_stream = _read_source_stream(source, INVENTORY_EDIT)
    inventory.apply_edits(
        edit_stream, source.read(INVENTORY), warehouse
    ).awaitTermination()
    return warehouse.read(EDITED_INVENTORY)


def stream_stage_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate and stage a payment stream, and return the staged table."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    payments.stage_deduplicated_payments(
        _read_source_stream(source, PAYMENT), warehouse
    ).awaitTermination()
    return warehouse.read(staging.PAYMENT)


def stream_fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build facts from a payment stream, keyed to the dimension versions valid at payment time."""
    loaded = backfill(spark, source_dir, HISTORY)
    payment_stream = _read_source_stream(loaded.source, PAYMENT)
    payments.append_facts(
        payment_stream, loaded.source, loaded.warehouse
    ).awaitTermination()
    payment_facts = loaded.warehouse.read(core.FACT_PAYMENT)
    return loaded.star.resolve(payment_facts).select(*PAYMENT_COLUMNS, *VERSION_COLUMNS)


def stream_sales_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally aggregate daily revenue from a payment stream."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    # A few partitions suffice: the state is one row per calendar day, regardless of payment volume.
    with at_most_partitions(spark, 8):
        query = payments.update_daily_revenue(
            _read_source_stream(source, PAYMENT), CALENDAR, warehouse
        )
    query.awaitTermination()
    return warehouse.read(report.LIVE_TAKINGS)


def stream_rental_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the payment stream to the rental stream."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    payment_stream = _read_source_stream(source, PAYMENT)
    rental_stream = _read_source_stream(source, RENTAL)
    payments.match_with_rentals(
        payment_stream, rental_stream, warehouse
    ).awaitTermination()
    return warehouse.read(core.RENTAL_PAYMENT)


def stream_load_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions, facts and marts from four streams and return their control totals."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    load.start_streaming_load(
        partial(_read_source_stream, source), source, warehouse
    ).awaitTermination()
    tables = [
        *(core.as_type2(dimension.table) for dimension in DIMENSIONS),
        *core.FACTS,
        *report.MARTS,
    ]
    return compute_itemized_totals(warehouse.latest(), tables).drop("returned_count")


def _read_source_stream(source: ParquetSource, table: Table) -> DataFrame:
    return source.read_stream(table, _FILES_PER_BATCH)
