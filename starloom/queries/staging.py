"""Queries for staging extracts and the watermark log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import instant, split_into_periods
from starloom.operators.unions import union_with_label
from starloom.operators.watermarks import summarize_load_log, read_watermarks
from starloom.plans.dimensions import INVENTORY_DIMENSION, DIMENSIONS
from starloom.plans.lookups import with_workplace
from starloom.plans.staging import (
    StagedSource,
    import_load_log,
    log_load,
    stage_changes,
    stage_whole,
)
from starloom.queries.common import (
    BATCH_CUTOFFS,
    RUN_TIME,
    create_scratch_warehouse,
    publish,
    read_table,
    totals_by_release,
)
from starloom.schema import staging
from starloom.schema.source import LOAD_LOG, PAYMENT
from starloom.schema.table import Table
from starloom.sources.parquet import ParquetSource
from starloom.sources.warehouse import Warehouse


def stage_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return the films, including their list and search columns."""
    return _stage_tables(spark, source_dir, staging.FILM).read(staging.FILM)


def stage_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return the rentals."""
    return _stage_tables(spark, source_dir, staging.RENTAL).read(staging.RENTAL)


def stage_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return the payments, keeping duplicates and casting amounts to a wider type."""
    return _stage_tables(spark, source_dir, staging.PAYMENT).read(staging.PAYMENT)


def stage_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return the addresses."""
    return _stage_tables(spark, source_dir, staging.ADDRESS).read(staging.ADDRESS)


def stage_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and return the stores."""
    return _stage_tables(spark, source_dir, staging.STORE).read(staging.STORE)


def stage_staff_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the upsert-mode full load of employees, keeping deleted rows but not change timestamps."""
    return _stage_tables(spark, source_dir, staging.STAFF_FULL_LOAD).read(
        staging.STAFF_FULL_LOAD
    )


def stage_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage cities and addresses, and return each city with its address count."""
    release = _stage_tables(spark, source_dir, staging.CITY, staging.ADDRESS).latest()
    address_counts = (
        release.read(staging.ADDRESS)
        .groupBy("city_id")
        .agg(F.count("*").alias("addresses"))
    )
    return (
        release.read(staging.CITY)
        .join(address_counts, "city_id", "left")
        .fillna({"addresses": 0})
    )


def stage_staff_and_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage employees and enrich them with any store address fields found in the staged lookup tables."""
    tables = (staging.STAFF_FULL_LOAD, staging.STORE, staging.ADDRESS, staging.CITY)
    release = _stage_tables(spark, source_dir, *tables).latest()
    employees = release.read(staging.STAFF_FULL_LOAD)
    return with_workplace(StagedSource(release), employees).select(
        *employees.columns, "address_id", "address", "district", "city_id", "city_name"
    )


def stage_inventory_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the inventory items updated or soft-deleted since the existing warehouse last loaded them."""
    return _stage_delta(spark, source_dir, staging.INVENTORY)


def stage_staff_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the employees updated or soft-deleted since the existing warehouse last loaded them."""
    return _stage_delta(spark, source_dir, staging.STAFF)


def pending_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each incremental table's watermark and the number of rows the next load will extract."""
    source = ParquetSource(spark, source_dir)
    source_tables = {
        dimension.staged.name: dimension.origin for dimension in DIMENSIONS
    }
    pending_counts = {}
    for name, watermark in read_watermarks(
        source.read(LOAD_LOG), list(source_tables)
    ).items():
        pending_counts[name] = source.read_changes(
            source_tables[name], watermark
        ).select(
            instant(watermark).alias("watermark"), F.count("*").alias("pending_rows")
        )
    return union_with_label("table_name", pending_counts)


def watermark_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each staging table's watermark before and after logging a new load."""
    warehouse = create_scratch_warehouse(spark)
    names = [table.name for table in staging.TABLES_BY_SOURCE_NAME.values()]
    with warehouse.publishing() as draft:
        import_load_log(draft, ParquetSource(spark, source_dir))
        before = summarize_load_log(draft.read(staging.LOAD_LOG), names)
        log_load(draft, {dimension.staged.name: RUN_TIME for dimension in DIMENSIONS})
    after = summarize_load_log(warehouse.read(staging.LOAD_LOG), names)
    return before.selectExpr("table_name", "watermark AS watermark_before").join(
        after.withColumnRenamed("watermark", "watermark_after"), "table_name"
    )


def reset_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return control totals for the staging tables after loading them and after recreating them."""
    tables = list(staging.TABLES_BY_SOURCE_NAME.values())
    warehouse = _stage_tables(spark, source_dir, *tables)
    staged_release = warehouse.latest()
    with warehouse.publishing() as draft:
        for table in tables:
            draft.reset(table)
    return totals_by_release(
        "phase", {"staged": staged_release, "reset": warehouse.latest()}, tables
    )


def refresh_staged_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite staged inventory with each snapshot, then the current state, and return the result."""
    warehouse = create_scratch_warehouse(spark)
    states = INVENTORY_DIMENSION.states(ParquetSource(spark, source_dir))
    for snapshot_time in states.times:
        publish(warehouse, staging.INVENTORY, states.snapshot(snapshot_time))
    return publish(warehouse, staging.INVENTORY, states.current)


def append_payment_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append payment batches to staging in ``last_update`` order and return the staged table."""
    warehouse = create_scratch_warehouse(spark)
    payments = read_table(spark, source_dir, PAYMENT)
    for period in split_into_periods(*BATCH_CUTOFFS):
        with warehouse.publishing() as draft:
            draft.append(
                staging.PAYMENT, payments.filter(period.contains("last_update"))
            )
    return warehouse.read(staging.PAYMENT)


def _stage_tables(spark: SparkSession, source_dir: str, *tables: Table) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as draft:
        stage_whole(draft, ParquetSource(spark, source_dir), tables)
    return warehouse


def _stage_delta(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as draft:
        import_load_log(draft, source)
        stage_changes(draft, source, [table], RUN_TIME)
    return warehouse.read(table)
