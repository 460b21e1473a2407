"""Queries that build the fact tables and data marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import split_into_periods
from starloom.operators.keys import with_sequential_keys
from starloom.plans import facts, marts
from starloom.plans.constraints import find_foreign_key_violations, refuse
from starloom.plans.dimensions import DIMENSIONS
from starloom.plans.load import run_incremental_load
from starloom.plans.rental_status import upsert_rental_status
from starloom.plans.replay import backfill_dimensions
from starloom.plans.takings import merge_takings
from starloom.queries.common import (
    BATCH_CUTOFFS,
    CALENDAR,
    HALF_OPEN_HISTORY,
    HISTORY,
    RUN_TIME,
    UPSERT,
    Backfill,
    backfill,
    create_scratch_warehouse,
    publish,
    read_table,
    read_tables,
)
from starloom.schema import audit, core, report
from starloom.schema.source import PAYMENT, RENTAL
from starloom.schema.table import MONEY, Table
from starloom.sources.parquet import ParquetSource

PAYMENT_COLUMNS = ("payment_id", "amount", "payment_date_fk")
VERSION_COLUMNS = ("inventory_id", "inventory_version", "staff_id", "staff_version")
_MEMBER_COLUMNS = ("inventory_id", "film_id", "staff_id")
_RENTAL_COLUMNS = ("rental_date_fk", "return_date_fk", "cnt", "amount")


def fact_payment_pit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build payment facts with point-in-time joins to inventory and staff as of payment time."""
    loaded = backfill(spark, source_dir, HISTORY)
    facts_df = _publish_facts(loaded, core.FACT_PAYMENT, loaded.payment_facts)
    return facts_df.select("payment_pk", *PAYMENT_COLUMNS, *VERSION_COLUMNS)


def fact_payment_half_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build payment facts with half-open intervals: boundary payments match only the new version."""
    loaded = backfill(spark, source_dir, HALF_OPEN_HISTORY)
    facts_df = _publish_facts(loaded, core.FACT_PAYMENT, loaded.payment_facts)
    return facts_df.select(*PAYMENT_COLUMNS, *VERSION_COLUMNS)


def fact_payment_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build payment facts joined to the current inventory and staff rows."""
    loaded = backfill(spark, source_dir, UPSERT)
    facts_df = _publish_facts(loaded, core.FACT_PAYMENT, loaded.payment_facts)
    return facts_df.select("payment_pk", *PAYMENT_COLUMNS, *_MEMBER_COLUMNS)


def fact_rental_pit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build rental facts with payment totals, joined to dimension versions as of rental start."""
    loaded = backfill(spark, source_dir, HISTORY)
    facts_df = _publish_facts(loaded, core.FACT_RENTAL, loaded.rental_facts)
    return facts_df.select("rental_pk", "rental_id", *VERSION_COLUMNS, *_RENTAL_COLUMNS)


def fact_rental_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build rental facts with payment totals, joined to the current inventory and staff rows."""
    loaded = backfill(spark, source_dir, UPSERT)
    facts_df = _publish_facts(loaded, core.FACT_RENTAL, loaded.rental_facts)
    return facts_df.select("rental_pk", "rental_id", *_MEMBER_COLUMNS, *_RENTAL_COLUMNS)


def fact_payment_unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one fact per payment row, using the unknown member when a dimension lookup fails."""
    facts_df = facts.build_complete_payment_facts(
        ParquetSource(spark, source_dir), CALENDAR
    )
    return publish(
        create_scratch_warehouse(spark), core.FACT_PAYMENT_COMPLETE, facts_df
    )


def fact_payment_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payment facts added or removed by the latest dimension load."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    backfill_dimensions(source, warehouse, None, HISTORY)
    run_incremental_load(source, warehouse, RUN_TIME, skipped=DIMENSIONS)
    release = run_incremental_load(source, warehouse, RUN_TIME)
    changes_df = facts.StarSchema.of(release).resolve(
        release.read(audit.PAYMENT_FACT_CHANGES)
    )
    return changes_df.selectExpr(
        "payment_id",
        "inventory_version",
        "staff_version",
        "if(rows_after > rows_before, 'added', 'removed') AS change_kind",
        "abs(rows_after - rows_before) AS fact_rows",
        f"CAST(amount * fact_rows AS {MONEY}) AS amount",
    )


def fact_rental_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert one row per rental over three loads as returns and payments arrive."""
    warehouse = create_scratch_warehouse(spark)
    rentals_df, payments_df = read_tables(spark, source_dir, RENTAL, PAYMENT)
    for load_no, period in enumerate(split_into_periods(*BATCH_CUTOFFS), start=1):
        upsert_rental_status(warehouse, rentals_df, payments_df, period, load_no)
    return warehouse.read(core.FACT_RENTAL_STATUS).drop("rental_month")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all payments in two batches split by ``last_update``."""
    warehouse = create_scratch_warehouse(spark)
    table = core.PAYMENT_KEYS
    payments_df = read_table(spark, source_dir, PAYMENT)
    for batch_no, period in enumerate(split_into_periods(BATCH_CUTOFFS[-1]), start=1):
        batch_df = payments_df.filter(period.contains("last_update")).select(
            "payment_id"
        )
        with warehouse.publishing() as draft:
            keyed_df = with_sequential_keys(
                batch_df, table.key, ["payment_id"], draft.highest_key(table)
            )
            draft.append(table, keyed_df.withColumn("batch_no", F.lit(batch_no)))
    return warehouse.read(table)


def sales_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily sales mart in history mode."""
    loaded = backfill(spark, source_dir, HISTORY)
    mart_df = marts.aggregate_sales_by_date(loaded.payment_facts, loaded.star.calendar)
    return publish(loaded.warehouse, report.SALES_DATE, mart_df)


def sales_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the film sales mart in history mode, using each item's title as of payment time."""
    loaded = backfill(spark, source_dir, HISTORY)
    mart_df = marts.sales_by_film(loaded.payment_facts, loaded.star.copies)
    return publish(loaded.warehouse, report.SALES_FILM, mart_df)


def sales_by_date_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge three payment batches into daily totals. Late-arriving payments update earlier dates."""
    warehouse = create_scratch_warehouse(spark)
    payments_df = read_table(spark, source_dir, PAYMENT)
    for batch_no, period in enumerate(split_into_periods(*BATCH_CUTOFFS), start=1):
        merge_takings(
            warehouse,
            payments_df.filter(period.contains("last_update")),
            batch_no,
            CALENDAR,
        )
    return warehouse.read(report.DAILY_TAKINGS)


def _publish_facts(loaded: Backfill, table: Table, facts_df: DataFrame) -> DataFrame:
    """Validate foreign keys, publish the facts and return them with those keys resolved."""
    with loaded.warehouse.publishing() as draft:
        draft.replace(table, facts_df)
        refuse([find_foreign_key_violations(draft, table)])
    return loaded.star.resolve(loaded.warehouse.read(table))
