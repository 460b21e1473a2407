"""Queries that run end-to-end warehouse loads."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import ConstraintViolation
from starloom.operators.unions import union_with_label
from starloom.plans import facts
from starloom.plans.calendar import add_days
from starloom.plans.load import Load, LoadOptions, compute_control_totals, run_load
from starloom.plans.replay import replay_loads
from starloom.plans.source_edits import edit_inventory
from starloom.plans.steps import PHASES, run_step
from starloom.queries.common import (
    HISTORY,
    RUN_TIME,
    UPSERT,
    create_scratch_warehouse,
    totals_by_release,
)
from starloom.schema import core, report, staging
from starloom.schema.source import EDITED_INVENTORY, INVENTORY, INVENTORY_EDIT
from starloom.sources.base import PatchedSource
from starloom.sources.parquet import ParquetSource
from starloom.sources.warehouse import Warehouse

# Tables that every load updates or rebuilds from staging.
_OUTPUT_TABLES = (core.DIM_INVENTORY, core.DIM_STAFF, *core.FACTS, *report.MARTS)


def full_load_first_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return control totals for every table after the initial load in history mode."""
    release = run_load(
        ParquetSource(spark, source_dir),
        create_scratch_warehouse(spark),
        RUN_TIME,
        HISTORY,
    )
    return compute_control_totals(
        release,
        [*staging.TABLES_BY_SOURCE_NAME.values(), core.DIM_DATE, *_OUTPUT_TABLES],
    )


def full_load_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each snapshot and then the current source in history mode, and return both marts."""
    return _build_marts_by_replay(spark, source_dir, HISTORY)


def full_load_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each snapshot and then the current source in upsert mode, and return both marts."""
    return _build_marts_by_replay(spark, source_dir, UPSERT)


def full_load_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return control totals for two loads of the same source, one day apart.

    Only the staging tables and the load log differ between the loads.
    """
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    first_release = run_load(source, warehouse, RUN_TIME, HISTORY)
    second_release = run_load(source, warehouse, RUN_TIME + timedelta(days=1), HISTORY)
    tables = (staging.LOAD_LOG, staging.INVENTORY, staging.STAFF, *_OUTPUT_TABLES)
    return totals_by_release("load_no", {1: first_release, 2: second_release}, tables)


def full_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate an interrupted load and return published control totals before and after a retry."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    replay_loads(source, warehouse, HISTORY)

    interrupted_load = Load(warehouse, RUN_TIME, HISTORY)
    interrupted_load.stage(source)
    interrupted_load.update_dimensions()

    reopened_warehouse = Warehouse(spark, warehouse.root)
    pre_retry_release = reopened_warehouse.latest()
    post_retry_release = run_load(source, reopened_warehouse, RUN_TIME, HISTORY)
    tables = (staging.LOAD_LOG, *_OUTPUT_TABLES)
    return totals_by_release(
        "phase", {"stopped": pre_retry_release, "retried": post_retry_release}, tables
    )


def edit_then_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare upsert-mode film revenue before the submitted edits and after a load a week later."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    first_release = run_load(source, warehouse, RUN_TIME, UPSERT)
    with warehouse.publishing() as draft:
        edit_inventory(draft, source.read(INVENTORY), source.read(INVENTORY_EDIT))
    edited_source = PatchedSource(
        source, {INVENTORY.name: warehouse.read(EDITED_INVENTORY)}
    )
    second_release = run_load(
        edited_source, warehouse, RUN_TIME + timedelta(weeks=1), UPSERT
    )
    before_df = first_release.read(report.SALES_FILM).withColumnRenamed(
        "amount", "amount_before"
    )
    after_df = second_release.read(report.SALES_FILM).withColumnRenamed(
        "amount", "amount_after"
    )
    return before_df.join(after_df, "film_title", "full")


def clear_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return control totals for a loaded warehouse before and after truncating its fact tables."""
    warehouse = create_scratch_warehouse(spark)
    loaded_release = run_load(
        ParquetSource(spark, source_dir), warehouse, RUN_TIME, HISTORY
    )
    with warehouse.publishing() as draft:
        facts.clear_facts(draft)
    return totals_by_release(
        "phase",
        {"loaded": loaded_release, "cleared": warehouse.latest()},
        _OUTPUT_TABLES,
    )


def load_step_by_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the fifteen load steps individually and return the control totals after each phase."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    replay_loads(source, warehouse, HISTORY)
    releases = {}
    for phase, steps in PHASES.items():
        for step_name in steps:
            releases[phase] = run_step(step_name, source, warehouse, RUN_TIME)
    tables = (staging.LOAD_LOG, staging.INVENTORY, staging.STAFF, *_OUTPUT_TABLES)
    return totals_by_release("phase", releases, tables)


def calendar_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily fact counts and sales after extending the calendar by a year and reloading.

    Also attempts to add the preceding years, which is rejected because that range overlaps the
    calendar's first date.
    """
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    first_release = run_load(source, warehouse, RUN_TIME, HISTORY)
    for start_date, num_days in [(date(2000, 1, 1), 2558), (date(2022, 12, 31), 366)]:
        try:
            add_days(warehouse, start_date, num_days)
        except ConstraintViolation as exc:
            logging.getLogger(__name__).warning(
                "days from %s refused: %s", start_date, exc
            )
    second_release = run_load(source, warehouse, RUN_TIME + timedelta(days=1), HISTORY)

    date_roles = {
        "payment_facts": (core.FACT_PAYMENT, "payment_date_fk"),
        "rental_facts": (core.FACT_RENTAL, "rental_date_fk"),
        "return_facts": (core.FACT_RENTAL, "return_date_fk"),
    }
    daily_df = second_release.read(core.DIM_DATE).select("date_dim_pk")
    for column_name, (table, date_fk) in date_roles.items():
        counts_df = (
            second_release.read(table)
            .groupBy(date_fk)
            .agg(F.count("*"))
            .toDF("date_dim_pk", column_name)
        )
        daily_df = daily_df.join(counts_df, "date_dim_pk", "left").fillna(
            {column_name: 0}
        )
    for column_name, release in (
        ("amount_before", first_release),
        ("amount_after", second_release),
    ):
        sales_df = release.read(report.SALES_DATE).select("date_sort", "amount")
        daily_df = daily_df.join(
            sales_df.toDF("date_dim_pk", column_name), "date_dim_pk", "left"
        )
    return daily_df


def _build_marts_by_replay(
    spark: SparkSession, source_dir: str, options: LoadOptions
) -> DataFrame:
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    replay_loads(source, warehouse, options)
    release = run_load(source, warehouse, RUN_TIME, options)
    daily_sales_df = release.read(report.SALES_DATE)
    film_sales_df = release.read(report.SALES_FILM)
    marts = {
        "sales_date": daily_sales_df.selectExpr(
            "date_title AS title", "date_sort", "amount"
        ),
        "sales_film": film_sales_df.selectExpr(
            "film_title AS title", "int(NULL) AS date_sort", "amount"
        ),
    }
    return union_with_label("mart", marts)
