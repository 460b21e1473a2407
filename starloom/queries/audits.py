"""Data quality audits for source, dimension and fact tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.audits import dimensions, facts, sources
from starloom.operators import states
from starloom.operators.intervals import find_interval_violations
from starloom.operators.unions import union_with_label
from starloom.plans.colocation import colocated
from starloom.plans.dimensions import INVENTORY_DIMENSION, DIMENSIONS, Dimension
from starloom.plans.facts import payment_facts, rental_facts
from starloom.plans.marts import aggregate_sales_by_date, sales_by_film
from starloom.plans.replay import build_scd1_rows, versions_of
from starloom.plans.trade import Transactions
from starloom.queries.common import (
    CALENDAR,
    HISTORY,
    RUN_TIME,
    UPSERT,
    backfill,
    create_scratch_warehouse,
    publish,
    read_tables,
)
from starloom.schema.audit import DROPPED_FACTS
from starloom.schema.source import INVENTORY, INVENTORY_SNAPSHOT, PAYMENT, RENTAL
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.parquet import ParquetSource
from starloom.sources.scratch import materialize


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find missing required values in edits and in the dimension rows a load would produce."""
    return sources.find_missing_required_values(ParquetSource(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys in the source tables and the edit batch."""
    return sources.find_duplicate_keys(ParquetSource(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign keys and dates outside the calendar in the source tables."""
    return sources.find_foreign_key_violations(
        ParquetSource(spark, source_dir), CALENDAR.rows(spark)
    )


def check_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count values that exceed the length or range limits of the warehouse's relational schema."""
    return sources.count_oversized_values(ParquetSource(spark, source_dir))


def check_event_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rentals with inconsistent timestamps."""
    return sources.find_timestamp_anomalies(
        *read_tables(spark, source_dir, RENTAL, PAYMENT)
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values for each column of the four mutable source tables."""
    return sources.profile_columns(ParquetSource(spark, source_dir))


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staff, customer, inventory and film keys covering at least 1% of a large source table."""
    return sources.hot_keys(ParquetSource(spark, source_dir))


def check_version_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps, overlaps and malformed versions in both SCD Type 2 dimensions."""

    def audit_dimension(source: Source, dimension: Dimension) -> DataFrame:
        key = dimension.natural_key
        violations_df = find_interval_violations(versions_of(source, dimension), key)
        return violations_df.withColumnRenamed(key, "natural_id")

    return union_with_label(
        "dimension", _run_per_dimension(spark, source_dir, audit_dimension)
    )


def missed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find inventory and staff changes missed by watermark-based extraction."""

    def audit_dimension(source: Source, dimension: Dimension) -> DataFrame:
        key = dimension.natural_key
        missed_df = states.find_missed_changes(dimension.states(source), key)
        return missed_df.selectExpr("load_no", f"{key} AS natural_id", "kind")

    return union_with_label(
        "table_name", _run_per_dimension(spark, source_dir, audit_dimension)
    )


def scd2_load_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the actions each load applied to each SCD Type 2 dimension."""
    return union_with_label(
        "dimension", _run_per_dimension(spark, source_dir, dimensions.load_actions)
    )


def dimension_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find drift between the incremental SCD Type 1 inventory dimension and the current source."""
    source = ParquetSource(spark, source_dir)
    return dimensions.find_inventory_drift(
        build_scd1_rows(source, INVENTORY_DIMENSION), source.read(INVENTORY)
    )


def film_relabel_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group films linked by relabelled inventory items, which can shift revenue between them."""
    snapshots_df, current_df = read_tables(
        spark, source_dir, INVENTORY_SNAPSHOT, INVENTORY
    )
    return dimensions.group_relabelled_films(
        snapshots_df.drop("snapshot_ts").unionByName(current_df)
    )


def dropped_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payments and rentals dropped in history mode, with the reason for each."""
    tracer = _build_fact_tracer(spark, source_dir)
    dropped_df = facts.find_dropped_events(tracer.payments(), tracer.rentals())
    return publish(create_scratch_warehouse(spark), DROPPED_FACTS, dropped_df)


def double_counted_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments counted more than once because version bounds are inclusive."""
    return facts.find_double_counted_payments(
        _build_fact_tracer(spark, source_dir).payments()
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile monthly payment totals to revenue, accounting for drops and double counting."""
    return facts.reconcile_monthly_totals(
        _build_fact_tracer(spark, source_dir).payments()
    )


def payment_film_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments attributed to a film other than the one rented."""
    source = ParquetSource(spark, source_dir)
    return facts.find_misattributed_payments(
        Transactions.read(source), versions_of(source, INVENTORY_DIMENSION)
    )


def rental_payment_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rentals whose revenue differs between the two fact tables in history mode."""
    loaded = backfill(spark, source_dir, HISTORY)
    with colocated(loaded.trade, loaded.star, tables_per_task=2) as (
        transactions,
        star,
        _,
    ):
        fact_dfs = rental_facts(transactions, star), payment_facts(transactions, star)
        return materialize(facts.find_rental_revenue_mismatches(*fact_dfs))


def sales_film_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue per film title between history mode and upsert mode."""
    jobs = [
        partial(backfill, spark, source_dir, options) for options in (HISTORY, UPSERT)
    ]
    backfills = run_together(spark, jobs)
    return facts.compute_film_restatement(
        *(sales_by_film(b.payment_facts, b.star.copies) for b in backfills)
    )


def restated_sales_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dates whose revenue the latest dimension load restates, although no payment changed."""
    jobs = [
        partial(backfill, spark, source_dir, HISTORY, run_time)
        for run_time in (None, RUN_TIME)
    ]
    backfills = run_together(spark, jobs)
    return facts.find_restated_days(
        *(aggregate_sales_by_date(b.payment_facts, b.star.calendar) for b in backfills)
    )


def _run_per_dimension(
    spark: SparkSession,
    source_dir: str,
    query: Callable[[Source, Dimension], DataFrame],
) -> dict[str, DataFrame]:
    source = ParquetSource(spark, source_dir)
    results = run_together(
        spark, [partial(query, source, dimension) for dimension in DIMENSIONS]
    )
    return {
        dimension.name: df for dimension, df in zip(DIMENSIONS, results, strict=True)
    }


def _build_fact_tracer(spark: SparkSession, source_dir: str) -> facts.FactTracer:
    source = ParquetSource(spark, source_dir)
    jobs = [
        partial(Transactions.read, source),
        *(partial(versions_of, source, d) for d in DIMENSIONS),
    ]
    transactions, inventory_versions_df, staff_versions_df = run_together(spark, jobs)
    return facts.FactTracer.of(
        transactions, inventory_versions_df, staff_versions_df, CALENDAR.rows(spark)
    )
