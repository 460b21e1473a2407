"""Queries that build each dimension independently."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.states import build_history_from_snapshots
from starloom.plans import dimensions
from starloom.plans.calendar import (
    build_covering_calendar,
    ensure_calendar,
    extend_calendar,
    get_transaction_dates,
)
from starloom.plans.dimensions import (
    INVENTORY_DIMENSION,
    STAFF_DIMENSION,
    Dimension,
    MergeStrategy,
)
from starloom.plans.replay import replay_dimension
from starloom.queries.common import (
    CALENDAR,
    RUN_TIME,
    create_scratch_warehouse,
    publish,
    format_versions,
)
from starloom.schema import core
from starloom.sources.parquet import ParquetSource


def dim_inventory_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 inventory dimension incrementally."""
    versions_df = _build_dimension_by_replay(
        spark, source_dir, INVENTORY_DIMENSION, dimensions.merge_type2
    )
    return format_versions(
        versions_df,
        "inventory_pk",
        "inventory_id",
        "version_no",
        *INVENTORY_DIMENSION.attributes
    )


def dim_staff_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 staff dimension incrementally, including store addresses."""
    versions_df = _build_dimension_by_replay(
        spark, source_dir, STAFF_DIMENSION, dimensions.merge_type2
    )
    return format_versions(
        versions_df, "staff_pk", "staff_id", "version_no", *STAFF_DIMENSION.attributes
    )


def dim_inventory_skip_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the inventory dimension, adding versions only for film changes, deletes and restores."""
    merge_strategy = partial(dimensions.merge_type2, skip_unchanged=True)
    versions_df = _build_dimension_by_replay(
        spark, source_dir, INVENTORY_DIMENSION, merge_strategy
    )
    return format_versions(
        versions_df, "inventory_id", "version_no", "film_id", "title"
    )


def dim_inventory_reconciled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build inventory versions, then reconcile with the source to apply changes all loads missed."""
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as draft:
        dimensions.merge_versions(
            draft,
            INVENTORY_DIMENSION,
            source,
            INVENTORY_DIMENSION.states(source).deltas(),
        )
        dimensions.reconcile(
            draft,
            INVENTORY_DIMENSION,
            source,
            source.read(INVENTORY_DIMENSION.origin),
            RUN_TIME,
        )
    versions_df = warehouse.read(INVENTORY_DIMENSION.table)
    return format_versions(
        versions_df, "inventory_id", "version_no", "film_id", "title"
    )


def dim_inventory_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 1 inventory dimension by applying each load's deletes and upserts."""
    return _build_dimension_by_replay(
        spark, source_dir, INVENTORY_DIMENSION, dimensions.merge_type1
    )


def dim_staff_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the staff dimension with one row per employee with a known store address and city."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as draft:
        dimensions.rebuild(draft, STAFF_DIMENSION, ParquetSource(spark, source_dir))
    return warehouse.read(core.DIM_STAFF)


def dim_inventory_full_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild inventory history from full snapshots, including changes incremental loads missed."""
    snapshots = INVENTORY_DIMENSION.states(ParquetSource(spark, source_dir))
    history_df = build_history_from_snapshots(
        snapshots, "inventory_id", ["film_id", "store_id"], RUN_TIME
    )
    return publish(create_scratch_warehouse(spark), core.INVENTORY_HISTORY, history_df)


def trading_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension from the earliest to the latest rental, return or payment date."""
    calendar = build_covering_calendar(
        get_transaction_dates(ParquetSource(spark, source_dir))
    )
    return core.DIM_DATE.conform(calendar.rows(spark))


def dim_date_extend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extend a new warehouse's calendar to cover all transactions and return the added dates."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publishing() as draft:
        ensure_calendar(draft, CALENDAR)
        added_dates_df = extend_calendar(
            draft, get_transaction_dates(ParquetSource(spark, source_dir))
        )
    return added_dates_df.select(
        "date_dim_pk", "date_actual", "week_of_year_iso", "weekend_indr"
    )


def _build_dimension_by_replay(
    spark: SparkSession,
    source_dir: str,
    dimension: Dimension,
    merge_strategy: MergeStrategy,
) -> DataFrame:
    source = ParquetSource(spark, source_dir)
    warehouse = create_scratch_warehouse(spark)
    replay_dimension(source, warehouse, dimension, merge_strategy)
    dimensions.refresh_dimension(source, warehouse, RUN_TIME, dimension, merge_strategy)
    return warehouse.read(dimension.table)
