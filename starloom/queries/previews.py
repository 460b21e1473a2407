"""Dry runs that preview loading the current inventory into the dimension built from the snapshots."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import scd1, scd2
from starloom.plans.dimensions import INVENTORY_DIMENSION
from starloom.queries.common import format_versions
from starloom.sources.parquet import ParquetSource
from starloom.sources.scratch import materialize

_SCD1_COLUMNS = ("inventory_id", "film_id", "title", "inserted_load")
_SCD2_COLUMNS = ("inventory_id", "version_no", "film_id", "title")


def copies_after_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD1 dimension with only the pending deletes applied."""
    load = _PendingLoad(spark, source_dir)
    return scd1.delete(load.members, load.delta, load.spec).select(*_SCD1_COLUMNS)


def copies_after_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD1 dimension with only the pending upserts applied."""
    load = _PendingLoad(spark, source_dir)
    members = materialize(load.members)
    max_surrogate_key = members.agg(F.max("inventory_pk")).first()[0] or 0
    upserted = scd1.upsert(members, load.delta, load.spec, max_surrogate_key)
    return upserted.select("inventory_pk", *_SCD1_COLUMNS)


def new_copy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inventory IDs in the pending delta that have no SCD2 version, active or closed."""
    load = _PendingLoad(spark, source_dir)
    classified = scd2.classify_deltas(load.versions, load.delta, load.spec)
    return classified.filter("is_new_key").select("inventory_id")


def first_versions_to_add(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD2 versions that the load would insert for new inventory items."""
    return _PendingLoad(spark, source_dir).opened().filter("version_no = 1")


def next_versions_to_add(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD2 versions that the load would insert for existing inventory items."""
    return _PendingLoad(spark, source_dir).opened().filter("version_no > 1")


def versions_ended_by_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active versions that the load would close because their inventory item was deleted."""
    return _PendingLoad(spark, source_dir).ended_by("deleted IS NOT NULL")


def versions_ended_by_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active versions that the load would close because their inventory item was updated."""
    return _PendingLoad(spark, source_dir).ended_by("deleted IS NULL")


class _PendingLoad:
    """The inventory dimension built from the snapshots, as SCD1 or SCD2, and its pending delta."""

    def __init__(self, spark: SparkSession, source_dir: str):
        source = ParquetSource(spark, source_dir)
        states = INVENTORY_DIMENSION.states(source)
        self.spec = INVENTORY_DIMENSION.spec(source)
        self.delta = states.deltas().filter(F.col("load_no") == states.count)
        self._earlier = replace(states, current=None).deltas()

    @property
    def members(self) -> DataFrame:
        return scd1.replay_deltas(self._earlier, self.spec)

    @property
    def versions(self) -> DataFrame:
        empty_dimension = INVENTORY_DIMENSION.no_versions(self.delta.sparkSession)
        return scd2.build_new_versions(empty_dimension, self._earlier, self.spec)

    def opened(self) -> DataFrame:
        return format_versions(
            scd2.build_new_versions(self.versions, self.delta, self.spec),
            *_SCD2_COLUMNS
        )

    def ended_by(self, condition: str) -> DataFrame:
        active_versions = self.versions.filter("is_active")
        changes = self.delta.filter(condition)
        closed_versions = scd2.close_versions(
            active_versions, changes, self.spec
        ).filter("NOT is_active")
        return format_versions(closed_versions, *_SCD2_COLUMNS)
