"""SCD Type 1 dimensions: one row per member, overwritten when the member changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import with_deterministic_keys
from starloom.operators.scd import DimensionSpec


def merge(
    dimension: DataFrame, delta: DataFrame, spec: DimensionSpec, highest_key: int
) -> DataFrame:
    """Merge one load's delta into the dimension, applying deletes and then upserts."""
    return upsert(delete(dimension, delta, spec), delta, spec, highest_key)


def delete(dimension: DataFrame, delta: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Remove the dimension members that the delta marks as deleted."""
    remaining = dimension.join(
        delta.filter("deleted IS NOT NULL"), spec.natural_key, "left_anti"
    )
    return remaining.select(dimension.columns)


def upsert(
    dimension: DataFrame, delta: DataFrame, spec: DimensionSpec, highest_key: int
) -> DataFrame:
    """Upsert the delta's non-deleted rows into the dimension.

    Existing members keep their surrogate keys and have all attributes overwritten, even by nulls.
    New members get keys above ``highest_key``. Rows with unresolved lookups are ignored.
    """
    key = spec.natural_key
    resolved = spec.look_up(delta.filter("deleted IS NULL")).filter("resolved")
    incoming = resolved.select(key, F.struct(*spec.attributes).alias("_new"))
    updated = dimension.join(incoming, key, "left").withColumns(
        {
            name: F.expr(f"if(_new IS NULL, `{name}`, _new.`{name}`)")
            for name in spec.attributes
        }
    )
    inserted = _to_dimension_rows(
        resolved.join(dimension, key, "left_anti"), spec, highest_key
    )
    return updated.select(dimension.columns).unionByName(inserted)


def replay_deltas(deltas: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rebuild the dimension in one pass, as if merging each load's delta into an empty table.

    Only rows after a member's last delete are used: the earliest determines its
    ``inserted_load``, and the latest supplies its attributes.
    """
    key_window = Window.partitionBy(spec.natural_key)
    last_delete_load = F.max(F.expr("if(deleted IS NULL, 0, load_no)")).over(key_window)
    latest = (
        spec.look_up(deltas)
        .filter("resolved OR deleted IS NOT NULL")
        .withColumn("_last_delete", last_delete_load)
        .filter("load_no > _last_delete")
        .withColumns(
            {
                "_is_latest": F.col("load_no") == F.max("load_no").over(key_window),
                "load_no": F.min("load_no").over(key_window),
            }
        )
        .filter("_is_latest")
    )
    return _to_dimension_rows(latest, spec, highest_key=0)


def _to_dimension_rows(
    df: DataFrame, spec: DimensionSpec, highest_key: int
) -> DataFrame:
    key = spec.natural_key
    members = df.select(key, *spec.attributes, F.col("load_no").alias("inserted_load"))
    return with_deterministic_keys(members, spec.surrogate_key, [key], highest_key)
